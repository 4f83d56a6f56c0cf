"""Table states at a list of cut points, and the net changes of a joined view between cuts.

A cut is a position in a log's own coordinate (a commit time, a log
sequence number).  The state of a table at cut ``j`` is, per key, the last
change whose coordinate lies strictly before the cut.  Instead of
recomputing the whole table once per cut, each change is labelled with the
first cut that sees it, reduced to one version per (key, cut) -- a partial
aggregate, so a hot key shrinks to at most one row per cut before any
shuffle -- and turned into validity intervals ``[from, to)`` over cut
indices.  States at every cut then come from one range join, and the view
only has to be evaluated where something changed: keys changed between two
cuts, and left rows pointing at a right key that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import ensure_checkpoint_dir


def cut_index(coord: Column, cuts: list) -> Column:
    """1-based index of the first cut strictly after ``coord``; NULL past the last cut."""
    expr = None
    for i, cut in enumerate(cuts, start=1):
        cond = coord < (cut if isinstance(cut, Column) else F.lit(cut))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def versions_at_cuts(rows: DataFrame, coord: Column, cuts: list) -> DataFrame:
    """Validity intervals of each key's state over cut indices.

    ``rows`` carries ``_key``, ``_order`` (orderable; later wins), ``_present``
    (False for a removal) and ``_row`` (the row content).  Output:
    ``_key, _from, _to, _present, _row``; the version holds at cut ``j`` when
    ``_from <= j`` and (``_to`` is NULL or ``j < _to``).  A change without a
    key addresses no row and is ignored.
    """
    labelled = rows.select("_key", cut_index(coord, cuts).alias("_from"),
                           F.struct("_order", "_present", "_row").alias("_v"))
    per_cut = (labelled.where(F.col("_from").isNotNull() & F.col("_key").isNotNull())
               .groupBy("_key", "_from").agg(F.max("_v").alias("_v")))
    w = Window.partitionBy("_key").orderBy("_from")
    return per_cut.select("_key", "_from", F.lead("_from").over(w).alias("_to"),
                          F.col("_v._present").alias("_present"), F.col("_v._row").alias("_row"))


def left_join_changes_at_cuts(left: DataFrame, right: DataFrame, left_on: str, n_cuts: int,
                              view) -> DataFrame:
    """Net changes of ``left LEFT JOIN right`` between consecutive cuts.

    ``left`` and ``right`` are interval frames from :func:`versions_at_cuts`;
    the join matches ``left._row[left_on]`` to ``right._key`` exactly.
    ``view(left_row, right_row)`` returns ``(keep, row)``: whether a present
    left row appears in the view, and the view's row struct (``right_row`` is
    NULL when unmatched).  Output per changed left key and cut ``k`` (2..n):
    ``_key, k, change ('insert'|'delete'|'update'), old, new``.

    Each interval frame feeds several branches of the plan (left three,
    right two), so both are materialized once with a reliable checkpoint in
    the session's shared checkpoint folder instead of being recomputed from
    their logs per branch.  The intervals hold at most one row per key and
    cut, far fewer than the logs they come from.
    """
    ensure_checkpoint_dir(left.sparkSession)
    left, right = left.checkpoint(), right.checkpoint()
    changed = left.where(F.col("_from") >= 2).select("_key", F.col("_from").alias("k"))
    right_moves = right.where(F.col("_from") >= 2).select(F.col("_key").alias("_code"),
                                                          F.col("_from").alias("k"))
    stable = left.where("_present").select("_key", "_from", "_to",
                                           F.col("_row")[left_on].alias("_code"))
    fanout = (stable.join(right_moves, "_code")
              .where((F.col("_from") <= F.col("k") - 1)
                     & (F.col("_to").isNull() | (F.col("_to") > F.col("k"))))
              .select("_key", "k"))
    candidates = changed.unionByName(fanout).distinct()

    at = candidates.select("_key", "k", F.explode(F.array(F.col("k") - 1, F.col("k"))).alias("j"))
    lv = left.select(F.col("_key").alias("_lkey"), F.col("_from").alias("_lf"),
                     F.col("_to").alias("_lt"), F.col("_present").alias("_lp"),
                     F.col("_row").alias("_lrow"))
    at = at.join(lv, at["_key"].eqNullSafe(lv["_lkey"])).drop("_lkey").where((F.col("_lf") <= F.col("j"))
                                   & (F.col("_lt").isNull() | (F.col("j") < F.col("_lt"))))
    at = at.where("_lp").withColumn("_code", F.col("_lrow")[left_on])
    rv = right.where("_present").select(F.col("_key").alias("_code"), F.col("_from").alias("_rf"),
                                        F.col("_to").alias("_rt"), F.col("_row").alias("_rrow"))
    cond = ((at["_code"] == rv["_code"]) & (rv["_rf"] <= at["j"])
            & (rv["_rt"].isNull() | (at["j"] < rv["_rt"])))
    at = at.join(rv, cond, "left").drop(rv["_code"])
    keep, row = view(F.col("_lrow"), F.col("_rrow"))
    at = at.where(keep).select("_key", "k", "j", row.alias("_vrow"))

    both = (at.groupBy("_key", "k")
            .agg(F.max(F.when(F.col("j") == F.col("k") - 1, F.col("_vrow"))).alias("old"),
                 F.max(F.when(F.col("j") == F.col("k"), F.col("_vrow"))).alias("new")))
    fields = [f.name for f in at.schema["_vrow"].dataType.fields]
    same = F.lit(True)
    for name in fields:
        same = same & F.col("old")[name].eqNullSafe(F.col("new")[name])
    change = (F.when(F.col("old").isNull(), F.lit("insert"))
              .when(F.col("new").isNull(), F.lit("delete"))
              .otherwise(F.lit("update")))
    return (both.where(~(F.col("old").isNotNull() & F.col("new").isNotNull() & same))
            .select("_key", "k", change.alias("change"), "old", "new"))
