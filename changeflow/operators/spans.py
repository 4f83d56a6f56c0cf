"""Spans of time in which rows of a table stay the same, and their left join.

A change log says when rows change; here each row becomes the spans
``[_since, _until)`` in which what counts of it is unchanged (``_until`` NULL: to
this day).  Two tables' spans are joined where they overlap, so the history of
a joined view comes from its rows' own spans, without a list of points in time
at which to evaluate it.

Neighbouring versions are merged before the join, from small columns: a joined
row then changes wherever a span of either side begins, and the join's output,
which grows with both logs, is never shuffled or sorted.

Changes are dealt out by ``seq`` before anything reduces them: a reduction sorts
its rows, and a task that reads a log may have a whole large file, while the
shares dealt out stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import change_key, nulls_equal_all
from changeflow.operators.sequences import range_bucket, with_greatest_up_to, with_neighbour


def row_spans(changes: DataFrame, key_field: str, row: Column, at: Column | None = None) -> DataFrame:
    """Every version of every row that held at some time: ``_key, seq, _row, _old, _since``, and ``_range`` of ``_since``.

    ``row`` is a small struct of what counts of a version, all NULL for none, and
    ``_old`` that of the version it replaced.  At a time ``t`` the change with the
    greatest ``seq`` among those committed by ``t`` decides.  ``at`` is the time of a
    change as a whole number (default: its commit in microseconds).  Copies of a
    change count once; changes without a key touch no row.
    """
    at = F.unix_micros("commit_time") if at is None else at
    versions = changes.select(change_key(key_field).alias("_key"), at.alias("_since"), "seq", row.alias("_row"))
    last = versions.where("_key is not null").repartition("seq").groupBy("_key", "_since").agg(F.max(F.struct("seq", "_row")).alias("_new"))
    last = last.withColumn("_range", range_bucket(versions, F.col("_since")))
    near = with_greatest_up_to(last, ["_key"], ["_since"], F.col("_range"), F.col("_new"), "_before", itself=False)
    return near.where("_before is null or _new.seq > _before.seq").select("_key", "_new.*", F.col("_before._row").alias("_old"), "_since", "_range")


def merged_spans(versions: DataFrame) -> DataFrame:
    """Spans of the versions from :func:`row_spans`, neighbours with the same ``_row`` as one:
    ``_key, seq, _row, _old, _since, _until``, with the ``seq`` of the first version."""
    fields = versions.schema["_row"].dataType.fieldNames()
    begins = versions.where(~nulls_equal_all([(F.col("_row")[f], F.col("_old")[f]) for f in fields]))
    return (with_neighbour(begins, ["_key"], ["_since"], F.col("_range"), [], "next")
            .withColumnRenamed("next__since", "_until").drop("_range"))


def with_whole_rows(spans: DataFrame, changes: DataFrame, row: Column) -> DataFrame:
    """Put ``row`` of the change that began each span in the place of ``_row``; deletes have none."""
    rows = changes.where("op <> 'd'").select("seq", row.alias("_row")).repartition("seq").dropDuplicates(["seq"])
    return spans.select("_key", "seq", "_since", "_until").join(rows, "seq").drop("seq")


def whole_timeline(spans: DataFrame) -> DataFrame:
    """Add, for every key, the span before its first, in which it has no row: ``_since`` is NULL there."""
    first = spans.groupBy("_key").agg(F.min("_since").alias("_until"))
    return spans.unionByName(first, allowMissingColumns=True)


def left_join_spans(left: DataFrame, right: DataFrame, left_on: str) -> DataFrame:
    """``left LEFT JOIN right ON left._row[left_on] = right._key`` over time.

    Both are spans from :func:`merged_spans`, ``right`` with those of missing rows.
    Returns ``_key, _row, _right, _since, _until``: the pieces of every left span,
    with the right row that held then, or NULL.  ``_right_old`` is the right row
    before it, and ``_within`` is true where the left span began before the piece.
    """
    timeline = whole_timeline(right).select(F.col("_key").alias("_code"), F.col("_row").alias("_right"), F.col("_old").alias("_right_old"),
                                            F.col("_since").alias("_rsince"), F.col("_until").alias("_runtil"))
    # A right key's timeline has no gaps, so each left span is covered by its pieces, or the key is unknown.
    joined = left.join(timeline, (left["_row"][left_on] == timeline["_code"])
                       & (F.col("_runtil").isNull() | (F.col("_runtil") > F.col("_since")))
                       & (F.col("_rsince").isNull() | F.col("_until").isNull() | (F.col("_rsince") < F.col("_until"))), "left")
    return joined.select("_key", "_row", "_right", "_right_old", F.coalesce(F.col("_rsince") > F.col("_since"), F.lit(False)).alias("_within"),
                         F.greatest("_since", "_rsince").alias("_since"), F.least("_until", "_runtil").alias("_until"))
