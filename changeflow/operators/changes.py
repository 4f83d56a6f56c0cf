"""Operators over change frames.

A change frame has ``seq`` (log position, greater is later), ``op`` (``r``
snapshot row, ``c`` insert, ``u`` update, ``d`` delete) and the ``before`` and
``after`` row images.  Rows sharing a ``seq`` are the same change delivered
again.  Every operator here is a DataFrame-to-DataFrame function built from
built-in expressions, so it runs inside whole-stage code generation and works
the same on a batch DataFrame or inside a streaming micro-batch.

Last-per-key reductions use ``max(struct(seq, ...))`` grouped by key: the
partial aggregate runs before the shuffle, so a key changed millions of times
costs one row per map task, not one task holding all its changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import change_key


def distinct_changes(changes: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per change: copies delivered under the same ``seq`` count once."""
    return changes.dropDuplicates([seq])


def with_change_key(changes: DataFrame, field: str, name: str = "_key") -> DataFrame:
    """Add the key of the row each change touches (after image, before for a delete)."""
    return changes.withColumn(name, change_key(field))


def latest_changes(changes: DataFrame, key: Column, seq: str = "seq",
                   keep: list[str] | None = None) -> DataFrame:
    """The last change per key, as ``_key, seq, op, after`` (plus ``keep`` columns).

    Copies of one change are identical, so no separate de-duplication is needed.
    A change without a key touches no row and is left out.
    """
    keep = keep or []
    payload = F.struct(F.col(seq).alias("seq"), F.col("op").alias("op"),
                       F.col("after").alias("after"), *[F.col(c).alias(c) for c in keep])
    return (changes.select(key.alias("_key"), payload.alias("_last")).where("_key is not null")
            .groupBy("_key").agg(F.max("_last").alias("_last"))
            .select("_key", "_last.*"))


def current_rows(changes: DataFrame, key_field: str, with_seq: bool = False) -> DataFrame:
    """Materialize a table from its change log: per key the change with the
    greatest ``seq``; the row exists unless that change is a delete, and its
    content is that change's after image."""
    last = latest_changes(changes, change_key(key_field)).where(F.col("op") != "d")
    cols = ["after.*"] + (["seq"] if with_seq else [])
    return last.select(*cols)


def to_row_kinds(changes: DataFrame, image_cols: dict[str, str] | None = None) -> DataFrame:
    """Expand changes into row kinds: ``r``/``c`` give ``+I`` from after,
    ``u`` gives ``-U`` from before then ``+U`` from after, ``d`` gives ``-D``
    from before.  Output: ``seq, pos, row_kind, image`` plus ``image_cols``
    (output name -> image field) lifted out of the image."""
    op = F.col("op")
    kinds = (
        F.when(op.isin("r", "c"),
               F.array(F.struct(F.lit(0).alias("pos"), F.lit("+I").alias("row_kind"),
                                F.col("after").alias("image"))))
        .when(op == "u",
              F.array(F.struct(F.lit(0).alias("pos"), F.lit("-U").alias("row_kind"),
                               F.col("before").alias("image")),
                      F.struct(F.lit(1).alias("pos"), F.lit("+U").alias("row_kind"),
                               F.col("after").alias("image"))))
        .when(op == "d",
              F.array(F.struct(F.lit(0).alias("pos"), F.lit("-D").alias("row_kind"),
                               F.col("before").alias("image"))))
    )
    rows = changes.select("seq", F.inline(kinds))
    for name, field in (image_cols or {}).items():
        rows = rows.withColumn(name, F.col("image")[field])
    return rows


def compact_changes(changes: DataFrame, key_field: str, extra: dict[str, Column] | None = None,
                    group_cols: list[Column] | None = None) -> DataFrame:
    """Reduce changes to one net change per key (and per ``group_cols``).

    ``before`` is the first change's before image and ``after`` the last
    change's after image; ``net_op`` is ``c`` when only after is present,
    ``u`` when both are, ``d`` otherwise, so an insert later deleted still
    yields a delete.  Copies of a change count once.
    """
    group_cols = group_cols or []
    keyed = distinct_changes(changes).select(
        *group_cols, change_key(key_field).alias("_key"), "seq",
        F.struct("seq", F.col("before").alias("image")).alias("_first"),
        F.struct("seq", F.col("after").alias("image")).alias("_last"))
    group_names = [c for c in keyed.columns if c not in ("_key", "seq", "_first", "_last")]
    out = (keyed.groupBy(*group_names, "_key")
           .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                F.count(F.lit(1)).alias("changes"),
                F.min("_first").alias("_first"), F.max("_last").alias("_last"))
           .withColumn("before", F.col("_first.image"))
           .withColumn("after", F.col("_last.image"))
           .withColumn("net_op", F.when(F.col("before").isNull() & F.col("after").isNotNull(), "c")
                       .when(F.col("before").isNotNull() & F.col("after").isNotNull(), "u")
                       .otherwise("d"))
           .drop("_first", "_last"))
    for name, expr in (extra or {}).items():
        out = out.withColumn(name, expr)
    return out


def filter_changes(changes: DataFrame, passes, key_field: str) -> DataFrame:
    """Filter a change log by a row predicate, rewriting crossings.

    ``passes(image)`` is a boolean Column over one image.  An image passes only
    when present and the predicate is true.  Changes where neither image passes
    are dropped; one that enters the filter becomes an insert (snapshot rows stay
    ``r``), one that leaves it becomes a delete; both passing stay updates.
    """
    b = F.col("before").isNotNull() & F.coalesce(passes(F.col("before")), F.lit(False))
    a = F.col("after").isNotNull() & F.coalesce(passes(F.col("after")), F.lit(False))
    new_op = (F.when(a & b, F.lit("u"))
              .when(a & (F.col("op") == "r"), F.lit("r"))
              .when(a, F.lit("c"))
              .when(b, F.lit("d")))
    return (distinct_changes(changes)
            .withColumn("_a", a).withColumn("_b", b)
            .where(F.col("_a") | F.col("_b"))
            .select("seq", new_op.alias("op"),
                    F.when(F.col("_a"), F.col("after")).otherwise(F.lit(None)).alias("after"),
                    F.when(F.col("_b"), F.col("before")).otherwise(F.lit(None)).alias("before"),
                    F.when(F.col("_a"), F.col("after")[key_field])
                    .otherwise(F.col("before")[key_field]).alias("_key")))


def project_changes(changes: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select, reorder and rename image columns of a change log.

    ``columns`` is a list of ``(source field, target name)``; each present
    image is rebuilt with only those fields, a missing image stays NULL.
    """
    def rebuild(image: str) -> Column:
        col = F.col(image)
        return F.when(col.isNotNull(), F.struct(*[col[src].alias(dst) for src, dst in columns])).alias(image)
    others = [c for c in changes.columns if c not in ("before", "after")]
    return changes.select(*others, rebuild("before"), rebuild("after"))


def align_to_target(df: DataFrame, schema) -> DataFrame:
    """Bind columns to a target by position, as ``INSERT INTO t SELECT ...``
    without a column list does: the i-th column takes the i-th target name
    and type.  The column counts must agree."""
    names = [f.name for f in schema.fields]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns cannot bind to {len(names)} target columns")
    renamed = df.toDF(*names)
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def apply_changes(target: DataFrame, changes: DataFrame, key: list[str],
                  order: str = "seq") -> DataFrame:
    """Upsert a batch of keyed rows into a table and remove deleted keys.

    ``changes`` holds the target columns plus ``order`` and a boolean
    ``_deleted``; per key the change with the greatest ``order`` wins.  Rows
    of untouched keys are kept as they are (an anti-join), so only the
    touched keys are shuffled against the batch.
    """
    cols = target.columns
    last = (changes.groupBy(*key)
            .agg(F.max(F.struct(F.col(order).alias("_o"), F.col("_deleted").alias("_d"),
                                *[F.col(c) for c in cols if c not in key])).alias("_v")))
    upserts = last.where(~F.col("_v._d")).select(
        *[F.col(c) if c in key else F.col("_v")[c].alias(c) for c in cols])
    kept = target.join(last.select(*key), key, "left_anti")
    return kept.unionByName(upserts)
