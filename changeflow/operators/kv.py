"""Key-value store contents computed from a row-kind changelog.

The store is modelled as a DataFrame: ``(key, value)`` for strings,
``(key, field, value)`` for hashes and ``(key, member)`` for sets.  The
content a writer would leave after replaying the log is a reduction per key
(last write wins by ``seq``) or a distinct set, so it is computed with grouped
aggregation -- partial aggregates run before the shuffle -- and never by
replaying writes one at a time.  Delivery to a real store is in
``changeflow.sinks.kv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.templates import as_text, check_template, null_reference, render
from changeflow.operators.sequences import range_bucket, with_neighbour

UPSERT_KINDS = ["+I", "+U"]


class NullValueError(ValueError):
    """A key, field or value column is NULL under the ``error`` policy."""


def kv_writes(changelog: DataFrame) -> DataFrame:
    """The writes a key-value writer issues: ``+I`` and ``+U`` rows, one per
    ``seq``.  Retractions (``-U``) and deletes (``-D``) change nothing."""
    return changelog.where(F.col("row_kind").isin(*UPSERT_KINDS)).dropDuplicates(["seq"])


def _guard_nulls(df: DataFrame, templates: list[str], value_cols: list[str], on_null: str) -> DataFrame:
    bad = F.lit(False)
    for t in templates:
        bad = bad | null_reference(t)
    for c in value_cols:
        bad = bad | F.col(c).isNull()
    if on_null == "drop":
        return df.where(~bad)
    if on_null == "error":
        # A filter, so the check cannot be pruned away with an unused column.
        return df.where(F.when(bad, F.raise_error(
            F.lit("key-value write with a NULL key, field or value"))).otherwise(F.lit(True)))
    raise ValueError(f"unknown null policy {on_null!r}")


def rendered_keys(writes: DataFrame, key_template: str, on_null: str = "error") -> DataFrame:
    """``seq, key`` for every write: the key template rendered with the write's values."""
    check_template(key_template, writes.columns)
    guarded = _guard_nulls(writes, [key_template], [], on_null)
    return guarded.select("seq", render(key_template).alias("key"))


def _last_by_seq(df: DataFrame, group: list[str], value: str = "value") -> DataFrame:
    last = df.groupBy(*group).agg(F.max(F.struct("seq", value)).alias("_last"))
    return last.select(*group, F.col("_last")[value].alias(value))


def kv_string(writes: DataFrame, key_template: str, value_col: str, on_null: str = "error") -> DataFrame:
    """String mode: each key holds the value of its last write."""
    check_template(key_template, writes.columns)
    rows = _guard_nulls(writes, [key_template], [value_col], on_null).select(
        "seq", render(key_template).alias("key"), as_text(F.col(value_col)).alias("value"))
    return _last_by_seq(rows, ["key"])


def kv_hash(writes: DataFrame, key_template: str, field_template: str, value_cols: list[str],
            on_null: str = "error") -> DataFrame:
    """Hash mode: each write sets field ``<field>_<column>`` of its key for every
    value column; per (key, field) the last write wins and other fields stay."""
    if not field_template:
        raise ValueError("hash mode needs a field template")
    check_template(key_template, writes.columns)
    check_template(field_template, writes.columns)
    missing = [c for c in value_cols if c not in writes.columns]
    if missing:
        raise ValueError(f"unknown value columns {missing}")
    guarded = _guard_nulls(writes, [key_template, field_template], value_cols, on_null)
    fields = F.array(*[F.struct(F.concat(render(field_template), F.lit(f"_{c}")).alias("field"),
                                as_text(F.col(c)).alias("value")) for c in value_cols])
    rows = guarded.select("seq", render(key_template).alias("key"), F.inline(fields))
    return _last_by_seq(rows, ["key", "field"])


def kv_set(writes: DataFrame, key_template: str, value_col: str, on_null: str = "error") -> DataFrame:
    """Set mode: every distinct value ever written under each key."""
    check_template(key_template, writes.columns)
    rows = _guard_nulls(writes, [key_template], [value_col], on_null)
    return rows.select(render(key_template).alias("key"),
                       as_text(F.col(value_col)).alias("member")).distinct()


def kv_sorted_set(writes: DataFrame, key_template: str, value_col: str,
                  score_col: str | None = None, on_null: str = "error") -> DataFrame:
    """Sorted-set mode.  Without a score column the writer issues a plain set
    add, so the content equals set mode; with one, each member keeps the score
    of its last write."""
    if score_col is None:
        return kv_set(writes, key_template, value_col, on_null)
    check_template(key_template, writes.columns)
    rows = _guard_nulls(writes, [key_template], [value_col, score_col], on_null).select(
        "seq", render(key_template).alias("key"), as_text(F.col(value_col)).alias("member"),
        F.col(score_col).cast("double").alias("value"))
    return _last_by_seq(rows, ["key", "member"]).withColumnRenamed("value", "score")


def _expiry_micros(seconds: int) -> Column:
    return F.lit(int(seconds) * 1_000_000)


def kv_expiring_string(writes: DataFrame, key_template: str, value_col: str, expire_seconds: int,
                       as_of: Column, time_col: str = "emitted_at", on_null: str = "error") -> DataFrame:
    """String mode when every write resets the key's expiry: the content at
    ``as_of``.  A key is alive while ``as_of`` is before its last write's time
    plus the expiry."""
    check_template(key_template, writes.columns)
    rows = (_guard_nulls(writes.where(F.col(time_col) <= as_of), [key_template], [value_col], on_null)
            .select("seq", render(key_template).alias("key"),
                    F.struct(as_text(F.col(value_col)).alias("value"), F.col(time_col).alias("t")).alias("w")))
    last = rows.groupBy("key").agg(F.max(F.struct("seq", "w")).alias("_last"))
    expires = F.timestamp_micros(F.unix_micros(F.col("_last.w.t")) + _expiry_micros(expire_seconds))
    return (last.select("key", F.col("_last.w.value").alias("value"), expires.alias("expires_at"))
            .where(as_of < F.col("expires_at")))


def kv_expiring_set(writes: DataFrame, key_template: str, value_col: str, expire_seconds: int,
                    as_of: Column, time_col: str = "emitted_at", on_null: str = "error") -> DataFrame:
    """Set mode when every write resets expiry and an expired key loses all
    members: the content at ``as_of``.

    A key's writes in ``seq`` order form lives; a write starts a new life when
    it comes at or after the previous write's time plus the expiry.  A key
    alive at ``as_of`` holds the members written during its last life, that
    is, at or after its last life-starting write.  The previous write of each
    write comes from a bucketed scan, so a key with a large share of writes
    is spread over many tasks.
    """
    check_template(key_template, writes.columns)
    rows = (_guard_nulls(writes.where(F.col(time_col) <= as_of), [key_template], [value_col], on_null)
            .select("seq", render(key_template).alias("key"),
                    as_text(F.col(value_col)).alias("member"), F.unix_micros(F.col(time_col)).alias("_t")))
    expiry = _expiry_micros(expire_seconds)
    rows = with_neighbour(rows, ["key"], ["seq"], range_bucket(writes, F.col("seq")), ["_t"], "previous", prefix="_p")
    rows = rows.withColumn("_starts", F.col("_pseq").isNull() | (F.col("_t") >= F.col("_p_t") + expiry))
    lives = (rows.groupBy("key")
             .agg(F.max(F.when(F.col("_starts"), F.col("seq"))).alias("_life_start"),
                  F.max(F.struct("seq", "_t")).alias("_last")))
    alive = lives.where(F.unix_micros(as_of) < F.col("_last._t") + expiry).select("key", "_life_start")
    return (rows.join(alive, "key").where(F.col("seq") >= F.col("_life_start"))
            .select("key", "member").distinct())


def kv_mirror(changelog: DataFrame, row_key: list[str], key_template: str, value_col: str) -> DataFrame:
    """A true mirror of the changelog's current rows: per source row (``row_key``)
    the last row kind decides whether it exists; deleted rows leave the store.
    When several current rows render one key, the later one wins."""
    check_template(key_template, changelog.columns)
    last = (changelog.groupBy(*row_key)
            .agg(F.max(F.struct("seq", "row_kind", *[F.col(c) for c in changelog.columns
                                                      if c not in row_key + ["seq", "row_kind"]]))
                 .alias("_last")))
    current = last.where(F.col("_last.row_kind").isin(*UPSERT_KINDS)).select(
        *row_key, "_last.*")
    rows = current.select("seq", render(key_template).alias("key"), as_text(F.col(value_col)).alias("value"))
    return _last_by_seq(rows, ["key"])
