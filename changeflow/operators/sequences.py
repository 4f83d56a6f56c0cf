"""Ordered scans within a key that stay balanced when one key is huge.

Previous/next row, running sums and gap-based sessions per key are window
functions, and a window puts all rows of a key in one task.  Here the order
column is cut into a fixed number of ranges that hold about equally many rows,
and windows run per (key, range), which spreads a hot key over as many tasks.
The only per-key window runs over one summary row per range.  Range boundaries
are then stitched with an equi-join on (key, range).

Ranges follow the order column itself, never a clock beside it, so the result
is right also where commit times step back along the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"_s_{k}"])
    return cond


def _summaries(df: DataFrame, keys: list[str], order: list[str], cols: list[str], last: bool,
               shift) -> DataFrame:
    agg = F.max if last else F.min
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])
    summary = df.groupBy(*keys, BUCKET).agg(agg(packed).alias("_edge"))
    w = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                             F.col(BUCKET).alias("_s_bucket"), shift("_edge").over(w).alias("_nb"))
    return summary


def with_neighbour(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                   cols: list[str], direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """Add, for every row, columns of the previous (or next) row of its key in
    ``order``: ``<prefix><col>`` for each of ``cols`` and of ``order``.
    NULL when there is none."""
    prev = direction == "previous"
    prefix = prefix or ("prev_" if prev else "next_")
    shift = F.lag if prev else F.lead
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    wanted = list(dict.fromkeys(order + cols))
    local = b.select("*", *[shift(c).over(w).alias(f"{prefix}{c}") for c in wanted],
                     shift(F.lit(1)).over(w).isNull().alias("_edge_row"))
    summary = _summaries(b, keys, order, [c for c in cols if c not in order], last=prev,
                         shift=F.lag if prev else F.lead)
    joined = local.join(summary, _key_match(local, summary, keys) & (local[BUCKET] == summary["_s_bucket"]),
                        "left")
    out = joined
    for c in wanted:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_edge_row"), F.col("_nb")[c])
                             .otherwise(F.col(f"{prefix}{c}")))
    return out.drop("_edge_row", "_nb", "_s_bucket", BUCKET, *[f"_s_{k}" for k in keys])


def _with_total(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: Column, name: str,
                total, join, frame: tuple[int, int], beyond: tuple[int, int]) -> DataFrame:
    """Add ``total`` of ``value`` over the ``frame`` of rows around each row within its key.

    ``beyond`` is the frame of whole buckets that complete it, and ``join``
    puts the two parts together.
    """
    b = df.withColumn(BUCKET, bucket).withColumn("_value", value)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(*frame)
    local = b.withColumn("_near", total("_value").over(w))
    wk = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(*beyond)
    rest = (b.groupBy(*keys, BUCKET).agg(total("_value").alias("_part"))
            .select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(BUCKET).alias("_s_bucket"),
                    total("_part").over(wk).alias("_far")))
    joined = local.join(rest, _key_match(local, rest, keys) & (local[BUCKET] == rest["_s_bucket"]))
    return (joined.withColumn(name, join(F.col("_near"), F.col("_far")))
            .drop("_value", "_near", "_far", "_s_bucket", BUCKET, *[f"_s_{k}" for k in keys]))


def with_running_sum(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: Column,
                     name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of its key up to each row in ``order``."""
    return _with_total(df, keys, order, bucket, value, name, F.sum,
                       lambda near, far: (near + F.coalesce(far, F.lit(0))).cast("long"),
                       (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1))


def with_running_count(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                       name: str = "_n") -> DataFrame:
    """Add the 1-based position of each row within its key in ``order``."""
    return with_running_sum(df, keys, order, bucket, F.lit(1), name)


def with_least_after(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: Column,
                     name: str) -> DataFrame:
    """Add the least ``value`` among the rows of its key after each row in ``order``; NULL for the last."""
    return _with_total(df, keys, order, bucket, value, name, F.min, F.least,
                       (1, Window.unboundedFollowing), (1, Window.unboundedFollowing))


def with_greatest_up_to(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: Column,
                        name: str, itself: bool = True) -> DataFrame:
    """Add the greatest ``value`` among the rows of its key before each row in ``order``, and with ``itself`` of that
    row too; NULL where there is none."""
    return _with_total(df, keys, order, bucket, value, name, F.max, F.greatest,
                       (Window.unboundedPreceding, 0 if itself else -1), (Window.unboundedPreceding, -1))


def with_sessions(df: DataFrame, keys: list[str], order: list[str], time_micros: Column,
                  bucket: Column, starts_new, name: str = "_session") -> DataFrame:
    """Number gap-based sessions within each key: a row starts a new session
    when ``starts_new(gap_micros)`` is true for the time since the previous row
    of its key (or when it is the key's first row).  ``name`` is the session's
    ordinal within the key (1-based)."""
    t = with_neighbour(df.withColumn("_t", time_micros), keys, order, bucket, ["_t"], "previous", prefix="_p")
    new = F.when(F.col("_p_t").isNull() | starts_new(F.col("_t") - F.col("_p_t")), 1).otherwise(0)
    return (with_running_sum(t, keys, order, bucket, new, name)
            .drop("_t", "_p_t", *[f"_p{c}" for c in order]))


def range_bucket(rows: DataFrame, order: Column, ranges: int = 64) -> Column:
    """Which of ``ranges`` ranges of ``order``, a whole number, a row lies in.

    The ranges hold about equally many of ``rows``; their number does not grow
    with the data.
    """
    ends = (rows.select(order.cast("long").alias("_order"))
            .approxQuantile("_order", [i / ranges for i in range(1, ranges)], 0.25 / ranges))
    ends = sorted({int(x) for x in ends})

    def place(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(order < F.lit(ends[middle]), place(low, middle)).otherwise(place(middle + 1, high))

    return place(0, len(ends))
