"""Store keys that expire while writes stream in, each removal with what it removed.

Every write sets its key's expiry anew, so a key lives as long as no two
neighbouring writes are an expiry or more apart.  Writes that fall into the same
period of one expiry's length are never that far apart.  One row for each key,
period and member is therefore all that is kept of the writes, and a key's lives
follow from one row for each of its periods, however many writes it had.  Late and
repeated writes change nothing but the lives they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.kv import UPSERT_KINDS
from changeflow.sinks.batches import BatchFolders
from changeflow.sinks.versioned import VersionedTable

_STORED = [T.StructField("_order", T.LongType()), T.StructField("_deleted", T.BooleanType())]


def _table(spark: SparkSession, root: str, key: dict[str, T.DataType], values: dict[str, T.DataType], snapshot_every: int) -> VersionedTable:
    schema = T.StructType([T.StructField(n, t) for n, t in key.items()] + _STORED + [T.StructField(n, t) for n, t in values.items()])
    return VersionedTable(spark, root, list(key), schema, snapshot_every, part_by=["key"])


def key_lives(spans: DataFrame, expiry: int) -> DataFrame:
    """``key, created, last, members`` of every life of every key; times in microseconds.

    ``spans`` holds ``key, period, member, first, last``.  The window runs over one
    row for each period of a key.
    """
    periods = spans.groupBy("key", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("key").orderBy("period")
    before = F.lag("last").over(order)
    periods = periods.withColumn("starts", F.when(before.isNull() | (F.col("first") - before >= expiry), 1).otherwise(0))
    periods = periods.withColumn("life", F.sum("starts").over(order))
    members = (spans.select("key", "period", "member").join(periods.select("key", "period", "life"), ["key", "period"])
               .select("key", "life", "member").distinct().groupBy("key", "life").agg(F.count("*").alias("members")))
    return (periods.groupBy("key", "life").agg(F.min("first").alias("created"), F.max("last").alias("last"))
            .join(members, ["key", "life"]).drop("life"))


class KeyExpiries:
    """Applies batches of a changelog to the content of a set-mode store and records the keys that expire.

    Time is the greatest ``emitted_at`` so far.  As it passes, keys expire that get no
    further write.  A write that comes late may join two lives; the removal
    between them is then taken back.
    """

    def __init__(self, spark: SparkSession, state_dir: str, key: Column, member: Column, expire_seconds: int, snapshot_every: int = 20):
        self.spark, self.root, self.key, self.member = spark, state_dir.rstrip("/"), key, member
        self.expiry = expire_seconds * 1_000_000
        text, whole = T.StringType(), T.LongType()
        self.spans = _table(spark, f"{self.root}/spans", {"key": text, "period": whole, "member": text}, {"first": whole, "last": whole}, snapshot_every)
        self.ends = _table(spark, f"{self.root}/ends", {"key": text}, {"last": whole}, snapshot_every)
        self.removals = _table(spark, f"{self.root}/removals", {"key": text, "expired": whole}, {"created": whole, "members": whole}, snapshot_every)
        self.clock = BatchFolders(spark, f"{self.root}/clock")

    def initialize(self) -> "KeyExpiries":
        return self

    def _time(self, batch_id: int) -> int | None:
        """The time reached after a batch, which one row holds."""
        if batch_id < 0:
            return None
        return self.clock.read(T.StructType([T.StructField("now", T.LongType())]), [batch_id]).first()["now"]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        at, stored = F.unix_micros("emitted_at"), [F.lit(int(batch_id)).alias("_order"), F.lit(False).alias("_deleted")]
        before = self._time(batch_id - 1)
        self.clock.write(batch.agg(F.greatest(F.max(at), F.lit(before).cast("long")).alias("now")), batch_id)
        now = self._time(batch_id)
        writes = (batch.where(F.col("row_kind").isin(*UPSERT_KINDS) & at.isNotNull())
                  .select(self.key.alias("key"), self.member.alias("member"), at.alias("at")).where("key is not null and member is not null")
                  .groupBy("key", F.floor(F.col("at") / self.expiry).alias("period"), "member")
                  .agg(F.min("at").alias("first"), F.max("at").alias("last")))
        known = self.spans.latest(before=batch_id, keys=writes.select("key", "period", "member")) if batch_id else None
        merged = writes if known is None else writes.unionByName(known.select(writes.columns))
        self.spans.write(merged.groupBy("key", "period", "member").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                         .select("*", *stored), batch_id)
        touched = self.spans.batch(batch_id).groupBy("key").agg(F.max("last").alias("last"))
        if batch_id:
            ends = self.ends.latest(before=batch_id, keys=touched.select("key")).select("key", "last")
            touched = touched.unionByName(ends).groupBy("key").agg(F.max("last").alias("last"))
        self.ends.write(touched.select("*", *stored), batch_id)

        # Keys that were written, and those whose time has come since the batch before.
        due = self.ends.latest(before=batch_id + 1).where(
            (F.col("last") + self.expiry <= F.lit(now)) & (F.lit(before is None) | (F.col("last") + self.expiry > F.lit(before))))
        keys = self.ends.batch(batch_id).select("key").unionByName(due.select("key"))
        lives = key_lives(self.spans.latest(before=batch_id + 1, keys=keys), self.expiry)
        expired = lives.where(F.col("last") + self.expiry <= F.lit(now)).select(
            "key", (F.col("last") + self.expiry).alias("expired"), F.struct("created", "members").alias("new"))
        old = self.removals.latest(before=batch_id, keys=keys).where(~F.col("_deleted")) if batch_id else self.removals.versions(before=0)
        both = expired.join(old.select("key", "expired", F.struct("created", "members").alias("old")), ["key", "expired"], "full")
        self.removals.write(both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
            "key", "expired", stored[0], F.col("new").isNull().alias("_deleted"), "new.created", "new.members"), batch_id)

    def current(self) -> DataFrame:
        """All removals so far: ``key, expired_at, created_at, members``."""
        return self.removals.current().select("key", F.timestamp_micros("expired").alias("expired_at"),
                                              F.timestamp_micros("created").alias("created_at"), "members")


STREAM_KEY_EXPIRIES_SQL = """
WITH w AS (SELECT DISTINCT 's:' || shop AS key, CAST(n AS VARCHAR) AS member, seq, emitted_at AS t FROM count_changelog WHERE row_kind IN ('+I', '+U')),
p AS (SELECT *, lag(t) OVER (PARTITION BY key ORDER BY t, seq) AS before FROM w),
l AS (SELECT *, sum(CASE WHEN before IS NULL OR t >= before + INTERVAL 86400 SECOND THEN 1 ELSE 0 END)
  OVER (PARTITION BY key ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS life FROM p)
SELECT key, max(t) + INTERVAL 86400 SECOND AS expired_at, min(t) AS created_at, count(DISTINCT member) AS members
FROM l GROUP BY key, life HAVING max(t) + INTERVAL 86400 SECOND <= (SELECT max(emitted_at) FROM count_changelog)
"""
