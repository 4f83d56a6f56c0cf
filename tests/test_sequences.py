"""Bucketed per-key scans equal plain per-key windows, including a key that
holds most rows and spans many buckets."""

import random
from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.sequences import (
    range_bucket, with_least_after, with_neighbour, with_running_count, with_sessions,
)


def _rows(seed=3, n=3000):
    # Random rows made up for the test; key 0 holds most of them.
    rng = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rng.choice([1, 2, 5, 40, 300])
        key = 0 if rng.random() < 0.6 else rng.choice([1, 2, 3, None])
        rows.append((key, i * 10 + rng.randint(0, 9), t, f"v{i}"))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k int, o long, t long, v string")


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_neighbours_match_windows(spark):
    df = _frame(spark)
    bucket = F.floor(F.col("t") / 97)
    w = Window.partitionBy("k").orderBy("o")
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        got = with_neighbour(df, ["k"], ["o"], bucket, ["v", "t"], direction, prefix="n_")
        want = df.select("*", fn("o").over(w).alias("n_o"), fn("v").over(w).alias("n_v"),
                         fn("t").over(w).alias("n_t"))
        cols = ["k", "o", "n_o", "n_v", "n_t"]
        assert _sorted(got, cols) == _sorted(want, cols)


def test_running_count_matches_row_number(spark):
    df = _frame(spark)
    got = with_running_count(df, ["k"], ["o"], F.floor(F.col("t") / 50))
    want = df.withColumn("_n", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert _sorted(got, ["k", "o", "_n"]) == _sorted(want, ["k", "o", "_n"])


def test_sessions_match_window_sessions(spark):
    df = _frame(spark)
    got = with_sessions(df, ["k"], ["o"], F.col("t"), F.floor(F.col("t") / 211), lambda g: g >= 40)
    w = Window.partitionBy("k").orderBy("o")
    prev = F.lag("t").over(w)
    flagged = df.withColumn("_new", F.when(prev.isNull() | (F.col("t") - prev >= 40), 1).otherwise(0))
    want = flagged.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert _sorted(got, ["k", "o", "_session"]) == _sorted(want, ["k", "o", "_session"])


def test_least_after_matches_a_window(spark):
    df = _frame(spark).withColumn("x", F.pmod(F.hash("v"), F.lit(1000)))
    w = Window.partitionBy("k").orderBy("o").rowsBetween(1, Window.unboundedFollowing)
    got = with_least_after(df, ["k"], ["o"], range_bucket(df, F.col("o"), 9), F.col("x"), "least")
    assert _sorted(got, ["k", "o", "least"]) == _sorted(df.withColumn("least", F.min("x").over(w)), ["k", "o", "least"])


def test_ranges_follow_the_order_and_do_not_grow_with_the_data(spark):
    for n in (10, 10_000):
        df = spark.range(n).withColumn("seq", F.col("id") * F.col("id"))
        placed = df.select("seq", range_bucket(df, F.col("seq"), 8).alias("b")).orderBy("seq").collect()
        assert [r.b for r in placed] == sorted(r.b for r in placed) and len({r.b for r in placed}) <= 8
    assert max(sum(r.b == b for r in placed) for b in range(8)) < 2000


# Made up: a house and a key whose clock steps back seven minutes along the log.
STEPS_BACK = [(1, "c", "10:00", None, "A"), (2, "u", "10:59", "A", "B"), (3, "u", "10:52", "B", "A"), (4, "u", "11:30", "A", "B")]


def test_jobs_follow_the_log_where_the_clock_steps_back(spark, tmp_path):
    from changeflow.plans import areas, houses
    from changeflow.sources.tables import HOUSE_LOG_SCHEMA, SITE_LOG_SCHEMA
    from tests.oracle import assert_same, duck

    def image(site):
        return None if site is None else {"HOUSE_ID": 1, "SITE_CODE": site}

    def at(clock):
        return datetime(2026, 3, 5, *map(int, clock.split(":")), tzinfo=timezone.utc)

    log = [{"seq": s, "op": op, "before": image(b), "after": image(a), "commit_time": at(t)} for s, op, t, b, a in STEPS_BACK]
    spark.createDataFrame(log, HOUSE_LOG_SCHEMA).write.parquet(f"{tmp_path}/house_changes.parquet")
    sites = [{"seq": i, "op": "c", "before": None, "after": {"SITE_CODE": site}, "commit_time": at(t)}
             for i, (site, t) in enumerate((s, t) for s in "AB" for t in ("10:30", "10:52", "10:55", "11:00", "11:31"))]
    spark.createDataFrame(sites, SITE_LOG_SCHEMA).write.parquet(f"{tmp_path}/site_changes.parquet")
    assert houses.log_gap_check(spark, str(tmp_path)).count() == 0
    history = houses.house_history_intervals(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r.next_seq for r in history] == [2, 3, 4, None]
    con = duck(str(tmp_path))
    for job, sql in ((areas.site_change_fanout, areas.SITE_CHANGE_FANOUT_SQL), (houses.change_bursts_per_key, houses.CHANGE_BURSTS_PER_KEY_SQL),
                     (houses.house_history_intervals, houses.HOUSE_HISTORY_INTERVALS_SQL)):
        assert_same(job(spark, str(tmp_path)), con, sql)


def test_expiry_follows_the_last_write_of_the_log(spark):
    from changeflow.operators.kv import kv_expiring_set

    def at(minute):
        return datetime(2026, 3, 5, 10, minute, tzinfo=timezone.utc)

    # The last write, at minute 5, comes after one at minute 50.
    writes = spark.createDataFrame([(1, "k", "a", at(0)), (2, "k", "b", at(50)), (3, "k", "c", at(5))],
                                   "seq long, k string, v string, emitted_at timestamp")
    alive = kv_expiring_set(writes, "${k}", "v", 600, F.lit(at(55)))
    assert alive.count() == 0
