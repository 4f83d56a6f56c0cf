"""Approximate jobs stay within their error bounds of exact answers computed in DuckDB."""

import math
import os

from changeflow.plans import feed_jobs, houses
from tests.oracle import duck


def _source(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_distinct_changed_houses_within_five_percent(spark):
    source = _source()
    got = {r["day"]: (r["changes"], r["houses_est"])
           for r in houses.approx_distinct_changed_houses(spark, source).collect()}
    exact = duck(source).sql("""
        WITH c AS (SELECT DISTINCT seq, CAST(commit_time AT TIME ZONE 'UTC' AS DATE) AS day,
          CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k
          FROM house_changes WHERE op IN ('c', 'u', 'd'))
        SELECT day, count(*), count(DISTINCT k) FROM c GROUP BY day""").fetchall()
    assert len(got) == len(exact)
    for day, changes, distinct in exact:
        assert got[day][0] == changes
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_lag_quantiles_within_one_percent_rank(spark):
    source = _source()
    got = feed_jobs.replication_lag_quantiles(spark, source).collect()
    con = duck(source)
    lags = con.sql("WITH " + feed_jobs.DECODED_CTE + """
        SELECT table_name, time_bucket(INTERVAL 1 HOUR, ingest_time) AS hour,
          list(epoch_ms(ingest_time) - commit_ms ORDER BY epoch_ms(ingest_time) - commit_ms) AS lags
        FROM dec GROUP BY ALL""").fetchall()
    by_group = {(t, h.replace(tzinfo=None) if h.tzinfo is None else h.astimezone(None).replace(tzinfo=None)): l
                for t, h, l in lags}
    assert len(got) == len(lags)
    import datetime as dt
    for row in got:
        hour = row["hour"]
        key = None
        for (t, h), values in by_group.items():
            if t == row["table_name"] and abs((h - hour).total_seconds()) < 1:
                key = (t, h)
        assert key is not None
        values = by_group[key]
        n = len(values)
        assert row["messages"] == n and row["max_ms"] == values[-1]
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (row, col)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
    assert dt
