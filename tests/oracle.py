"""Compare a Spark DataFrame with a SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["house_changes", "site_changes", "member_changes", "phone_ct", "raw_feed",
          "count_changelog"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, as_json=False):
    if value is None:
        return None
    if as_json and isinstance(value, str):
        try:
            return _norm(json.loads(value))
        except ValueError:
            return ("<bad json>", value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for row in df.collect():
        out.append(tuple(_norm(row[i], cols[i] in json_cols) for i in range(len(cols))))
    return out


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    return [tuple(_norm(r[i], cols[i] in json_cols) for i in range(len(cols))) for r in rel.fetchall()], cols


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same(df, con, sql, json_cols=(), ordered=False):
    got = spark_rows(df, json_cols)
    want, cols = duck_rows(con, sql, json_cols)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
