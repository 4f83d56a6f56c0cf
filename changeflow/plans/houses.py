"""Jobs over a single change log: current tables, compaction, audits and history.

Each job takes ``(spark, source_dir)``, reads the landed tables it needs and
returns a DataFrame; the work is in the DataFrame operators it composes.
The ``*_SQL`` constants state the same results in plain SQL over the landed
tables; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import change_key, instant, nulls_equal_all, utc_date
from changeflow.operators.changes import (
    compact_changes, current_rows, distinct_changes, filter_changes, latest_changes,
    to_row_kinds,
)
from changeflow.operators.sequences import range_bucket, with_least_after, with_neighbour, with_sessions
from changeflow.sources.tables import HOUSE_FIELDS, read_table

HOUSE_COLUMNS = [name for name, _ in HOUSE_FIELDS]
AS_OF = "2026-03-15 12:00:00"


def _houses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "house_changes")


# -- current tables ----------------------------------------------------------

def current_houses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current contents of the house table: last change per HOUSE_ID, unless a delete."""
    return current_rows(_houses(spark, source_dir), "HOUSE_ID")


CURRENT_HOUSES_SQL = """
WITH k AS (
  SELECT CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k, seq, op, "after" AS a
  FROM house_changes),
l AS (SELECT * FROM k WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1)
SELECT unnest(a) FROM l WHERE op <> 'd'
"""


def current_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current site-to-warehouse mapping: last change per exact SITE_CODE, unless a delete."""
    rows = current_rows(read_table(spark, source_dir, "site_changes"), "SITE_CODE")
    return rows.select("SITE_CODE", "WAREHOUSE_CODE", "SITE_COS_NAME")


CURRENT_SITES_SQL = """
WITH k AS (
  SELECT CASE WHEN op = 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS k, seq, op, "after" AS a
  FROM site_changes),
l AS (SELECT * FROM k WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1)
SELECT a.SITE_CODE, a.WAREHOUSE_CODE, a.SITE_COS_NAME FROM l WHERE op <> 'd'
"""


def current_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current member table: last change per ID, unless a delete."""
    return current_rows(read_table(spark, source_dir, "member_changes"), "ID")


CURRENT_MEMBERS_SQL = """
WITH k AS (
  SELECT CASE WHEN op = 'd' THEN "before".ID ELSE "after".ID END AS k, seq, op, "after" AS a
  FROM member_changes),
l AS (SELECT * FROM k WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1)
SELECT a.ID, a.USER_NAME, a.SEX FROM l WHERE op <> 'd'
"""


def houses_as_of(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The house table as it stood at ``as_of`` (UTC): only changes committed by then."""
    changes = _houses(spark, source_dir).where(F.col("commit_time") <= instant(as_of))
    return current_rows(changes, "HOUSE_ID")


HOUSES_AS_OF_SQL = """
WITH k AS (
  SELECT CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k, seq, op, "after" AS a
  FROM house_changes WHERE commit_time <= TIMESTAMPTZ '2026-03-15 12:00:00+00'),
l AS (SELECT * FROM k WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1)
SELECT unnest(a) FROM l WHERE op <> 'd'
"""


def cdc_snapshot_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """The house table as of its initial snapshot: ``r`` rows only, last per HOUSE_ID."""
    snap = _houses(spark, source_dir).where(F.col("op") == "r")
    return latest_changes(snap, F.col("after.HOUSE_ID")).select("after.*")


CDC_SNAPSHOT_ONLY_SQL = """
WITH l AS (SELECT * FROM house_changes WHERE op = 'r' AND "after".HOUSE_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "after".HOUSE_ID ORDER BY seq DESC) = 1)
SELECT unnest("after") FROM l
"""


# -- change-log reshaping ----------------------------------------------------

def snapshot_position(changes: DataFrame) -> int | None:
    """Log position up to which the initial snapshot already reflects every change."""
    row = changes.where(F.col("op") == "r").agg(F.max("seq").alias("p")).first()
    return None if row is None else row["p"]


def snapshot_then_changes(changes: DataFrame, position: int | None) -> DataFrame:
    """Snapshot rows, then every later change; changes the snapshot holds are dropped."""
    later = (F.col("seq") > F.lit(position)) if position is not None else F.lit(True)
    return distinct_changes(changes.where((F.col("op") == "r") | later))


def cdc_snapshot_then_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The house feed as snapshot plus later changes, with no gap and no overlap."""
    changes = _houses(spark, source_dir)
    position = snapshot_position(changes)
    return (snapshot_then_changes(changes, position)
            .select("seq", "op", change_key("HOUSE_ID").alias("house_id")))


CDC_SNAPSHOT_THEN_CHANGES_SQL = """
WITH p AS (SELECT max(seq) AS p FROM house_changes WHERE op = 'r')
SELECT DISTINCT seq, op, CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS house_id
FROM house_changes, p WHERE op = 'r' OR seq > p.p
"""


BOUND_HOUSE_FIELDS = ["SITE_CODE", "HOUSE_CODE", "HOUSE_NAME", "TEMPERATURE", "TEMPERATE_ZONE"]


def bind_schema(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Bind a change log to declared columns, matched by name; undeclared
    columns are dropped from both images and a missing image stays NULL."""
    def reduce(image: str):
        col = F.col(image)
        return F.when(col.isNotNull(), F.struct(*[col[f].alias(f) for f in fields])).alias(image)
    return distinct_changes(changes.select("seq", "op", reduce("before"), reduce("after")))


def cdc_bind_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The house log bound to the five-column declaration of the basic area sync."""
    return bind_schema(_houses(spark, source_dir), BOUND_HOUSE_FIELDS)


def row_kinds(changes: DataFrame) -> DataFrame:
    return to_row_kinds(distinct_changes(changes),
                        {"house_id": "HOUSE_ID", "site_code": "SITE_CODE",
                         "rec_status": "REC_STATUS"}).drop("image")


def house_row_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    """House changes as ``+I``/``-U``/``+U``/``-D`` rows."""
    return row_kinds(_houses(spark, source_dir))


ROW_KINDS_SQL = """
WITH c AS (SELECT DISTINCT seq, op, "before" AS b, "after" AS a FROM house_changes),
r AS (
  SELECT seq, 0 AS pos, '+I' AS row_kind, a AS img FROM c WHERE op IN ('r', 'c')
  UNION ALL SELECT seq, 0, '-U', b FROM c WHERE op = 'u'
  UNION ALL SELECT seq, 1, '+U', a FROM c WHERE op = 'u'
  UNION ALL SELECT seq, 0, '-D', b FROM c WHERE op = 'd')
SELECT seq, pos, row_kind, img.HOUSE_ID AS house_id, img.SITE_CODE AS site_code,
  img.REC_STATUS AS rec_status FROM r
"""


def preview_row_kinds(spark: SparkSession, source_dir: str, rows: int = 100) -> DataFrame:
    """The first rows of the house table's row-kind log, in log order (a table preview)."""
    return house_row_kinds(spark, source_dir).orderBy("seq", "pos").limit(rows)


PREVIEW_ROW_KINDS_SQL = f"SELECT * FROM ({ROW_KINDS_SQL}) ORDER BY seq, pos LIMIT 100"


def drop_replayed_changes(spark: SparkSession, source_dir: str,
                          output: str | None = None) -> DataFrame:
    """The house log with repeated deliveries removed, counting the copies.

    When ``output`` is given, the de-duplicated log is also written there.
    """
    changes = _houses(spark, source_dir)
    if output:
        distinct_changes(changes).write.parquet(output)
    return (changes.select("seq", "op", change_key("HOUSE_ID").alias("house_id"))
            .groupBy("seq", "op", "house_id").agg(F.count(F.lit(1)).alias("copies")))


DROP_REPLAYED_CHANGES_SQL = """
SELECT seq, any_value(op) AS op,
  any_value(CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END) AS house_id,
  count(*) AS copies
FROM house_changes GROUP BY seq
"""


def compact_house_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One net change per house over the whole log."""
    out = compact_changes(_houses(spark, source_dir), "HOUSE_ID")
    return out.select(
        F.col("_key").alias("house_id"), "first_seq", "last_seq", "changes", "net_op",
        F.col("before.SITE_CODE").alias("before_site_code"),
        F.col("after.SITE_CODE").alias("after_site_code"),
        F.col("after.REC_STATUS").alias("after_rec_status"))


COMPACT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT seq, op, "before" AS b, "after" AS a,
  CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k FROM house_changes),
g AS (SELECT k, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS changes,
  first(b ORDER BY seq) AS b, last(a ORDER BY seq) AS a FROM c GROUP BY k)
SELECT k AS house_id, first_seq, last_seq, changes,
  CASE WHEN b IS NULL AND a IS NOT NULL THEN 'c' WHEN b IS NOT NULL AND a IS NOT NULL THEN 'u' ELSE 'd' END AS net_op,
  b.SITE_CODE AS before_site_code, a.SITE_CODE AS after_site_code, a.REC_STATUS AS after_rec_status
FROM g
"""


def daily_net_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One net change per house per UTC day of commit, as a keyed sink flushes daily."""
    out = compact_changes(_houses(spark, source_dir), "HOUSE_ID",
                          group_cols=[utc_date(F.col("commit_time")).alias("day")])
    return out.select("day", F.col("_key").alias("house_id"), "changes", "last_seq", "net_op",
                      F.col("after.REC_STATUS").alias("after_rec_status"))


DAILY_NET_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT seq, op, "before" AS b, "after" AS a, commit_time,
  CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k FROM house_changes),
g AS (SELECT CAST(commit_time AT TIME ZONE 'UTC' AS DATE) AS day, k, count(*) AS changes,
  max(seq) AS last_seq, first(b ORDER BY seq) AS b, last(a ORDER BY seq) AS a FROM c GROUP BY ALL)
SELECT day, k AS house_id, changes, last_seq,
  CASE WHEN b IS NULL AND a IS NOT NULL THEN 'c' WHEN b IS NOT NULL AND a IS NOT NULL THEN 'u' ELSE 'd' END AS net_op,
  a.REC_STATUS AS after_rec_status
FROM g
"""


def is_active(image) -> "F.Column":
    """The area sync's status filter: REC_STATUS equals the string '1' exactly."""
    return image["REC_STATUS"] == F.lit("1")


def filter_changes_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """House changes seen through the active-status filter."""
    out = filter_changes(_houses(spark, source_dir), is_active, "HOUSE_ID")
    return out.select("seq", "op", F.col("_key").alias("house_id"))


FILTER_CHANGES_ACTIVE_SQL = """
WITH c AS (SELECT DISTINCT seq, op, "before" AS b, "after" AS a FROM house_changes),
f AS (SELECT *, coalesce(b IS NOT NULL AND b.REC_STATUS = '1', false) AS pb,
  coalesce(a IS NOT NULL AND a.REC_STATUS = '1', false) AS pa FROM c)
SELECT seq,
  CASE WHEN pa AND pb THEN 'u' WHEN pa AND op = 'r' THEN 'r' WHEN pa THEN 'c' ELSE 'd' END AS op,
  CASE WHEN pa THEN a.HOUSE_ID ELSE b.HOUSE_ID END AS house_id
FROM f WHERE pa OR pb
"""


# -- audits ----------------------------------------------------------------

def validate_changes(changes: DataFrame, key_field: str) -> DataFrame:
    """Every envelope rule each change breaks, as ``seq, rule`` rows."""
    op, b, a = F.col("op"), F.col("before"), F.col("after")
    known = op.isin("r", "c", "u", "d")
    mismatch = ((op.isin("r", "c") & b.isNotNull()) | (op.isin("u", "d") & b.isNull())
                | ((op == "d") & a.isNotNull()) | (op.isin("r", "c", "u") & a.isNull()))
    null_key = ((b.isNotNull() & b[key_field].isNull()) | (a.isNotNull() & a[key_field].isNull()))
    key_changed = ((op == "u") & b.isNotNull() & a.isNotNull()
                   & ~b[key_field].eqNullSafe(a[key_field]))
    rules = F.array(
        F.when(~F.coalesce(known, F.lit(False)), F.lit("bad_op")),
        F.when(mismatch, F.lit("image_mismatch")),
        F.when(null_key, F.lit("null_key")),
        F.when(key_changed, F.lit("key_changed")))
    return (distinct_changes(changes)
            .select("seq", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def validate_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of the house log that break an envelope rule, one row per broken rule."""
    return validate_changes(_houses(spark, source_dir), "HOUSE_ID")


def split_valid_changes(changes: DataFrame, key_field: str) -> tuple[DataFrame, DataFrame]:
    """Split a log into changes that pass every rule and the rejected ones with their rules."""
    rejected = validate_changes(changes, key_field)
    bad = rejected.groupBy("seq").agg(F.collect_set("rule").alias("rules"))
    valid = changes.join(bad.select("seq"), "seq", "left_anti")
    return valid, changes.join(bad, "seq", "inner")


VALIDATE_CHANGE_LOG_SQL = """
WITH c AS (SELECT DISTINCT seq, op, "before" AS b, "after" AS a FROM house_changes)
SELECT seq, 'bad_op' AS rule FROM c WHERE op IS NULL OR op NOT IN ('r', 'c', 'u', 'd')
UNION ALL SELECT seq, 'image_mismatch' FROM c WHERE (op IN ('r', 'c') AND b IS NOT NULL)
  OR (op IN ('u', 'd') AND b IS NULL) OR (op = 'd' AND a IS NOT NULL) OR (op IN ('r', 'c', 'u') AND a IS NULL)
UNION ALL SELECT seq, 'null_key' FROM c WHERE (b IS NOT NULL AND b.HOUSE_ID IS NULL)
  OR (a IS NOT NULL AND a.HOUSE_ID IS NULL)
UNION ALL SELECT seq, 'key_changed' FROM c WHERE op = 'u' AND b IS NOT NULL AND a IS NOT NULL
  AND b.HOUSE_ID IS DISTINCT FROM a.HOUSE_ID
"""


def _keyed_history(changes: DataFrame, key_field: str) -> DataFrame:
    return distinct_changes(changes).withColumn("_key", change_key(key_field))


def _seq_range(spark: SparkSession, source_dir: str) -> Column:
    return range_bucket(_houses(spark, source_dir), F.col("seq"))


def log_gap_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates and deletes whose old image does not continue the house's previous new image."""
    hist = _keyed_history(_houses(spark, source_dir), "HOUSE_ID").select(
        "seq", "op", "before", "after", "_key")
    hist = with_neighbour(hist, ["_key"], ["seq"], _seq_range(spark, source_dir), ["after"])
    same = nulls_equal_all([(F.col("prev_after")[c], F.col("before")[c]) for c in HOUSE_COLUMNS])
    gap = F.col("prev_seq").isNull() | F.col("prev_after").isNull() | ~same
    return (hist.where(F.col("op").isin("u", "d") & gap)
            .select("seq", F.col("_key").alias("house_id"), "prev_seq"))


LOG_GAP_CHECK_SQL = """
WITH c AS (SELECT DISTINCT seq, op, "before" AS b, "after" AS a,
  CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k FROM house_changes),
h AS (SELECT *, lag(seq) OVER (PARTITION BY k ORDER BY seq) AS prev_seq,
  lag(a) OVER (PARTITION BY k ORDER BY seq) AS pa FROM c)
SELECT seq, k AS house_id, prev_seq FROM h
WHERE op IN ('u', 'd') AND (prev_seq IS NULL OR pa IS NULL OR pa IS DISTINCT FROM b)
"""


def pre_snapshot_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes captured before a snapshot row of the same house, which the snapshot supersedes."""
    rows = distinct_changes(_houses(spark, source_dir).select("seq", "op", change_key("HOUSE_ID").alias("house_id"))
                            .where("house_id is not null"))
    snapshot = F.when(F.col("op") == "r", F.col("seq"))
    marked = with_least_after(rows, ["house_id"], ["seq"], _seq_range(spark, source_dir), snapshot, "snapshot_seq")
    return (marked.where(F.col("op").isin("c", "u", "d") & F.col("snapshot_seq").isNotNull())
            .select("seq", "house_id", "op", "snapshot_seq"))


PRE_SNAPSHOT_OVERLAP_SQL = """
WITH c AS (SELECT DISTINCT seq, op, CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k
  FROM house_changes)
SELECT x.seq, x.k AS house_id, x.op, min(r.seq) AS snapshot_seq
FROM c x JOIN c r ON r.k = x.k AND r.op = 'r' AND r.seq > x.seq
WHERE x.op IN ('c', 'u', 'd') GROUP BY x.seq, x.k, x.op
"""


def house_site_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates that move a house to another site (exact comparison, NULLs equal)."""
    moved = (F.col("op") == "u") & ~F.col("before.SITE_CODE").eqNullSafe(F.col("after.SITE_CODE"))
    return distinct_changes(_houses(spark, source_dir).where(moved).select(
        "seq", F.col("after.HOUSE_ID").alias("house_id"),
        F.col("before.SITE_CODE").alias("from_site"), F.col("after.SITE_CODE").alias("to_site"),
        "commit_time"))


HOUSE_SITE_MOVES_SQL = """
SELECT DISTINCT seq, "after".HOUSE_ID AS house_id, "before".SITE_CODE AS from_site,
  "after".SITE_CODE AS to_site, commit_time
FROM house_changes WHERE op = 'u' AND "before".SITE_CODE IS DISTINCT FROM "after".SITE_CODE
"""


# -- history ----------------------------------------------------------------

def house_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every house with the interval during which it was current."""
    hist = _keyed_history(_houses(spark, source_dir), "HOUSE_ID").select(
        "seq", "op", "after", "commit_time", "_key")
    hist = with_neighbour(hist, ["_key"], ["seq"], _seq_range(spark, source_dir),
                          ["commit_time"], "next")
    return hist.where(F.col("op").isin("r", "c", "u")).select(
        "seq", F.col("_key").alias("house_id"), F.col("commit_time").alias("valid_from"),
        F.col("next_commit_time").alias("valid_to"), "next_seq",
        F.col("next_seq").isNull().alias("is_current"),
        F.col("after.SITE_CODE").alias("site_code"), F.col("after.TEMPERATURE").alias("temperature"),
        F.col("after.REC_STATUS").alias("rec_status"))


HOUSE_HISTORY_INTERVALS_SQL = """
WITH c AS (SELECT DISTINCT seq, op, "after" AS a, commit_time,
  CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k FROM house_changes),
h AS (SELECT *, lead(seq) OVER (PARTITION BY k ORDER BY seq) AS next_seq,
  lead(commit_time) OVER (PARTITION BY k ORDER BY seq) AS valid_to FROM c)
SELECT seq, k AS house_id, commit_time AS valid_from, valid_to, next_seq, next_seq IS NULL AS is_current,
  a.SITE_CODE AS site_code, a.TEMPERATURE AS temperature, a.REC_STATUS AS rec_status
FROM h WHERE op IN ('r', 'c', 'u')
"""


def hot_keys_topk(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The houses with the most changes (a top-k report)."""
    keyed = (_houses(spark, source_dir).select("seq", change_key("HOUSE_ID").alias("house_id"))
             .distinct())
    counts = keyed.groupBy("house_id").agg(F.count(F.lit(1)).alias("changes"))
    return _rank_top(counts, [F.col("changes").desc(), F.col("house_id").asc()], k,
                     ["house_id", "changes"])


def _rank_top(df: DataFrame, order, k: int, cols: list[str]) -> DataFrame:
    """Top-k rows by ``order`` numbered 1..k.  The limit runs per partition
    first, so only k rows per partition reach the final ranking."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


HOT_KEYS_TOPK_SQL = """
WITH c AS (SELECT DISTINCT seq, CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k
  FROM house_changes),
g AS (SELECT k AS house_id, count(*) AS changes FROM c GROUP BY k)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, house_id) AS INTEGER) AS rank, house_id, changes
FROM g ORDER BY changes DESC, house_id LIMIT 20
"""


def change_bursts_per_key(spark: SparkSession, source_dir: str, gap_minutes: int = 30,
                          min_changes: int = 5) -> DataFrame:
    """Sessions of rapid changes to one house: gaps under ``gap_minutes``, at least ``min_changes``."""
    hist = (_houses(spark, source_dir).where(F.col("op").isin("c", "u", "d"))
            .select("seq", "commit_time", change_key("HOUSE_ID").alias("house_id")).distinct())
    gap = gap_minutes * 60_000_000
    sessions = with_sessions(hist, ["house_id"], ["seq"], F.unix_micros("commit_time"),
                             _seq_range(spark, source_dir), lambda g: g >= F.lit(gap))
    return (sessions.groupBy("house_id", "_session")
            .agg(F.min("commit_time").alias("session_start"), F.max("commit_time").alias("session_end"),
                 F.count(F.lit(1)).alias("changes"))
            .where(F.col("changes") >= min_changes)
            .select("house_id", "session_start", "session_end", "changes"))


CHANGE_BURSTS_PER_KEY_SQL = """
WITH c AS (SELECT DISTINCT seq, commit_time, CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k
  FROM house_changes WHERE op IN ('c', 'u', 'd')),
f AS (SELECT *, CASE WHEN lag(commit_time) OVER w IS NULL
    OR commit_time - lag(commit_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
  FROM c WINDOW w AS (PARTITION BY k ORDER BY seq)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY k ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT k AS house_id, min(commit_time) AS session_start, max(commit_time) AS session_end, count(*) AS changes
FROM s GROUP BY k, sid HAVING count(*) >= 5
"""


def approx_distinct_changed_houses(spark: SparkSession, source_dir: str,
                                   relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: exact change count and an estimate of distinct houses changed."""
    keyed = (_houses(spark, source_dir).where(F.col("op").isin("c", "u", "d"))
             .select("seq", utc_date(F.col("commit_time")).alias("day"),
                     change_key("HOUSE_ID").alias("house_id"))
             .distinct())
    return keyed.groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("house_id", relative_error).cast("double").alias("houses_est"))


def append_constant(spark: SparkSession, source_dir: str, value: int = 111) -> DataFrame:
    """Every member change passed through with one extra constant column."""
    keyed = read_table(spark, source_dir, "member_changes").select("seq", "op", change_key("ID").alias("id"))
    return distinct_changes(keyed).withColumn("extra", F.lit(value).cast("int"))


APPEND_CONSTANT_SQL = """
SELECT DISTINCT seq, op, CASE WHEN op = 'd' THEN "before".ID ELSE "after".ID END AS id, 111 AS extra
FROM member_changes
"""

CDC_BIND_SCHEMA_SQL = """
SELECT DISTINCT seq, op,
  CASE WHEN "before" IS NOT NULL THEN {'SITE_CODE': "before".SITE_CODE, 'HOUSE_CODE': "before".HOUSE_CODE,
    'HOUSE_NAME': "before".HOUSE_NAME, 'TEMPERATURE': "before".TEMPERATURE, 'TEMPERATE_ZONE': "before".TEMPERATE_ZONE} END AS "before",
  CASE WHEN "after" IS NOT NULL THEN {'SITE_CODE': "after".SITE_CODE, 'HOUSE_CODE': "after".HOUSE_CODE,
    'HOUSE_NAME': "after".HOUSE_NAME, 'TEMPERATURE': "after".TEMPERATURE, 'TEMPERATE_ZONE': "after".TEMPERATE_ZONE} END AS "after"
FROM house_changes
"""
