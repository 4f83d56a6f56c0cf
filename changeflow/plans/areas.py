"""Warehouse-area views: houses left-joined to their site mapping.

A house (storage area) belongs to a site by ``SITE_CODE``; the site mapping
gives the site's warehouse code and name.  The views here are the targets of
the area syncs -- active areas keyed by house id, and the audited and basic
area tables keyed by ``(wh_code, wms_wh_code, wh_area_code)`` -- together with
audits of those keys and point-in-time reconstructions.

Joins are plain equi-joins on the exact ``SITE_CODE`` string (case and
spaces matter, NULL matches nothing).  No broadcast is forced: adaptive
execution broadcasts the site side only when its measured size is under the
threshold, and otherwise splits the skewed partition of a site holding a
large share of houses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import MICROS_PER_DAY, change_key, instant, nulls_equal_all, same_mark
from changeflow.operators.changes import current_rows
from changeflow.operators.cuts import left_join_changes_at_cuts, versions_at_cuts
from changeflow.operators.sequences import range_bucket, with_least_after, with_running_sum
from changeflow.operators.spans import left_join_spans, merged_spans, row_spans, with_whole_rows
from changeflow.plans.houses import AS_OF, _rank_top
from changeflow.sources.tables import read_table

# Target column <- source column, in target order.  House columns come from
# the house image, site columns from the matched mapping.
AREA_COLUMNS = [
    ("wh_code", "house", "SITE_CODE"),
    ("wms_wh_code", "site", "WAREHOUSE_CODE"),
    ("wh_name", "site", "SITE_COS_NAME"),
    ("wh_area_code", "house", "HOUSE_CODE"),
    ("wh_area_name", "house", "HOUSE_NAME"),
    ("temperature_zone", "house", "TEMPERATE_ZONE"),
    ("area_temperature_info", "house", "TEMPERATURE"),
]
AUDIT_COLUMNS = [
    ("create_time", "house", "CREATE_TIME"),
    ("created_by", "house", "CREATED_BY"),
    ("update_time", "house", "UPDATE_TIME"),
    ("updated_by", "house", "UPDATED_BY"),
]
ACTIVE_AREA_COLUMNS = [("id", "house", "HOUSE_ID")] + AREA_COLUMNS + AUDIT_COLUMNS
AUDITED_AREA_COLUMNS = AREA_COLUMNS + AUDIT_COLUMNS
AREA_KEY = ["wh_code", "wms_wh_code", "wh_area_code"]


def _logs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, source_dir, "house_changes"),
            read_table(spark, source_dir, "site_changes"))


def area_row(house: Column, site: Column, columns) -> list[Column]:
    """Target columns from a house image and its matched site image."""
    src = {"house": house, "site": site}
    return [src[side][field].alias(name) for name, side, field in columns]


def join_sites(houses: DataFrame, sites: DataFrame) -> DataFrame:
    """Left-join current houses (``h`` struct) to current sites (``s`` struct)
    on the exact site code."""
    h = houses.select(F.struct(*[F.col(c) for c in houses.columns if c != "_seq"]).alias("h"),
                      *([F.col("_seq")] if "_seq" in houses.columns else []))
    s = sites.select(F.col("SITE_CODE").alias("_site_code"), F.struct("*").alias("s"))
    return h.join(s, F.col("h.SITE_CODE") == F.col("_site_code"), "left").drop("_site_code")


def current_houses_df(house_changes: DataFrame, with_seq: bool = False) -> DataFrame:
    rows = current_rows(house_changes, "HOUSE_ID", with_seq=with_seq)
    return rows.withColumnRenamed("seq", "_seq") if with_seq else rows


def active_areas(house_changes: DataFrame, site_changes: DataFrame) -> DataFrame:
    """Active warehouse areas: current houses with status '1' and their site mapping."""
    houses = current_houses_df(house_changes).where(F.col("REC_STATUS") == "1")
    sites = current_rows(site_changes, "SITE_CODE")
    joined = join_sites(houses, sites)
    return joined.select(*area_row(F.col("h"), F.col("s"), ACTIVE_AREA_COLUMNS))


def keyed_areas(house_changes: DataFrame, site_changes: DataFrame, columns) -> DataFrame:
    """Areas keyed by (wh_code, wms_wh_code, wh_area_code).  Rows with a NULL key
    part are left out; when several houses share a key, the house whose
    current change is latest writes the row."""
    houses = current_houses_df(house_changes, with_seq=True)
    sites = current_rows(site_changes, "SITE_CODE")
    rows = join_sites(houses, sites).select(
        "_seq", *area_row(F.col("h"), F.col("s"), columns))
    rows = rows.where(F.col("wh_code").isNotNull() & F.col("wms_wh_code").isNotNull()
                      & F.col("wh_area_code").isNotNull())
    value_cols = [name for name, _, _ in columns if name not in AREA_KEY]
    best = (rows.groupBy(*AREA_KEY)
            .agg(F.max(F.struct("_seq", *value_cols)).alias("_w")))
    return best.select(*[F.col(c) if c in AREA_KEY else F.col("_w")[c].alias(c)
                         for c, _, _ in columns])


def sync_active_areas_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The active-areas table computed from the whole change logs."""
    return active_areas(*_logs(spark, source_dir))


def sync_audited_areas_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audited area table (eleven columns, three-part key) from the whole logs."""
    return keyed_areas(*_logs(spark, source_dir), AUDITED_AREA_COLUMNS)


def sync_areas_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The basic seven-column area table (three-part key) from the whole logs."""
    return keyed_areas(*_logs(spark, source_dir), AREA_COLUMNS)


# DuckDB statements of the views above over the landed tables.
_CURRENT_CTES = """
hk AS (SELECT CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k, seq, op, "after" AS a
  FROM house_changes {hw}),
hl AS (SELECT * FROM hk WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1),
h AS (SELECT seq AS hseq, unnest(a) FROM hl WHERE op <> 'd'),
sk AS (SELECT CASE WHEN op = 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS k, seq, op, "after" AS a
  FROM site_changes {sw}),
sl AS (SELECT * FROM sk WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1),
s AS (SELECT a.WAREHOUSE_CODE, a.SITE_COS_NAME, a.SITE_CODE AS S_CODE FROM sl WHERE op <> 'd'),
j AS (SELECT h.*, s.* FROM h LEFT JOIN s ON h.SITE_CODE = s.S_CODE)
"""
_ACTIVE_SELECT = """
SELECT HOUSE_ID AS id, SITE_CODE AS wh_code, WAREHOUSE_CODE AS wms_wh_code, SITE_COS_NAME AS wh_name,
  HOUSE_CODE AS wh_area_code, HOUSE_NAME AS wh_area_name, TEMPERATE_ZONE AS temperature_zone,
  TEMPERATURE AS area_temperature_info, CREATE_TIME AS create_time, CREATED_BY AS created_by,
  UPDATE_TIME AS update_time, UPDATED_BY AS updated_by
FROM j WHERE REC_STATUS = '1'
"""
SYNC_ACTIVE_AREAS_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + _ACTIVE_SELECT
ACTIVE_AREAS_AS_OF_SQL = "WITH " + _CURRENT_CTES.format(
    hw="WHERE commit_time <= TIMESTAMPTZ '2026-03-15 12:00:00+00'",
    sw="WHERE commit_time <= TIMESTAMPTZ '2026-03-15 12:00:00+00'") + _ACTIVE_SELECT
INITIAL_LOAD_ACTIVE_AREAS_SQL = "WITH " + _CURRENT_CTES.format(
    hw="WHERE op = 'r'", sw="WHERE op = 'r'") + _ACTIVE_SELECT
SYNC_AUDITED_AREAS_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + """,
k AS (SELECT * FROM j WHERE SITE_CODE IS NOT NULL AND WAREHOUSE_CODE IS NOT NULL AND HOUSE_CODE IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SITE_CODE, WAREHOUSE_CODE, HOUSE_CODE ORDER BY hseq DESC) = 1)
SELECT SITE_CODE AS wh_code, WAREHOUSE_CODE AS wms_wh_code, SITE_COS_NAME AS wh_name,
  HOUSE_CODE AS wh_area_code, HOUSE_NAME AS wh_area_name, TEMPERATE_ZONE AS temperature_zone,
  TEMPERATURE AS area_temperature_info, CREATE_TIME AS create_time, CREATED_BY AS created_by,
  UPDATE_TIME AS update_time, UPDATED_BY AS updated_by FROM k
"""
SYNC_AREAS_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + """,
k AS (SELECT * FROM j WHERE SITE_CODE IS NOT NULL AND WAREHOUSE_CODE IS NOT NULL AND HOUSE_CODE IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SITE_CODE, WAREHOUSE_CODE, HOUSE_CODE ORDER BY hseq DESC) = 1)
SELECT SITE_CODE AS wh_code, WAREHOUSE_CODE AS wms_wh_code, SITE_COS_NAME AS wh_name,
  HOUSE_CODE AS wh_area_code, HOUSE_NAME AS wh_area_name, TEMPERATE_ZONE AS temperature_zone,
  TEMPERATURE AS area_temperature_info FROM k
"""
AREA_COUNTS_BY_WAREHOUSE_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + """
SELECT WAREHOUSE_CODE AS wms_wh_code, TEMPERATE_ZONE AS temperature_zone, count(*) AS areas
FROM j WHERE REC_STATUS = '1' GROUP BY ALL
"""
AREA_KEY_CONFLICTS_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + """
SELECT SITE_CODE AS wh_code, WAREHOUSE_CODE AS wms_wh_code, HOUSE_CODE AS wh_area_code,
  count(*) AS houses, list(HOUSE_ID ORDER BY HOUSE_ID) AS house_ids
FROM j WHERE SITE_CODE IS NOT NULL AND WAREHOUSE_CODE IS NOT NULL AND HOUSE_CODE IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""
AREA_ROWS_MISSING_KEY_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + """
SELECT HOUSE_ID AS id, SITE_CODE AS wh_code, HOUSE_CODE AS wh_area_code,
  CASE WHEN SITE_CODE IS NULL THEN 'no_site_code' WHEN S_CODE IS NULL THEN 'no_mapping'
    WHEN WAREHOUSE_CODE IS NULL THEN 'no_warehouse_code' ELSE 'no_area_code' END AS reason
FROM j WHERE SITE_CODE IS NULL OR S_CODE IS NULL OR WAREHOUSE_CODE IS NULL OR HOUSE_CODE IS NULL
"""
ORPHAN_ACTIVE_HOUSES_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + """
SELECT HOUSE_ID AS id, SITE_CODE AS wh_code,
  coalesce(SITE_CODE IS NOT NULL AND EXISTS (SELECT 1 FROM s WHERE upper(trim(s.S_CODE)) = upper(trim(j.SITE_CODE))), false) AS near_match
FROM j WHERE REC_STATUS = '1' AND S_CODE IS NULL
"""


def active_areas_as_of(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The active-areas table as it stood at ``as_of`` (UTC)."""
    t = instant(as_of)
    house, site = _logs(spark, source_dir)
    return active_areas(house.where(F.col("commit_time") <= t), site.where(F.col("commit_time") <= t))


def initial_snapshot(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("op") == "r")


def initial_load_active_areas(spark: SparkSession, source_dir: str,
                              target: str | None = None) -> DataFrame:
    """The active-areas table built from the initial snapshots alone.

    When ``target`` is given the table is written there; the snapshot
    position from which changes continue is :func:`snapshot_positions`.
    """
    house, site = _logs(spark, source_dir)
    view = active_areas(initial_snapshot(house), initial_snapshot(site))
    if target:
        view.write.parquet(target)
    return view


def snapshot_positions(spark: SparkSession, source_dir: str) -> dict[str, int | None]:
    """Per log, the greatest snapshot ``seq``: changes continue after it."""
    house, site = _logs(spark, source_dir)
    out = {}
    for name, df in (("house_changes", house), ("site_changes", site)):
        out[name] = initial_snapshot(df).agg(F.max("seq")).first()[0]
    return out


# -- key audits ------------------------------------------------------------

def area_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-part area keys that several current houses would write."""
    house, site = _logs(spark, source_dir)
    rows = join_sites(current_houses_df(house), current_rows(site, "SITE_CODE")).select(
        F.col("h.SITE_CODE").alias("wh_code"), F.col("s.WAREHOUSE_CODE").alias("wms_wh_code"),
        F.col("h.HOUSE_CODE").alias("wh_area_code"), F.col("h.HOUSE_ID").alias("house_id"))
    rows = rows.where(F.col("wh_code").isNotNull() & F.col("wms_wh_code").isNotNull()
                      & F.col("wh_area_code").isNotNull())
    return (rows.groupBy(*AREA_KEY)
            .agg(F.count(F.lit(1)).alias("houses"),
                 F.array_sort(F.collect_list("house_id")).alias("house_ids"))
            .where(F.col("houses") >= 2))


def area_rows_missing_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current houses the three-part-key sync leaves out, with the reason."""
    house, site = _logs(spark, source_dir)
    joined = join_sites(current_houses_df(house), current_rows(site, "SITE_CODE"))
    h, s = F.col("h"), F.col("s")
    reason = (F.when(h["SITE_CODE"].isNull(), F.lit("no_site_code"))
              .when(s.isNull(), F.lit("no_mapping"))
              .when(s["WAREHOUSE_CODE"].isNull(), F.lit("no_warehouse_code"))
              .when(h["HOUSE_CODE"].isNull(), F.lit("no_area_code")))
    return (joined.select(h["HOUSE_ID"].alias("id"), h["SITE_CODE"].alias("wh_code"),
                          h["HOUSE_CODE"].alias("wh_area_code"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def orphan_active_houses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active houses with no exact site match, flagging a trimmed, case-insensitive near match."""
    house, site = _logs(spark, source_dir)
    sites = current_rows(site, "SITE_CODE")
    active = current_houses_df(house).where(F.col("REC_STATUS") == "1")
    orphans = active.join(sites.select("SITE_CODE"), "SITE_CODE", "left_anti")
    norm = sites.select(F.upper(F.trim(F.col("SITE_CODE"))).alias("_norm")).distinct()
    return (orphans.withColumn("_norm", F.upper(F.trim(F.col("SITE_CODE"))))
            .join(norm.withColumn("near_match", F.lit(True)), "_norm", "left")
            .select(F.col("HOUSE_ID").alias("id"), F.col("SITE_CODE").alias("wh_code"),
                    F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")))


def site_house_counts_topk(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Sites holding the most current houses (a top-k report)."""
    houses = current_houses_df(read_table(spark, source_dir, "house_changes"))
    counts = (houses.where(F.col("SITE_CODE").isNotNull())
              .groupBy(F.col("SITE_CODE").alias("site_code"))
              .agg(F.count(F.lit(1)).alias("houses")))
    return _rank_top(counts, [F.col("houses").desc(), F.col("site_code").asc()], k,
                     ["site_code", "houses"])


SITE_HOUSE_COUNTS_TOPK_SQL = "WITH " + _CURRENT_CTES.format(hw="", sw="") + """,
g AS (SELECT SITE_CODE AS site_code, count(*) AS houses FROM h WHERE SITE_CODE IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY houses DESC, site_code) AS INTEGER) AS rank, site_code, houses
FROM g ORDER BY houses DESC, site_code LIMIT 20
"""


# -- history of the joined view ----------------------------------------------

def house_versions(house_changes: DataFrame, cuts: list) -> DataFrame:
    rows = house_changes.select(
        change_key("HOUSE_ID").alias("_key"), F.col("seq").alias("_order"),
        (F.col("op") != "d").alias("_present"), F.col("after").alias("_row"), "commit_time")
    return versions_at_cuts(rows, F.col("commit_time"), cuts)


def site_versions(site_changes: DataFrame, cuts: list) -> DataFrame:
    rows = site_changes.select(
        change_key("SITE_CODE").alias("_key"), F.col("seq").alias("_order"),
        (F.col("op") != "d").alias("_present"), F.col("after").alias("_row"), "commit_time")
    return versions_at_cuts(rows, F.col("commit_time"), cuts)


def _active_area_view(house: Column, site: Column):
    keep = house["REC_STATUS"] == F.lit("1")
    return keep, F.struct(*area_row(house, site, ACTIVE_AREA_COLUMNS))


def active_area_changes_at_cuts(house_changes: DataFrame, site_changes: DataFrame,
                                cuts: list) -> DataFrame:
    """Net changes of the active-areas view between consecutive commit-time cuts."""
    return left_join_changes_at_cuts(house_versions(house_changes, cuts),
                                     site_versions(site_changes, cuts),
                                     "SITE_CODE", len(cuts), _active_area_view)


def area_view_changes_between(spark: SparkSession, source_dir: str,
                              start: str = "2026-03-10 00:00:00",
                              end: str = "2026-03-11 00:00:00") -> DataFrame:
    """Net changes of the active-areas view from ``start`` to ``end`` (UTC):
    one incremental batch of the maintained join."""
    house, site = _logs(spark, source_dir)
    diff = active_area_changes_at_cuts(house, site, [instant(start), instant(end)])
    return diff.select(F.col("_key").alias("id"), "change",
                       F.col("new.wh_code").alias("wh_code"),
                       F.col("new.wms_wh_code").alias("wms_wh_code"),
                       F.col("new.area_temperature_info").alias("area_temperature_info"))


def daily_area_change_batches(spark: SparkSession, source_dir: str,
                              first_day: str = "2026-03-02", days: int = 30) -> DataFrame:
    """Per UTC day, the net changes that day's batch makes to the active-areas view."""
    import datetime as dt
    start = dt.date.fromisoformat(first_day)
    cut_days = [start + dt.timedelta(days=i) for i in range(days + 1)]
    cuts = [instant(f"{d.isoformat()} 00:00:00") for d in cut_days]
    house, site = _logs(spark, source_dir)
    diff = active_area_changes_at_cuts(house, site, cuts)
    day = F.date_add(F.lit(start), (F.col("k") - 2).cast("int"))
    return diff.select(day.alias("day"), F.col("_key").alias("id"), "change",
                       F.col("new.wms_wh_code").alias("wms_wh_code"))


def _active_house_spans(house_changes: DataFrame, fields: list[str], at: Column | None = None) -> DataFrame:
    """Spans in which a house is active and none of its columns in the area table changes, with ``fields`` as ``_row``."""
    image = F.col("after")
    active = (F.col("op") != "d") & (image["REC_STATUS"] == "1")
    mark = same_mark([image[field] for _, side, field in AREA_COLUMNS + AUDIT_COLUMNS if side == "house"])
    spans = merged_spans(row_spans(house_changes, "HOUSE_ID", F.struct(F.when(active, mark).alias("mark")), at))
    return with_whole_rows(spans.where("_row.mark is not null"), house_changes, F.struct(*[image[f].alias(f) for f in fields]))


def _site_columns() -> list[Column]:
    return [F.when(F.col("op") != "d", F.col("after")[field]).alias(field) for _, side, field in AREA_COLUMNS if side == "site"]


def active_areas_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every active area, with the time from which and until which it held."""
    house, site = _logs(spark, source_dir)
    columns = AREA_COLUMNS + AUDIT_COLUMNS
    active = _active_house_spans(house, [field for _, side, field in columns if side == "house"])
    sites = merged_spans(row_spans(site, "SITE_CODE", F.struct(*_site_columns())))
    return left_join_spans(active, sites, "SITE_CODE").select(
        F.col("_key").alias("id"), F.timestamp_micros("_since").alias("valid_from"), F.timestamp_micros("_until").alias("valid_to"),
        *area_row(F.col("_row"), F.col("_right"), columns))


def sync_active_areas_rejects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Active areas that each day's batch writes although a keyed table cannot hold them, with the reason.

    A batch brings the target from the view at the start of its UTC day to the
    view a day later, and writes the rows that are new or differ then.  With
    ``output_dir``, the rejects are kept there, in a folder for each day; a day
    that is run again replaces its own.
    """
    house, site = _logs(spark, source_dir)
    # Only what holds as a day ends counts, so time is counted in days: a span begins on the day whose batch writes its row.
    day = F.floor(F.unix_micros("commit_time") / MICROS_PER_DAY)
    active = _active_house_spans(house, ["SITE_CODE", "HOUSE_CODE"], day)
    mapped = F.when(F.col("op") != "d", F.lit(True)).alias("mapped")
    pieces = left_join_spans(active, merged_spans(row_spans(site, "SITE_CODE", F.struct(*_site_columns(), mapped), day)), "SITE_CODE")
    # A site without values that comes or goes leaves its areas' rows as they were.
    new, old = F.col("_right"), F.col("_right_old")
    same = F.col("_within") & nulls_equal_all([(new[f], old[f]) for _, side, f in AREA_COLUMNS if side == "site"])
    reason = (F.when(F.col("_row.SITE_CODE").isNull(), "no_site_code").when(new["mapped"].isNull(), "no_mapping")
              .when(new["WAREHOUSE_CODE"].isNull(), "no_warehouse_code").when(F.col("_row.HOUSE_CODE").isNull(), "no_area_code"))
    rejects = pieces.where(~same).select(
        F.date_from_unix_date(F.col("_since").cast("int")).alias("day"), F.col("_key").alias("id"), F.col("_row.SITE_CODE").alias("wh_code"),
        F.col("_row.HOUSE_CODE").alias("wh_area_code"), reason.alias("reason")).where("reason is not null")
    if output_dir is None:
        return rejects
    rejects.write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(output_dir)
    return spark.read.schema(rejects.schema).parquet(output_dir).select(rejects.columns)


SYNC_ACTIVE_AREAS_REJECTS_SQL = """
WITH hk AS (SELECT CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k, seq, op, "after" AS a, commit_time AS t FROM house_changes),
sk AS (SELECT CASE WHEN op = 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS k, seq, op, "after" AS a, commit_time AS t FROM site_changes),
days AS (SELECT unnest(generate_series(min(t)::DATE, max(t)::DATE + 2, INTERVAL 1 DAY))::DATE AS d FROM (SELECT t FROM hk UNION ALL SELECT t FROM sk)),
hv AS (SELECT d, k, arg_max({'op': op, 'a': a}, seq) AS h FROM days JOIN hk ON t < d::TIMESTAMP AT TIME ZONE 'UTC' WHERE k IS NOT NULL GROUP BY ALL),
sv AS (SELECT d, k, arg_max({'op': op, 'a': a}, seq) AS s FROM days JOIN sk ON t < d::TIMESTAMP AT TIME ZONE 'UTC' WHERE k IS NOT NULL GROUP BY ALL),
v AS (SELECT hv.d, hv.k, sv.k IS NOT NULL AS mapped, s.a.WAREHOUSE_CODE AS w, h.a AS a,
    {'a': h.a, 'w': s.a.WAREHOUSE_CODE, 'n': s.a.SITE_COS_NAME} AS r
  FROM hv LEFT JOIN sv ON sv.d = hv.d AND sv.k = h.a.SITE_CODE AND s.op <> 'd' WHERE h.op <> 'd' AND h.a.REC_STATUS = '1')
SELECT (n.d - 1)::DATE AS day, n.k AS id, n.a.SITE_CODE AS wh_code, n.a.HOUSE_CODE AS wh_area_code,
  CASE WHEN n.a.SITE_CODE IS NULL THEN 'no_site_code' WHEN NOT n.mapped THEN 'no_mapping'
    WHEN n.w IS NULL THEN 'no_warehouse_code' ELSE 'no_area_code' END AS reason
FROM v n LEFT JOIN v o ON o.k = n.k AND o.d = n.d - 1
WHERE (o.k IS NULL OR o.r IS DISTINCT FROM n.r) AND (n.a.SITE_CODE IS NULL OR n.w IS NULL OR n.a.HOUSE_CODE IS NULL)
"""


# The same history from the times at which anything changed for a house: its own
# changes and those of the sites it has named, each evaluated as of that time.
ACTIVE_AREAS_HISTORY_SQL = """
WITH hk AS (SELECT DISTINCT ON (seq) CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k, seq, op, "after" AS a, commit_time AS t
  FROM house_changes),
sk AS (SELECT DISTINCT ON (seq) CASE WHEN op = 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS k, seq, op, "after" AS a, commit_time AS t
  FROM site_changes),
times AS (SELECT k, t FROM hk WHERE k IS NOT NULL UNION SELECT hk.k, sk.t FROM hk JOIN sk ON hk.a.SITE_CODE = sk.k WHERE hk.k IS NOT NULL),
hv AS (SELECT times.k, times.t, arg_max({'op': op, 'a': a}, seq) AS h FROM times JOIN hk ON hk.k = times.k AND hk.t <= times.t GROUP BY ALL),
sv AS (SELECT hv.k, hv.t, arg_max({'op': sk.op, 'a': sk.a}, sk.seq) AS s FROM hv JOIN sk ON sk.k = hv.h.a.SITE_CODE AND sk.t <= hv.t GROUP BY ALL),
v AS (SELECT hv.k, hv.t, h.op <> 'd' AND coalesce(h.a.REC_STATUS = '1', false) AS held, {
    'wh_code': h.a.SITE_CODE, 'wms_wh_code': CASE WHEN s.op <> 'd' THEN s.a.WAREHOUSE_CODE END,
    'wh_name': CASE WHEN s.op <> 'd' THEN s.a.SITE_COS_NAME END, 'wh_area_code': h.a.HOUSE_CODE, 'wh_area_name': h.a.HOUSE_NAME,
    'temperature_zone': h.a.TEMPERATE_ZONE, 'area_temperature_info': h.a.TEMPERATURE, 'create_time': h.a.CREATE_TIME,
    'created_by': h.a.CREATED_BY, 'update_time': h.a.UPDATE_TIME, 'updated_by': h.a.UPDATED_BY} AS r
  FROM hv LEFT JOIN sv ON sv.k = hv.k AND sv.t = hv.t),
n AS (SELECT *, lag({'held': held, 'r': CASE WHEN held THEN r END}) OVER (PARTITION BY k ORDER BY t) AS p FROM v),
e AS (SELECT *, lead(t) OVER (PARTITION BY k ORDER BY t) AS until FROM n
  WHERE p IS NULL OR p IS DISTINCT FROM {'held': held, 'r': CASE WHEN held THEN r END})
SELECT k AS id, t AS valid_from, until AS valid_to, unnest(r) FROM e WHERE held
"""


def site_change_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each site mapping change, the number of houses at that site just before it.

    A house version is the current one from its commit until the earliest commit
    of any later change of the house.  Its site gains a house at the first and
    loses one at the second, and the houses at a site are the running sum.
    """
    house, site = _logs(spark, source_dir)
    asked = (site.where(F.col("op").isin("c", "u", "d"))
             .select("seq", change_key("SITE_CODE").alias("site_code"), "op",
                     F.unix_micros("commit_time").alias("_at")).distinct())
    versions = (house.select("seq", "op", F.unix_micros("commit_time").alias("_since"), change_key("HOUSE_ID").alias("_key"),
                             F.col("after.SITE_CODE").alias("site_code")).distinct())
    versions = with_least_after(versions, ["_key"], ["seq"], range_bucket(house, F.col("seq")), F.col("_since"), "_until")
    held = versions.where((F.col("op") != "d") & F.col("site_code").isNotNull()
                          & (F.col("_until").isNull() | (F.col("_until") > F.col("_since"))))
    moves = held.select("site_code", F.inline(F.array(
        F.struct(F.col("_since").alias("_at"), F.lit(1).alias("_change")),
        F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_change"))))).where("_at is not null")
    # At equal times a site's change comes first: only houses committed before it count.
    events = (asked.withColumn("_change", F.lit(0)).withColumn("_turn", F.lit(0))
              .unionByName(moves.groupBy("site_code", "_at").agg(F.sum("_change").alias("_change")).withColumn("_turn", F.lit(1)),
                           allowMissingColumns=True))
    counted = with_running_sum(events, ["site_code"], ["_at", "_turn"],
                               range_bucket(house.select(F.unix_micros("commit_time").alias("_at")), F.col("_at")),
                               F.col("_change"), "houses")
    return counted.where(F.col("_turn") == 0).select("seq", "site_code", "op", "houses")


def _active_view_at_sql(name: str, cut: str) -> str:
    """CTEs naming ``<name>``: the active-areas view over changes committed before ``cut``."""
    return f"""
{name}_hk AS (SELECT CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k, seq, op, "after" AS a
  FROM house_changes WHERE commit_time < {cut} AND k IS NOT NULL),
{name}_h AS (SELECT unnest(a) FROM (SELECT * FROM {name}_hk
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE op <> 'd'),
{name}_sk AS (SELECT CASE WHEN op = 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS k, seq, op, "after" AS a
  FROM site_changes WHERE commit_time < {cut} AND k IS NOT NULL),
{name}_s AS (SELECT a.WAREHOUSE_CODE, a.SITE_COS_NAME, a.SITE_CODE AS S_CODE FROM (SELECT * FROM {name}_sk
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE op <> 'd'),
{name} AS (SELECT HOUSE_ID AS id, SITE_CODE AS wh_code, WAREHOUSE_CODE AS wms_wh_code, SITE_COS_NAME AS wh_name,
  HOUSE_CODE AS wh_area_code, HOUSE_NAME AS wh_area_name, TEMPERATE_ZONE AS temperature_zone,
  TEMPERATURE AS area_temperature_info, CREATE_TIME AS create_time, CREATED_BY AS created_by,
  UPDATE_TIME AS update_time, UPDATED_BY AS updated_by
  FROM {name}_h LEFT JOIN {name}_s ON SITE_CODE = S_CODE WHERE REC_STATUS = '1')"""


_VIEW_COLS = ["wh_code", "wms_wh_code", "wh_name", "wh_area_code", "wh_area_name",
              "temperature_zone", "area_temperature_info", "create_time", "created_by",
              "update_time", "updated_by"]
_DIFFERS = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _VIEW_COLS)

# The view is recomputed in full at both cuts and compared row by row.
AREA_VIEW_CHANGES_BETWEEN_SQL = (
    "WITH " + _active_view_at_sql("o", "TIMESTAMPTZ '2026-03-10 00:00:00+00'") + ","
    + _active_view_at_sql("n", "TIMESTAMPTZ '2026-03-11 00:00:00+00'") + f"""
SELECT coalesce(n.id, o.id) AS id,
  CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
  n.wh_code, n.wms_wh_code, n.area_temperature_info
FROM o FULL JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR {_DIFFERS}
""")

# Thirty full recomputations, one per daily cut, compared day by day.
DAILY_AREA_CHANGE_BATCHES_SQL = """
WITH cuts AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00',
    TIMESTAMPTZ '2026-04-01 00:00:00+00', INTERVAL 1 DAY)) AS cut),
hk AS (SELECT cut, CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k, seq, op, "after" AS a
  FROM house_changes, cuts WHERE commit_time < cut AND k IS NOT NULL),
h AS (SELECT cut, a.* FROM (SELECT * FROM hk QUALIFY row_number() OVER (PARTITION BY cut, k ORDER BY seq DESC) = 1)
  WHERE op <> 'd'),
sk AS (SELECT cut, CASE WHEN op = 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS k, seq, op, "after" AS a
  FROM site_changes, cuts WHERE commit_time < cut AND k IS NOT NULL),
s AS (SELECT cut AS scut, a.WAREHOUSE_CODE, a.SITE_COS_NAME, a.SITE_CODE AS S_CODE FROM (SELECT * FROM sk
  QUALIFY row_number() OVER (PARTITION BY cut, k ORDER BY seq DESC) = 1) WHERE op <> 'd'),
v AS (SELECT cut, HOUSE_ID AS id, SITE_CODE AS wh_code, WAREHOUSE_CODE AS wms_wh_code, SITE_COS_NAME AS wh_name,
  HOUSE_CODE AS wh_area_code, HOUSE_NAME AS wh_area_name, TEMPERATE_ZONE AS temperature_zone,
  TEMPERATURE AS area_temperature_info, CREATE_TIME AS create_time, CREATED_BY AS created_by,
  UPDATE_TIME AS update_time, UPDATED_BY AS updated_by
  FROM h LEFT JOIN s ON SITE_CODE = S_CODE AND cut = scut WHERE REC_STATUS = '1'),
o AS (SELECT * FROM v WHERE cut <= TIMESTAMPTZ '2026-03-31 00:00:00+00'),
n AS (SELECT * FROM v WHERE cut >= TIMESTAMPTZ '2026-03-03 00:00:00+00')
SELECT CAST(coalesce(o.cut, n.cut - INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS DATE) AS day,
  coalesce(n.id, o.id) AS id,
  CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
  n.wms_wh_code
FROM o FULL JOIN n ON o.id = n.id AND n.cut = o.cut + INTERVAL 1 DAY
WHERE o.id IS NULL OR n.id IS NULL OR """ + _DIFFERS + "\n"

SITE_CHANGE_FANOUT_SQL = """
WITH sc AS (SELECT DISTINCT seq, op, CASE WHEN op = 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS code,
  commit_time AS c FROM site_changes WHERE op IN ('c', 'u', 'd')),
hk AS (SELECT DISTINCT seq, op, CASE WHEN op = 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS k,
  "after".SITE_CODE AS site, commit_time FROM house_changes),
x AS (SELECT sc.seq, hk.k, last(hk.op ORDER BY hk.seq) AS hop, last(hk.site ORDER BY hk.seq) AS site
  FROM sc JOIN hk ON hk.commit_time < sc.c GROUP BY sc.seq, hk.k)
SELECT sc.seq, sc.code AS site_code, sc.op,
  (SELECT count(*) FROM x WHERE x.seq = sc.seq AND x.hop <> 'd' AND x.site = sc.code) AS houses
FROM sc
"""
