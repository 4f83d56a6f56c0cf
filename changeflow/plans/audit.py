"""Who changed what: the house log field by field, with the warehouse a house belonged to at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import change_key
from changeflow.operators.spans import merged_spans, row_spans
from changeflow.sources.tables import read_table

AUDITED_FIELDS = ["SITE_CODE", "HOUSE_CODE", "HOUSE_NAME", "TEMPERATURE", "TEMPERATE_ZONE", "REC_STATUS"]


def field_changes(changes: DataFrame, key_field: str, fields: list[str], *columns) -> DataFrame:
    """Changes that alter any of ``fields``, each once: ``seq, _key``, ``columns`` and ``_fields``.

    ``_fields`` lists ``field, old_value, new_value`` where both images differ.
    A missing image counts as all NULL, and NULLs are equal.  Only these small
    columns are shuffled to remove copies.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("before")[f].alias("old_value"), F.col("after")[f].alias("new_value"))
                      for f in fields])
    rows = changes.select("seq", change_key(key_field).alias("_key"), *columns,
                          F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"])).alias("_fields"))
    return rows.where("_key is not null and size(_fields) > 0").dropDuplicates(["seq"])


def house_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per change of a house and field it alters, with who made it and the site's warehouse then.

    The site mapping is joined by the span in which each of its versions held, so
    a site that is renamed later keeps its old name in older rows.
    """
    log = read_table(spark, source_dir, "house_changes").where(F.col("op").isin("c", "u", "d"))
    by = F.when(F.col("op") == "c", F.col("after.CREATED_BY")).when(F.col("op") == "u", F.col("after.UPDATED_BY"))
    changes = field_changes(log, "HOUSE_ID", AUDITED_FIELDS, "op", F.col("commit_time").alias("changed_at"), by.alias("changed_by"),
                            change_key("SITE_CODE").alias("_code"))
    site = F.struct(*[F.when(F.col("op") != "d", F.col("after")[f]).alias(f) for f in ("WAREHOUSE_CODE", "SITE_COS_NAME")])
    sites = merged_spans(row_spans(read_table(spark, source_dir, "site_changes"), "SITE_CODE", site)).select(
        F.col("_key").alias("_site"), F.col("_row.WAREHOUSE_CODE").alias("wms_wh_code"), F.col("_row.SITE_COS_NAME").alias("wh_name"),
        F.timestamp_micros("_since").alias("_from"), F.timestamp_micros("_until").alias("_to"))
    held = (F.col("_code") == F.col("_site")) & (F.col("_from") <= F.col("changed_at")) & (
        F.col("_to").isNull() | (F.col("changed_at") < F.col("_to")))
    return (changes.join(sites, held, "left")
            .select("seq", F.inline("_fields"), F.col("_key").alias("house_id"), "op", "changed_at", "changed_by", "wms_wh_code", "wh_name")
            .select("seq", "field", "house_id", "op", "old_value", "new_value", "changed_at", "changed_by", "wms_wh_code", "wh_name"))


_FIELD_ROWS = " UNION ALL ".join(
    f"SELECT seq, '{f}' AS field, b.{f} AS old_value, a.{f} AS new_value FROM h" for f in AUDITED_FIELDS)
HOUSE_AUDIT_TRAIL_SQL = f"""
WITH h AS (
  SELECT seq, op, commit_time AS t, "before" AS b, "after" AS a,
    CASE op WHEN 'd' THEN "before".HOUSE_ID ELSE "after".HOUSE_ID END AS house_id,
    CASE op WHEN 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS code
  FROM house_changes WHERE op IN ('c', 'u', 'd') QUALIFY row_number() OVER (PARTITION BY seq ORDER BY commit_time) = 1),
s AS (SELECT *, CASE op WHEN 'd' THEN "before".SITE_CODE ELSE "after".SITE_CODE END AS code FROM site_changes),
w AS (
  SELECT h.seq, s.op AS site_op, s."after" AS site FROM h JOIN s ON s.code = h.code AND s.commit_time <= h.t
  QUALIFY row_number() OVER (PARTITION BY h.seq ORDER BY s.seq DESC) = 1),
f AS ({_FIELD_ROWS})
SELECT h.seq, f.field, h.house_id, h.op, f.old_value, f.new_value, h.t AS changed_at,
  CASE h.op WHEN 'c' THEN h.a.CREATED_BY WHEN 'u' THEN h.a.UPDATED_BY END AS changed_by,
  CASE WHEN w.site_op <> 'd' THEN w.site.WAREHOUSE_CODE END AS wms_wh_code,
  CASE WHEN w.site_op <> 'd' THEN w.site.SITE_COS_NAME END AS wh_name
FROM h JOIN f ON f.seq = h.seq AND f.old_value IS DISTINCT FROM f.new_value LEFT JOIN w ON w.seq = h.seq
WHERE h.house_id IS NOT NULL
"""
