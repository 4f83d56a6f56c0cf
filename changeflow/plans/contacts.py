"""Member contacts: members left-joined one-to-one to their phone number.

Members come from a change log (``member_changes``); phones from the raw
change table of the phone table (``phone_ct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import change_key
from changeflow.operators.changes import current_rows
from changeflow.operators.cuts import left_join_changes_at_cuts, versions_at_cuts
from changeflow.operators.sequences import range_bucket, with_running_count
from changeflow.sources.change_tables import (
    DELETE, current_from_change_table, lsn, pair_changes,
)
from changeflow.sources.tables import read_table

PHONE_IMAGE = ["id", "phone"]


def _members(spark, source_dir):
    return read_table(spark, source_dir, "member_changes")


def _phones(spark, source_dir):
    return read_table(spark, source_dir, "phone_ct")


def cdc_change_scan_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phone change table as one change record per change, update halves paired."""
    changes, _ = pair_changes(_phones(spark, source_dir), PHONE_IMAGE)
    return changes


def unpaired_phone_halves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update halves of the phone change table whose partner is missing."""
    return pair_changes(_phones(spark, source_dir), PHONE_IMAGE)[1]


UNPAIRED_PHONE_HALVES_SQL = """
WITH d AS (SELECT DISTINCT * FROM phone_ct),
g AS (SELECT start_lsn, seqval, max(command_id) AS command_id,
  bool_or(operation = 1) OR bool_or(operation = 2) AS whole,
  bool_or(operation = 3) AS o, bool_or(operation = 4) AS n,
  max({'id': id, 'phone': phone}) FILTER (WHERE operation = 3) AS oi,
  max({'id': id, 'phone': phone}) FILTER (WHERE operation = 4) AS ni
  FROM d GROUP BY start_lsn, seqval)
SELECT start_lsn, seqval, command_id, CASE WHEN o THEN 3 ELSE 4 END AS operation,
  CASE WHEN o THEN oi ELSE ni END AS image
FROM g WHERE NOT whole AND (o <> n)
"""

CDC_CHANGE_SCAN_PHONES_SQL = """
WITH d AS (SELECT DISTINCT * FROM phone_ct),
g AS (SELECT start_lsn, seqval, max(command_id) AS command_id,
  bool_or(operation = 2) AS i, bool_or(operation = 1) AS x, bool_or(operation = 3) AS o, bool_or(operation = 4) AS n,
  max({'id': id, 'phone': phone}) FILTER (WHERE operation = 2) AS ii,
  max({'id': id, 'phone': phone}) FILTER (WHERE operation = 1) AS xi,
  max({'id': id, 'phone': phone}) FILTER (WHERE operation = 3) AS oi,
  max({'id': id, 'phone': phone}) FILTER (WHERE operation = 4) AS ni
  FROM d GROUP BY start_lsn, seqval)
SELECT start_lsn, seqval, command_id,
  CASE WHEN i THEN 'c' WHEN x THEN 'd' ELSE 'u' END AS op,
  CASE WHEN i THEN NULL WHEN x THEN xi ELSE oi END AS "before",
  CASE WHEN i THEN ii WHEN x THEN NULL ELSE ni END AS "after"
FROM g WHERE i OR x OR (o AND n)
"""


def current_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current member-phone table from its raw change table."""
    return current_from_change_table(_phones(spark, source_dir), "id", ["phone"])


CURRENT_PHONES_SQL = """
WITH l AS (SELECT * FROM phone_ct QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1)
SELECT id, phone FROM l WHERE operation <> 1
"""


def user_contacts(member_changes: DataFrame, phone_ct: DataFrame) -> DataFrame:
    """Current members left-joined on id to their current phone."""
    members = current_rows(member_changes, "ID")
    phones = current_from_change_table(phone_ct, "id", ["phone"])
    return (members.join(phones, members["ID"] == phones["id"], "left")
            .select(members["ID"].alias("id"), F.col("USER_NAME").alias("user_name"),
                    F.col("SEX").alias("sex"), F.col("phone")))


def sync_user_contacts_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member-contacts table computed from the whole logs."""
    return user_contacts(_members(spark, source_dir), _phones(spark, source_dir))


SYNC_USER_CONTACTS_SQL = """
WITH mk AS (SELECT CASE WHEN op = 'd' THEN "before".ID ELSE "after".ID END AS k, seq, op, "after" AS a FROM member_changes),
m AS (SELECT a.* FROM (SELECT * FROM mk WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE op <> 'd'),
pl AS (SELECT * FROM phone_ct QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1),
p AS (SELECT id, phone FROM pl WHERE operation <> 1)
SELECT m.ID AS id, m.USER_NAME AS user_name, m.SEX AS sex, p.phone FROM m LEFT JOIN p ON m.ID = p.id
"""


def running_count_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per member id, a running count of phone changes emitted as ``+I`` / ``-U`` / ``+U`` rows.

    The count is a position within the id's changes in log order; it is
    computed per (id, range of log positions) so a member with millions of
    changes is spread over many tasks.
    """
    phones = _phones(spark, source_dir)
    changes = phones.select("id", "start_lsn", "seqval").distinct()
    # The first seven of a position's ten bytes, as a number; ties stay in one range.
    position = F.conv(F.hex(F.substring("start_lsn", 1, 7)), 16, 10).cast("long")
    counted = with_running_count(changes, ["id"], ["start_lsn", "seqval"], range_bucket(phones, position))
    kinds = (F.when(F.col("_n") == 1, F.array(F.struct(F.lit("+I").alias("row_kind"), F.col("_n").alias("n"))))
             .otherwise(F.array(F.struct(F.lit("-U").alias("row_kind"), (F.col("_n") - 1).alias("n")),
                                F.struct(F.lit("+U").alias("row_kind"), F.col("_n").alias("n")))))
    return counted.select("id", "start_lsn", "seqval", F.inline(kinds))


RUNNING_COUNT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT id, start_lsn, seqval FROM phone_ct),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_lsn, seqval) AS k FROM c)
SELECT id, start_lsn, seqval, '+I' AS row_kind, k AS n FROM n WHERE k = 1
UNION ALL SELECT id, start_lsn, seqval, '-U', k - 1 FROM n WHERE k > 1
UNION ALL SELECT id, start_lsn, seqval, '+U', k FROM n WHERE k > 1
"""


def contact_changes_at_cuts(member_changes: DataFrame, phone_ct: DataFrame,
                            member_cuts: list, phone_cuts: list) -> DataFrame:
    """Net changes of the member-contacts view between consecutive cuts; members
    are cut by ``seq`` and phones by ``start_lsn``."""
    members = member_changes.select(
        change_key("ID").alias("_key"), F.col("seq").alias("_order"),
        (F.col("op") != "d").alias("_present"), F.col("after").alias("_row"), "seq")
    phones = phone_ct.select(
        F.col("id").alias("_key"), F.struct("start_lsn", "seqval", "operation").alias("_order"),
        (F.col("operation") != DELETE).alias("_present"),
        F.struct("phone").alias("_row"), "start_lsn")
    left = versions_at_cuts(members, F.col("seq"), member_cuts)
    right = versions_at_cuts(phones, F.col("start_lsn"), phone_cuts)

    def view(member, phone):
        return F.lit(True), F.struct(member["USER_NAME"].alias("user_name"),
                                     member["SEX"].alias("sex"), phone["phone"].alias("phone"))
    return left_join_changes_at_cuts(left, right, "ID", len(member_cuts), view)


def contact_changes_between(spark: SparkSession, source_dir: str,
                            seq_cuts=(226956902400000000, 226967961600000000),
                            lsn_cuts=("000003265019aae00000", "000003265a2896900000")) -> DataFrame:
    """Net changes of the member-contacts view between two log positions."""
    diff = contact_changes_at_cuts(_members(spark, source_dir), _phones(spark, source_dir),
                                   [F.lit(s) for s in seq_cuts], [lsn(x) for x in lsn_cuts])
    return diff.select(F.col("_key").alias("id"), "change", F.col("new.phone").alias("phone"))


CONTACT_CHANGES_BETWEEN_SQL = """
WITH
mk1 AS (SELECT CASE WHEN op = 'd' THEN "before".ID ELSE "after".ID END AS k, seq, op, "after" AS a FROM member_changes WHERE seq < 226956902400000000 AND k IS NOT NULL),
m1 AS (SELECT a.* FROM (SELECT * FROM mk1 QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE op <> 'd'),
p1 AS (SELECT id, phone FROM (SELECT * FROM phone_ct WHERE id IS NOT NULL AND start_lsn < '\\x00\\x00\\x03\\x26\\x50\\x19\\xAA\\xE0\\x00\\x00'::BLOB
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1) WHERE operation <> 1),
v1 AS (SELECT m1.ID AS id, m1.USER_NAME AS user_name, m1.SEX AS sex, p1.phone FROM m1 LEFT JOIN p1 ON m1.ID = p1.id),
mk2 AS (SELECT CASE WHEN op = 'd' THEN "before".ID ELSE "after".ID END AS k, seq, op, "after" AS a FROM member_changes WHERE seq < 226967961600000000 AND k IS NOT NULL),
m2 AS (SELECT a.* FROM (SELECT * FROM mk2 QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE op <> 'd'),
p2 AS (SELECT id, phone FROM (SELECT * FROM phone_ct WHERE id IS NOT NULL AND start_lsn < '\\x00\\x00\\x03\\x26\\x5A\\x28\\x96\\x90\\x00\\x00'::BLOB
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1) WHERE operation <> 1),
v2 AS (SELECT m2.ID AS id, m2.USER_NAME AS user_name, m2.SEX AS sex, p2.phone FROM m2 LEFT JOIN p2 ON m2.ID = p2.id)
SELECT coalesce(v2.id, v1.id) AS id,
  CASE WHEN v1.id IS NULL THEN 'insert' WHEN v2.id IS NULL THEN 'delete' ELSE 'update' END AS change, v2.phone
FROM v1 FULL JOIN v2 ON v1.id IS NOT DISTINCT FROM v2.id
WHERE v1.id IS NULL OR v2.id IS NULL OR v1.user_name IS DISTINCT FROM v2.user_name
  OR v1.sex IS DISTINCT FROM v2.sex OR v1.phone IS DISTINCT FROM v2.phone
"""
