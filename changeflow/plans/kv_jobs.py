"""Key-value views of the running-count changelog (``count_changelog``).

The changelog holds row kinds (``+I``, ``-U``, ``+U``, ``-D``) of a running
count ``n`` per (item, shop); these jobs compute what a key-value writer
leaves in the store for each write mode.  Given a ``client_factory``, the jobs
of the string and hash modes also write these entries to a store.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import instant
from changeflow.operators.kv import (
    UPSERT_KINDS, kv_expiring_set, kv_expiring_string, kv_hash, kv_mirror, kv_set, kv_sorted_set, kv_string,
    kv_writes, rendered_keys,
)
from changeflow.sinks.kv import KeyValueClient, kv_mirror_sink, kv_operations, kv_sink, write_fields
from changeflow.sources.tables import read_table

EXPIRY_AS_OF = "2026-03-20 00:00:00"
ONE_DAY = 86400

ClientFactory = Callable[[], KeyValueClient]


def _writes(spark: SparkSession, source_dir: str) -> DataFrame:
    return kv_writes(read_table(spark, source_dir, "count_changelog"))


def kv_string_view(spark: SparkSession, source_dir: str, client_factory: ClientFactory | None = None) -> DataFrame:
    """String mode, key ``i:${item}``, value ``n``."""
    if client_factory is not None:
        kv_sink(read_table(spark, source_dir, "count_changelog"), "set", "i:${item}", client_factory, values="n")
    return kv_string(_writes(spark, source_dir), "i:${item}", "n")


def kv_hash_view(spark: SparkSession, source_dir: str, client_factory: ClientFactory | None = None) -> DataFrame:
    """Hash mode, key ``s:${shop}``, field ``${item}``, value ``n``."""
    if client_factory is not None:
        kv_sink(read_table(spark, source_dir, "count_changelog"), "hash", "s:${shop}", client_factory, "${item}", "n")
    return kv_hash(_writes(spark, source_dir), "s:${shop}", "${item}", ["n"])


def kv_hash_multi_view(spark: SparkSession, source_dir: str, client_factory: ClientFactory | None = None) -> DataFrame:
    """Hash mode, key ``i:${item}``, field ``f``, values ``n,shop``: both fields of a write go to the store in one call."""
    if client_factory is not None:
        kv_sink(read_table(spark, source_dir, "count_changelog"), "hash", "i:${item}", client_factory, "f", "n,shop")
    return kv_hash(_writes(spark, source_dir), "i:${item}", "f", ["n", "shop"])


def kv_set_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set mode, key ``s:${shop}``, value ``n``."""
    return kv_set(_writes(spark, source_dir), "s:${shop}", "n")


def kv_zadd_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted-set mode with no score column: the writer issues set adds."""
    return kv_sorted_set(_writes(spark, source_dir), "s:${shop}", "n")


def kv_expiring_string_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """String mode with a one-day expiry reset by every write, read at the as-of time."""
    return kv_expiring_string(_writes(spark, source_dir), "i:${item}", "n", ONE_DAY,
                              instant(EXPIRY_AS_OF))


def kv_expiring_set_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set mode with a one-day expiry reset by every write, read at the as-of time."""
    return kv_expiring_set(_writes(spark, source_dir), "s:${shop}", "n", ONE_DAY,
                           instant(EXPIRY_AS_OF))


def kv_string_mirror(spark: SparkSession, source_dir: str, client_factory: ClientFactory | None = None) -> DataFrame:
    """A mirror of the changelog's current rows under ``i:${item}``; deleted rows leave, the store's entries too."""
    changelog = read_table(spark, source_dir, "count_changelog")
    if client_factory is not None:
        kv_mirror_sink(changelog, ["item", "shop"], "i:${item}", "n", client_factory)
    return kv_mirror(changelog, ["item", "shop"], "i:${item}", "n")


def kv_hash_mirror(spark: SparkSession, source_dir: str,
                   client_factory: ClientFactory | None = None) -> DataFrame:
    """A hash-mode mirror of the changelog's current rows: field ``${item}_n`` of key ``s:${shop}``.

    With a client, the fields of current rows are written to the store and
    those of deleted rows removed; their keys and fields do not depend on one
    another, so a hot key is spread over tasks.
    """
    changelog = read_table(spark, source_dir, "count_changelog")
    last = changelog.groupBy("item", "shop").agg(F.max(F.struct("seq", "row_kind", "n")).alias("last"))
    fields = last.select(F.concat(F.lit("s:"), F.col("shop").cast("string")).alias("key"),
                         F.concat(F.col("item").cast("string"), F.lit("_n")).alias("field"),
                         F.when(F.col("last.row_kind").isin(*UPSERT_KINDS), F.col("last.n").cast("string")).alias("value"))
    if client_factory is not None:
        fields.foreachPartition(partial(write_fields, client_factory=client_factory))
    return fields.where("value is not null")


def kv_render_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The key ``${shop}:${item}`` of every write."""
    return rendered_keys(_writes(spark, source_dir), "${shop}:${item}")


def kv_sink_dispatch(spark: SparkSession, source_dir: str, mode: str = "HASH") -> DataFrame:
    """The store calls the key-value sink issues for the changelog in a mode
    chosen by name (here hash mode on ``s:${shop}`` / ``${item}`` with a
    one-day expiry)."""
    changelog = read_table(spark, source_dir, "count_changelog")
    return kv_operations(changelog, mode, "s:${shop}", "${item}", "n", expire_seconds=ONE_DAY)


KV_HASH_MIRROR_SQL = """
SELECT 's:' || shop AS key, item || '_n' AS field, CAST(n AS VARCHAR) AS value
FROM (SELECT DISTINCT * FROM count_changelog QUALIFY row_number() OVER (PARTITION BY item, shop ORDER BY seq DESC) = 1)
WHERE row_kind IN ('+I', '+U')
"""
_WRITES = "w AS (SELECT DISTINCT * FROM count_changelog WHERE row_kind IN ('+I', '+U'))"
KV_STRING_VIEW_SQL = f"""WITH {_WRITES}
SELECT 'i:' || item AS key, CAST(arg_max(n, seq) AS VARCHAR) AS value FROM w GROUP BY item"""
KV_HASH_VIEW_SQL = f"""WITH {_WRITES}
SELECT 's:' || shop AS key, item || '_n' AS field, CAST(arg_max(n, seq) AS VARCHAR) AS value FROM w GROUP BY shop, item"""
KV_HASH_MULTI_VIEW_SQL = f"""WITH {_WRITES},
l AS (SELECT item, arg_max(n, seq) AS n, arg_max(shop, seq) AS shop FROM w GROUP BY item)
SELECT 'i:' || item AS key, 'f_n' AS field, CAST(n AS VARCHAR) AS value FROM l
UNION ALL SELECT 'i:' || item, 'f_shop', CAST(shop AS VARCHAR) FROM l"""
KV_SET_VIEW_SQL = f"""WITH {_WRITES}
SELECT DISTINCT 's:' || shop AS key, CAST(n AS VARCHAR) AS member FROM w"""
KV_ZADD_VIEW_SQL = KV_SET_VIEW_SQL
KV_EXPIRING_STRING_VIEW_SQL = f"""WITH {_WRITES},
l AS (SELECT item, arg_max(n, seq) AS n, arg_max(emitted_at, seq) AS t FROM w
  WHERE emitted_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00' GROUP BY item)
SELECT 'i:' || item AS key, CAST(n AS VARCHAR) AS value, t + INTERVAL 86400 SECOND AS expires_at FROM l
WHERE TIMESTAMPTZ '2026-03-20 00:00:00+00' < t + INTERVAL 86400 SECOND"""
KV_EXPIRING_SET_VIEW_SQL = f"""WITH {_WRITES},
x AS (SELECT 's:' || shop AS key, CAST(n AS VARCHAR) AS member, seq, emitted_at FROM w
  WHERE emitted_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00'),
f AS (SELECT *, CASE WHEN lag(emitted_at) OVER (PARTITION BY key ORDER BY seq) IS NULL
    OR emitted_at >= lag(emitted_at) OVER (PARTITION BY key ORDER BY seq) + INTERVAL 86400 SECOND THEN 1 ELSE 0 END AS nw FROM x),
l AS (SELECT *, sum(nw) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS life FROM f),
k AS (SELECT key, arg_max(life, seq) AS life, arg_max(emitted_at, seq) AS t FROM l GROUP BY key)
SELECT DISTINCT l.key, l.member FROM l JOIN k ON l.key = k.key AND l.life = k.life
WHERE TIMESTAMPTZ '2026-03-20 00:00:00+00' < k.t + INTERVAL 86400 SECOND"""
KV_STRING_MIRROR_SQL = """WITH c AS (SELECT DISTINCT * FROM count_changelog),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY item, shop ORDER BY seq DESC) = 1),
k AS (SELECT 'i:' || item AS key, CAST(n AS VARCHAR) AS value, seq FROM l WHERE row_kind IN ('+I', '+U'))
SELECT key, arg_max(value, seq) AS value FROM k GROUP BY key"""
KV_RENDER_KEYS_SQL = f"""WITH {_WRITES}
SELECT seq, shop || ':' || item AS key FROM w"""
KV_SINK_DISPATCH_SQL = f"""WITH {_WRITES}
SELECT 's:' || shop AS key, 'hset' AS command, item || '_n' AS field, CAST(arg_max(n, seq) AS VARCHAR) AS value,
  max(seq) AS seq, 86400 AS expire_seconds FROM w GROUP BY shop, item"""
