"""Reading a SQL Server style change table (one row per change image).

Rows carry the commit position ``start_lsn``, the order within the
transaction ``seqval`` and the ``operation`` (1 delete, 2 insert, 3 update
old image, 4 update new image).  Both halves of an update share
``(start_lsn, seqval)``, so reading by ranges of ``start_lsn`` keeps them
together, and pairing them is a grouping on that pair -- no ordering of the
input is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DELETE, INSERT, UPDATE_OLD, UPDATE_NEW = 1, 2, 3, 4


def lsn(hex_text: str) -> Column:
    """A binary log position literal from its hex text (``0x...`` or plain)."""
    text = hex_text[2:] if hex_text.lower().startswith("0x") else hex_text
    return F.lit(bytearray.fromhex(text))


def position_range(change_table: DataFrame, start: Column | None = None,
                   end: Column | None = None) -> DataFrame:
    """Rows whose commit position is in ``[start, end)``; binary positions
    compare as unsigned bytes, and the bounds push down to the scan."""
    out = change_table
    if start is not None:
        out = out.where(F.col("start_lsn") >= start)
    if end is not None:
        out = out.where(F.col("start_lsn") < end)
    return out


def pair_changes(change_table: DataFrame, image_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Turn change-table rows into one change record per ``(start_lsn, seqval)``.

    Returns ``(changes, unpaired)``.  Changes have ``start_lsn, seqval,
    command_id, op, before, after``: operation 2 gives ``c``, 1 gives ``d``,
    3 and 4 together give ``u``.  Identical rows count once.  An update half
    whose partner is missing goes to ``unpaired`` instead.
    """
    image = F.struct(*[F.col(c) for c in image_cols])
    op = F.col("operation")
    grouped = (change_table.groupBy("start_lsn", "seqval")
               .agg(F.max("command_id").alias("command_id"),
                    F.max(F.when(op == INSERT, image)).alias("_ins"),
                    F.max(F.when(op == DELETE, image)).alias("_del"),
                    F.max(F.when(op == UPDATE_OLD, image)).alias("_old"),
                    F.max(F.when(op == UPDATE_NEW, image)).alias("_new"),
                    F.max((op == INSERT).cast("int")).alias("_has_ins"),
                    F.max((op == DELETE).cast("int")).alias("_has_del"),
                    F.max((op == UPDATE_OLD).cast("int")).alias("_has_old"),
                    F.max((op == UPDATE_NEW).cast("int")).alias("_has_new")))
    kind = (F.when(F.col("_has_ins") == 1, F.lit("c"))
            .when(F.col("_has_del") == 1, F.lit("d"))
            .when((F.col("_has_old") == 1) & (F.col("_has_new") == 1), F.lit("u")))
    grouped = grouped.withColumn("op", kind)
    changes = grouped.where(F.col("op").isNotNull()).select(
        "start_lsn", "seqval", "command_id", "op",
        F.when(F.col("op") == "d", F.col("_del")).when(F.col("op") == "u", F.col("_old")).alias("before"),
        F.when(F.col("op") == "c", F.col("_ins")).when(F.col("op") == "u", F.col("_new")).alias("after"))
    unpaired = grouped.where(F.col("op").isNull()).select(
        "start_lsn", "seqval", "command_id",
        F.when(F.col("_has_old") == 1, F.lit(UPDATE_OLD)).otherwise(F.lit(UPDATE_NEW)).alias("operation"),
        F.coalesce("_old", "_new").alias("image"))
    return changes, unpaired


def current_from_change_table(change_table: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Current rows from raw change-table rows: per key the last row by
    ``(start_lsn, seqval, operation)`` decides; a delete (1) removes the row,
    any other operation gives that row's values."""
    last = (change_table.groupBy(key)
            .agg(F.max(F.struct("start_lsn", "seqval", "operation",
                                *[F.col(c) for c in value_cols])).alias("_last")))
    return (last.where(F.col("_last.operation") != DELETE)
            .select(key, *[F.col("_last")[c].alias(c) for c in value_cols]))


def split_positions(low: bytes, high: bytes, parts: int) -> list[tuple[bytes | None, bytes | None]]:
    """Cut the position range ``[low, high]`` into ``parts`` ranges of equal
    width, as ``(start, end)`` pairs with open ends at both extremes."""
    width = len(high)
    a, b = int.from_bytes(low, "big"), int.from_bytes(high, "big") + 1
    step = max(1, (b - a) // max(1, parts))
    cuts = [a + i * step for i in range(1, parts) if a + i * step < b]
    bounds = [None] + [c.to_bytes(width, "big") for c in cuts] + [None]
    return list(zip(bounds[:-1], bounds[1:]))


def _binary_literal(value: bytes, dialect: str) -> str:
    return f"0x{value.hex()}" if dialect == "sqlserver" else f"X'{value.hex()}'"


def position_predicates(ranges, column: str = "start_lsn", dialect: str = "derby") -> list[str]:
    """One WHERE clause per range; every row of a commit position falls in
    exactly one, so both halves of an update are read by the same task."""
    out = []
    for start, end in ranges:
        terms = []
        if start is not None:
            terms.append(f"{column} >= {_binary_literal(start, dialect)}")
        if end is not None:
            terms.append(f"{column} < {_binary_literal(end, dialect)}")
        out.append(" AND ".join(terms) or "1 = 1")
    return out


def read_change_table_jdbc(spark, url: str, table: str, properties: dict | None = None,
                           partitions: int = 8, dialect: str = "derby",
                           column: str = "start_lsn") -> DataFrame:
    """Read a change table over JDBC in parallel, one commit-position range per task.

    The position bounds come from one small ``MIN``/``MAX`` query; the range
    between them is cut into ``partitions`` predicates.
    """
    props = {k: str(v) for k, v in (properties or {}).items()}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    ranges = split_positions(bytes(bounds[0]), bytes(bounds[1]), partitions)
    return spark.read.jdbc(url, table, predicates=position_predicates(ranges, column, dialect),
                           properties=props)


@dataclass
class LiveChangeTable:
    """A change table that grows at its end and may be purged at its start.

    ``read(after, upto)`` gives the rows with ``after < start_lsn <= upto``, and
    ``bounds()`` the positions from which on rows are still held and up to which
    they have been committed (None while there are none).  Positions compare as
    unsigned bytes; ``b""`` lies before all of them.
    """
    read: Callable[[bytes, bytes], DataFrame]
    bounds: Callable[[], tuple[bytes | None, bytes | None]]


def landed_change_table(spark: SparkSession, path: str, schema) -> LiveChangeTable:
    """A change table landed as Parquet; the bounds of a range reach its scan as filters."""
    def rows() -> DataFrame:
        return spark.read.schema(schema).parquet(path)

    def bounds() -> tuple[bytes | None, bytes | None]:
        low, high = rows().agg(F.min("start_lsn"), F.max("start_lsn")).first()
        return low and bytes(low), high and bytes(high)

    def read(after: bytes, upto: bytes) -> DataFrame:
        return rows().where((F.col("start_lsn") > F.lit(after)) & (F.col("start_lsn") <= F.lit(upto)))

    return LiveChangeTable(read, bounds)


def range_predicates(after: bytes, upto: bytes, parts: int, column: str = "start_lsn", dialect: str = "sqlserver") -> list[str]:
    """Conditions that part the positions ``after < p <= upto`` into ranges of equal width, one for each task."""
    cuts = [after, *(start for start, _ in split_positions(after.rjust(len(upto), b"\0"), upto, parts)[1:]), upto]
    return [f"{column} > {_binary_literal(a, dialect)} AND {column} <= {_binary_literal(b, dialect)}"
            for a, b in zip(cuts, cuts[1:]) if a < b] or ["1 = 0"]


def jdbc_change_table(spark: SparkSession, url: str, table: str, bounds_query: str, properties: dict | None = None,
                      partitions: int = 8, dialect: str = "sqlserver") -> LiveChangeTable:
    """A change table in a database, each range read by ``partitions`` tasks.

    ``bounds_query`` selects the lowest position that is still complete and the
    highest one, such as ``SELECT sys.fn_cdc_get_min_lsn('dbo_member_phone') AS
    low, sys.fn_cdc_get_max_lsn() AS high``.
    """
    props = {k: str(v) for k, v in (properties or {}).items()}

    def bounds() -> tuple[bytes | None, bytes | None]:
        low, high = spark.read.jdbc(url, f"({bounds_query}) b", properties=props).first()
        return low and bytes(low), high and bytes(high)

    def read(after: bytes, upto: bytes) -> DataFrame:
        return spark.read.jdbc(url, table, predicates=range_predicates(after, upto, partitions, dialect=dialect), properties=props)

    return LiveChangeTable(read, bounds)
