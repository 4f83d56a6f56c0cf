"""Typed tables from a mixed feed whose columns are not declared.

Every source table of the feed gets a table of its own, with a column for each
field its rows were seen to have.  What a field's values have been so far gives
its type: whole numbers, numbers, booleans, or text for anything else.  A batch
that brings a new field or another kind of value widens the type from then on,
while the stream runs.  Earlier batches stay as they were written and are cast
when the table is read, so no value is lost.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import quote
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.plans.feed_jobs import DECODED_CTE
from changeflow.sinks.batches import BATCH_COL, BatchFolders
from changeflow.sources.feed import MESSAGE_ID, decoded_messages, split_feed

WHOLE, FRACTION, BOOLEAN, OTHER = 1, 2, 4, 8
#: Where a row came from; the one column that no field gives.
ORIGIN = "_message"
COLUMNS = T.StructType([T.StructField("database", T.StringType()), T.StructField("table_name", T.StringType()),
                        T.StructField("column_name", T.StringType()), T.StructField("stored_as", T.StringType()),
                        T.StructField("kinds", T.LongType())])


def kind_of(value: Column) -> Column:
    """What a JSON value is, as a flag; 0 for null."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | F.is_variant_null(value), 0).when(kind == "BIGINT", WHOLE)
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), FRACTION).when(kind == "BOOLEAN", BOOLEAN).otherwise(OTHER))


def type_of(kinds: int) -> str:
    """The type that holds all values of these kinds."""
    return "bigint" if kinds == WHOLE else "double" if kinds in (FRACTION, WHOLE | FRACTION) else "boolean" if kinds == BOOLEAN else "string"


class TypedTables:
    """Lands batches of distinct feed messages under ``root``: a table for each source table, and ``rejects``.

    What is held on the driver is the list of columns, never rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.columns, self.rejects = BatchFolders(spark, f"{self.root}/columns"), BatchFolders(spark, f"{self.root}/rejects")

    def initialize(self) -> "TypedTables":
        return self

    def _folders(self, database: str, table: str) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.root}/tables/{quote(database, safe='')}/{quote(table, safe='')}")

    def _known(self, upto: int | None = None) -> dict[tuple[str, str], dict[str, tuple[str, int]]]:
        """Per source table, each column's stored name and kinds after batch ``upto`` (default: the last)."""
        known = defaultdict(dict)
        for row in sorted(self._history(), key=lambda r: r[BATCH_COL]):
            if upto is None or row[BATCH_COL] <= upto:
                columns = known[row.database, row.table_name]
                if row.column_name is not None:
                    columns[row.column_name] = (row.stored_as, row.kinds)
        return known

    def _history(self) -> list:
        return self.columns.read(COLUMNS).collect()  # one row for each time that a column is new or widens

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.rejects.write(split_feed(batch, with_copies=True)[1], batch_id)
            rows = decoded_messages(batch, with_copies=True).where("data is not null").select(
                "database", "table_name", F.struct(*MESSAGE_ID).alias(ORIGIN), F.from_json("data", "map<string,variant>").alias("fields"))
            found = (rows.select("database", "table_name", F.explode_outer("fields").alias("column_name", "value"))
                     .groupBy("database", "table_name", "column_name").agg(F.bit_or(kind_of(F.col("value")).cast("long")).alias("kinds"))
                     .orderBy("database", "table_name", "column_name").collect())
            known, news = self._known(batch_id - 1), []
            for row in found:
                columns = known[row.database, row.table_name]
                if row.column_name is None:
                    continue
                stored, kinds = columns.get(row.column_name, (None, 0))
                if stored is None:
                    # Names that differ in case only are stored under names that don't.
                    taken = {ORIGIN, *(name.lower() for name, _ in columns.values())}
                    stored = row.column_name if row.column_name.lower() not in taken else f"{row.column_name}_{crc32(row.column_name.encode()):08x}"
                elif kinds | row.kinds == kinds:
                    continue
                columns[row.column_name] = (stored, kinds | row.kinds)
                news.append((row.database, row.table_name, row.column_name, stored, kinds | row.kinds))
            for database, table in sorted({(row.database, row.table_name) for row in found}):
                typed = [F.try_variant_get(F.col("fields")[name], "$", type_of(kinds)).alias(stored)
                         for name, (stored, kinds) in known[database, table].items()]
                part = rows.where((F.col("database") == database) & (F.col("table_name") == table))
                self._folders(database, table).write(part.select(ORIGIN, *typed), batch_id)
                news.append((database, table, None, None, 0))
            self.columns.write(self.spark.createDataFrame(news, COLUMNS).coalesce(1), batch_id)
        finally:
            batch.unpersist()

    def tables(self) -> list[tuple[str, str]]:
        return sorted(self._known())

    def column_types(self, database: str, table: str) -> dict[str, tuple[str, str]]:
        """Each field's name in the stored table and its present type."""
        return {name: (stored, type_of(kinds)) for name, (stored, kinds) in self._known()[database, table].items()}

    def table(self, database: str, table: str) -> DataFrame:
        """All rows of a source table under its present columns and types."""
        folders, now = self._folders(database, table), self.column_types(database, table)
        written = defaultdict(list)  # batches by the columns they were written with
        history = sorted((r for r in self._history() if (r.database, r.table_name) == (database, table)), key=lambda r: r[BATCH_COL])
        for batch_id in sorted(folders.committed()):
            then = {r.stored_as: type_of(r.kinds) for r in history if r[BATCH_COL] <= batch_id and r.column_name is not None}
            if any(r[BATCH_COL] == batch_id for r in history):  # else the batch was not finished
                written[tuple(then.items())].append(batch_id)
        origin = T.StructField(ORIGIN, T.StructType([T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
                                                     T.StructField("kafka_offset", T.LongType())]))
        parts = []
        for columns, batches in written.items():
            then = dict(columns)
            schema = T.StructType([origin, *(T.StructField(name, T._parse_datatype_string(kind)) for name, kind in columns)])
            rows = folders.read(schema, batches)
            parts.append(rows.select(ORIGIN, *[(F.col(f"`{stored}`") if stored in then else F.lit(None)).cast(kind).alias(stored)
                                               for stored, kind in now.values()]))
        return reduce(DataFrame.unionByName, parts)

    def report(self) -> DataFrame:
        """``database, table_name, column_name, column_type, rows, filled`` of every landed column."""
        parts = [self.spark.createDataFrame([], "database string, table_name string, column_name string, column_type string, rows long, filled long")]
        for database, table in self.tables():
            columns = self.column_types(database, table)
            if columns:
                counts = self.table(database, table).agg(F.count("*").alias("rows"), *[
                    F.count(f"`{stored}`").alias(f"c{i}") for i, (stored, _) in enumerate(columns.values())])
                lines = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"), F.col("rows").alias("rows"),
                                           F.col(f"c{i}").alias("filled")) for i, (name, (_, kind)) in enumerate(columns.items())])
                parts.append(counts.select(F.lit(database).alias("database"), F.lit(table).alias("table_name"), F.inline(lines)))
        return reduce(DataFrame.unionByName, parts)


TYPED_COLUMNS_SQL = "WITH " + DECODED_CTE + """,
i AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, database, table_name, CAST(data AS JSON) AS data FROM dec WHERE data IS NOT NULL),
n AS (SELECT database, table_name, count(*) AS rows FROM i GROUP BY ALL),
k AS (SELECT database, table_name, data, unnest(json_keys(data)) AS column_name FROM i),
v AS (SELECT *, json_extract(data, '$."' || column_name || '"') AS value FROM k),
t AS (SELECT *, CASE WHEN json_type(value) = 'NULL' THEN NULL WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
    WHEN json_type(value) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(value AS VARCHAR) AS BIGINT) IS NOT NULL THEN 'bigint'
    WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'double' ELSE 'string' END AS kind FROM v)
SELECT database, table_name, column_name,
  CASE WHEN count(kind) = 0 THEN 'string' WHEN bool_and(kind = 'bigint') THEN 'bigint' WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
    WHEN bool_and(kind = 'boolean') THEN 'boolean' ELSE 'string' END AS column_type,
  any_value(n.rows) AS rows, count(kind) AS filled
FROM t JOIN n USING (database, table_name) GROUP BY database, table_name, column_name
"""
