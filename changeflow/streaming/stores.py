"""A maintained view served from a key-value store, one hash for each of its rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.templates import as_text, render
from changeflow.plans.areas import SYNC_ACTIVE_AREAS_SQL
from changeflow.sinks.kv import KeyValueClient, write_hashes
from changeflow.streaming.maintained import LeftJoinSync
from changeflow.streaming.syncs import ACTIVE_AREA_ROW, HOUSE_SIDE, SITE_SIDE, active_area_view

AREA_FIELDS = ["wh_code", "wms_wh_code", "wh_name", "wh_area_code", "wh_area_name", "temperature_zone", "area_temperature_info"]


class AreaStoreSync:
    """Keeps the hash ``area:<id>`` of every active area in a store, with a field ``f_<column>`` for each value.

    A batch sends the view's net changes only: a changed area's fields in one
    call, and the removal of fields that turned NULL and of areas that left the
    view.  Every area has a key of its own, so the calls are spread over all tasks.
    """

    def __init__(self, spark: SparkSession, state_dir: str, client_factory: Callable[[], KeyValueClient] | None = None,
                 snapshot_every: int = 20):
        row = T.StructType([ACTIVE_AREA_ROW[f] for f in AREA_FIELDS])
        self.view = LeftJoinSync(spark, state_dir, HOUSE_SIDE, SITE_SIDE, "SITE_CODE", self._view, row, snapshot_every)
        self.root, self.client_factory = self.view.root, client_factory

    @staticmethod
    def _view(house: Column, site: Column):
        keep, area = active_area_view(house, site)
        return keep, F.struct(*[area[f].alias(f) for f in AREA_FIELDS])

    def initialize(self) -> "AreaStoreSync":
        self.view.initialize()
        return self

    @staticmethod
    def _hashes(rows: DataFrame) -> DataFrame:
        fields = F.create_map(*[part for f in AREA_FIELDS for part in (F.lit(f"f_{f}"), as_text(F.col("_row")[f]))])
        return rows.select(F.col("_key").alias("id"), F.when(~F.col("_deleted"), fields).alias("fields")).select(
            render("area:${id}").alias("key"), "fields")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch to the view and its changes to the store; run again, it makes the same calls."""
        self.view.process_batch(batch, batch_id)
        if self.client_factory is not None:
            self._hashes(self.view.changes_of_batch(batch_id)).foreachPartition(partial(write_hashes, client_factory=self.client_factory))

    def current(self) -> DataFrame:
        """The store's content: ``key, field, value``."""
        rows = self._hashes(self.view.current().withColumn("_deleted", F.lit(False)))
        return rows.select("key", F.explode("fields").alias("field", "value")).where("value is not null")


KV_ACTIVE_AREAS_SQL = f"WITH areas AS ({SYNC_ACTIVE_AREAS_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT 'area:' || id AS key, 'f_{f}' AS field, {f} AS value FROM areas WHERE {f} IS NOT NULL" for f in AREA_FIELDS)
