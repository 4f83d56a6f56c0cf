"""The history of the joined view against SQL and against the view at single moments."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from changeflow.plans import areas
from changeflow.sources.tables import HOUSE_LOG_SCHEMA, SITE_LOG_SCHEMA
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(areas.active_areas_history(spark, source), duck(source), areas.ACTIVE_AREAS_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_match_sql(spark, scale, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for _ in range(2):  # days that are run again replace their rejects
        found = areas.sync_active_areas_rejects(spark, source, str(tmp_path / "rejects"))
    assert_same(found, duck(source), areas.SYNC_ACTIVE_AREAS_REJECTS_SQL)


def test_history_holds_the_view_of_every_moment(spark, sf001):
    history = areas.active_areas_history(spark, sf001).cache()
    for moment in ("2026-03-02 01:05:00", "2026-03-15 12:00:00", "2026-05-01 00:00:00"):
        at = areas.instant(moment)
        held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        view = areas.active_areas_as_of(spark, sf001, moment)
        assert held.select(view.columns).exceptAll(view).isEmpty() and view.exceptAll(held.select(view.columns)).isEmpty()


@pytest.mark.parametrize("view", [areas.active_areas_history, areas.sync_active_areas_rejects])
def test_joined_spans_are_not_shuffled(spark, sf001, view):
    """The join holds a row for every change of either side, so nothing may sort or exchange what it returns."""
    plan = view(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Join") < plan.index("Exchange")


@pytest.mark.parametrize("view", [areas.active_areas_history, areas.sync_active_areas_rejects])
def test_tasks_that_read_a_log_sort_nothing(spark, tmp_path, view):
    """Such a task may read a whole large file, so its rows are dealt out before they are reduced."""
    at = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    house = (1, "S1", None, "name", None, None, None, None, None, None, "1")
    spark.createDataFrame([(1, "c", None, house, at)], HOUSE_LOG_SCHEMA).write.parquet(f"{tmp_path}/house_changes.parquet")
    spark.createDataFrame([(2, "c", None, ("W1", "site", "S1"), at)], SITE_LOG_SCHEMA).write.parquet(f"{tmp_path}/site_changes.parquet")
    found = view(spark, str(tmp_path))
    assert [row["id"] for row in found.collect()] == [1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    above = []  # the operators from an exchange down
    for operator in re.findall(r"^[\W\d]*([A-Z]\w*)", plan, re.MULTILINE):
        above = [] if operator.endswith("Exchange") else [*above, operator]
        assert operator != "FileScan" or not [name for name in above if "Sort" in name or "Aggregate" in name]
    assert "FileScan" in plan
