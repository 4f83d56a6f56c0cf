"""Physical plans of the batch jobs: no cartesian product, no Python
evaluation, columns pruned at the scan, and windows always partitioned
except the ranking of a bounded top-k."""

import io
import os
from contextlib import redirect_stdout

import pytest

from changeflow.plans import areas, contacts, feed_jobs, houses, kv_jobs

JOBS = {
    "current_houses": houses.current_houses, "compact_changes": houses.compact_house_changes,
    "daily_net_changes": houses.daily_net_changes, "log_gap_check": houses.log_gap_check,
    "house_history_intervals": houses.house_history_intervals,
    "change_bursts_per_key": houses.change_bursts_per_key, "validate": houses.validate_change_log,
    "active_areas": areas.sync_active_areas_view, "audited_areas": areas.sync_audited_areas_view,
    "daily_area_change_batches": areas.daily_area_change_batches,
    "site_change_fanout": areas.site_change_fanout, "orphans": areas.orphan_active_houses,
    "contacts": contacts.sync_user_contacts_view, "running_count": contacts.running_count_changes,
    "contact_changes_between": contacts.contact_changes_between,
    "decode": feed_jobs.decode_envelopes, "offset_gaps": feed_jobs.feed_offset_gaps,
    "feed_current_rows": feed_jobs.feed_current_rows, "lag": feed_jobs.replication_lag_quantiles,
    "kv_hash": kv_jobs.kv_hash_view, "kv_expiring_set": kv_jobs.kv_expiring_set_view,
}
TOPK = {"hot_keys": houses.hot_keys_topk, "site_counts": areas.site_house_counts_topk}


def _plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = _plan(JOBS[name](spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                   "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert banned not in plan, banned
    assert not _unpartitioned_windows(plan)
    # Either a pruned Parquet scan, or intervals materialized by an earlier checkpoint job.
    assert "ReadSchema" in plan or "ExistingRDD" in plan


def _unpartitioned_windows(plan):
    """Window specs whose first term is a sort order: no partition columns."""
    import re
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return [f for f in firsts if f.endswith(("ASC NULLS FIRST", "ASC NULLS LAST", "DESC NULLS FIRST",
                                             "DESC NULLS LAST")) or f.startswith("specifiedwindowframe")]


def test_house_scan_reads_only_needed_fields(spark):
    plan = _plan(houses.hot_keys_topk(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "HOUSE_NAME" not in read and "commit_time" not in read


def test_time_filter_reaches_the_scan(spark):
    plan = _plan(houses.houses_as_of(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "commit_time" in pushed


@pytest.mark.parametrize("name", sorted(TOPK))
def test_topk_limits_before_ranking(spark, name):
    plan = _plan(TOPK[name](spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert _unpartitioned_windows(plan)  # the ranking of the k rows only


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def test_hot_site_partition_is_split(spark):
    """With broadcasting off, the site holding a large share of houses is a
    skewed partition of the house-to-site join, and adaptive execution splits it."""
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = areas.sync_active_areas_view(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
        df.collect()
        out = io.StringIO()
        with redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
        assert "isFinalPlan=true" in plan
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("job, heavy", [
    (feed_jobs.change_counts_by_table_day, "msg_value"), (feed_jobs.replication_lag_quantiles, "msg_value"),
    (houses.house_site_moves, "before"), (houses.append_constant, "before")])
def test_only_small_columns_are_shuffled(spark, job, heavy):
    """Copies are removed after the needed columns are selected."""
    plan = _plan(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    exchanges = [part.split("\n\n")[0] for part in plan.split(") Exchange\n")[1:]]
    assert exchanges and not any(f"{heavy}#" in part for part in exchanges)
