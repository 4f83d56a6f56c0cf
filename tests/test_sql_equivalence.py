"""Each job equals its plain-SQL statement (run in DuckDB) on the sample and odd tables."""

import pytest

from changeflow.plans import areas, contacts, houses
from tests.oracle import assert_same, duck

CASES = {
    "current_houses": (houses.current_houses, houses.CURRENT_HOUSES_SQL),
    "current_sites": (houses.current_sites, houses.CURRENT_SITES_SQL),
    "current_members": (houses.current_members, houses.CURRENT_MEMBERS_SQL),
    "houses_as_of": (houses.houses_as_of, houses.HOUSES_AS_OF_SQL),
    "cdc_snapshot_only": (houses.cdc_snapshot_only, houses.CDC_SNAPSHOT_ONLY_SQL),
    "cdc_snapshot_then_changes": (houses.cdc_snapshot_then_changes,
                                  houses.CDC_SNAPSHOT_THEN_CHANGES_SQL),
    "cdc_bind_schema": (houses.cdc_bind_schema, houses.CDC_BIND_SCHEMA_SQL),
    "to_row_kinds": (houses.house_row_kinds, houses.ROW_KINDS_SQL),
    "preview_row_kinds": (houses.preview_row_kinds, houses.PREVIEW_ROW_KINDS_SQL),
    "drop_replayed_changes": (houses.drop_replayed_changes, houses.DROP_REPLAYED_CHANGES_SQL),
    "compact_changes": (houses.compact_house_changes, houses.COMPACT_CHANGES_SQL),
    "daily_net_changes": (houses.daily_net_changes, houses.DAILY_NET_CHANGES_SQL),
    "filter_changes_active": (houses.filter_changes_active, houses.FILTER_CHANGES_ACTIVE_SQL),
    "validate_change_log": (houses.validate_change_log, houses.VALIDATE_CHANGE_LOG_SQL),
    "log_gap_check": (houses.log_gap_check, houses.LOG_GAP_CHECK_SQL),
    "pre_snapshot_overlap": (houses.pre_snapshot_overlap, houses.PRE_SNAPSHOT_OVERLAP_SQL),
    "house_site_moves": (houses.house_site_moves, houses.HOUSE_SITE_MOVES_SQL),
    "house_history_intervals": (houses.house_history_intervals, houses.HOUSE_HISTORY_INTERVALS_SQL),
    "hot_keys_topk": (houses.hot_keys_topk, houses.HOT_KEYS_TOPK_SQL),
    "change_bursts_per_key": (houses.change_bursts_per_key, houses.CHANGE_BURSTS_PER_KEY_SQL),
    "append_constant": (houses.append_constant, houses.APPEND_CONSTANT_SQL),
    "sync_active_areas_view": (areas.sync_active_areas_view, areas.SYNC_ACTIVE_AREAS_SQL),
    "sync_audited_areas_view": (areas.sync_audited_areas_view, areas.SYNC_AUDITED_AREAS_SQL),
    "sync_areas_view": (areas.sync_areas_view, areas.SYNC_AREAS_SQL),
    "active_areas_as_of": (areas.active_areas_as_of, areas.ACTIVE_AREAS_AS_OF_SQL),
    "initial_load_active_areas": (areas.initial_load_active_areas,
                                  areas.INITIAL_LOAD_ACTIVE_AREAS_SQL),
    "area_key_conflicts": (areas.area_key_conflicts, areas.AREA_KEY_CONFLICTS_SQL),
    "area_rows_missing_key": (areas.area_rows_missing_key, areas.AREA_ROWS_MISSING_KEY_SQL),
    "orphan_active_houses": (areas.orphan_active_houses, areas.ORPHAN_ACTIVE_HOUSES_SQL),
    "site_house_counts_topk": (areas.site_house_counts_topk, areas.SITE_HOUSE_COUNTS_TOPK_SQL),
    "area_view_changes_between": (areas.area_view_changes_between,
                                  areas.AREA_VIEW_CHANGES_BETWEEN_SQL),
    "daily_area_change_batches": (areas.daily_area_change_batches,
                                  areas.DAILY_AREA_CHANGE_BATCHES_SQL),
    "site_change_fanout": (areas.site_change_fanout, areas.SITE_CHANGE_FANOUT_SQL),
    "cdc_change_scan_phones": (contacts.cdc_change_scan_phones, contacts.CDC_CHANGE_SCAN_PHONES_SQL),
    "current_phones": (contacts.current_phones, contacts.CURRENT_PHONES_SQL),
    "unpaired_phone_halves": (contacts.unpaired_phone_halves, contacts.UNPAIRED_PHONE_HALVES_SQL),
    "sync_user_contacts_view": (contacts.sync_user_contacts_view, contacts.SYNC_USER_CONTACTS_SQL),
    "running_count_changes": (contacts.running_count_changes, contacts.RUNNING_COUNT_CHANGES_SQL),
    "contact_changes_between": (contacts.contact_changes_between,
                                contacts.CONTACT_CHANGES_BETWEEN_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name][:2]
    json_cols = CASES[name][2] if len(CASES[name]) > 2 else ()
    assert_same(job(spark, source), duck(source), sql, json_cols=json_cols)
