"""Key-value views equal their plain-SQL statements (run in DuckDB)."""

import os

import pytest

from changeflow.plans import kv_jobs as kv
from tests.oracle import assert_same, duck

CASES = {
    "kv_string_view": (kv.kv_string_view, kv.KV_STRING_VIEW_SQL),
    "kv_hash_view": (kv.kv_hash_view, kv.KV_HASH_VIEW_SQL),
    "kv_hash_multi_view": (kv.kv_hash_multi_view, kv.KV_HASH_MULTI_VIEW_SQL),
    "kv_set_view": (kv.kv_set_view, kv.KV_SET_VIEW_SQL),
    "kv_zadd_view": (kv.kv_zadd_view, kv.KV_ZADD_VIEW_SQL),
    "kv_expiring_string_view": (kv.kv_expiring_string_view, kv.KV_EXPIRING_STRING_VIEW_SQL),
    "kv_expiring_set_view": (kv.kv_expiring_set_view, kv.KV_EXPIRING_SET_VIEW_SQL),
    "kv_string_mirror": (kv.kv_string_mirror, kv.KV_STRING_MIRROR_SQL),
    "kv_hash_mirror": (kv.kv_hash_mirror, kv.KV_HASH_MIRROR_SQL),
    "kv_render_keys": (kv.kv_render_keys, kv.KV_RENDER_KEYS_SQL),
    "kv_sink_dispatch": (kv.kv_sink_dispatch, kv.KV_SINK_DISPATCH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_kv_view_matches_sql(spark, scale, name):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    assert_same(job(spark, source), duck(source), sql)
