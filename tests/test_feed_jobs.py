"""Feed jobs equal their plain-SQL statements (run in DuckDB) on the sample and odd tables."""

import os

import pytest

from changeflow.plans import feed_jobs as fj
from tests.oracle import assert_same, duck

CASES = {
    "decode_envelopes": (fj.decode_envelopes, fj.DECODE_ENVELOPES_SQL, ("data",)),
    "quarantine_bad_envelopes": (fj.quarantine_bad_envelopes, fj.QUARANTINE_BAD_ENVELOPES_SQL),
    "schema_drift_by_table": (fj.schema_drift_by_table, fj.SCHEMA_DRIFT_BY_TABLE_SQL),
    "change_counts_by_table_day": (fj.change_counts_by_table_day, fj.CHANGE_COUNTS_BY_TABLE_DAY_SQL),
    "feed_offset_gaps": (fj.feed_offset_gaps, fj.FEED_OFFSET_GAPS_SQL),
    "replayed_messages": (fj.replayed_messages, fj.REPLAYED_MESSAGES_SQL),
    "cdc_select_tables": (fj.cdc_select_tables, fj.CDC_SELECT_TABLES_SQL),
    "bind_feed_to_house_schema": (fj.bind_feed_to_house_schema, fj.BIND_FEED_TO_HOUSE_SCHEMA_SQL),
    "feed_current_rows": (fj.feed_current_rows, fj.FEED_CURRENT_ROWS_SQL, ("data",)),
    "stream_changes_as_json": (fj.stream_changes_as_json_batch, fj.STREAM_CHANGES_AS_JSON_SQL,
                               ("value",)),
    "transform_feed_fields": (fj.transform_feed_fields, fj.TRANSFORM_FEED_FIELDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_job_matches_sql(spark, scale, name):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql, *rest = CASES[name]
    assert_same(job(spark, source), duck(source), sql, json_cols=rest[0] if rest else ())


def test_outputs_are_written_where_asked(spark, tmp_path):
    from changeflow.plans import houses

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    routed = str(tmp_path / "routed")
    kept = fj.cdc_select_tables(spark, source, output=routed)
    folders = sorted(d for d in os.listdir(routed) if d.startswith("table_name="))
    assert folders == ["table_name=house_info", "table_name=member_phone"]
    assert spark.read.parquet(routed).count() == kept.count()
    mirrors = str(tmp_path / "mirrors")
    rows = fj.feed_current_rows(spark, source, output=mirrors)
    assert spark.read.parquet(mirrors).count() == rows.count()
    rejects = str(tmp_path / "rejects")
    bad = fj.quarantine_bad_envelopes(spark, source, rejects=rejects)
    assert spark.read.parquet(rejects).count() == bad.count()
    deduped = str(tmp_path / "deduped")
    counts = houses.drop_replayed_changes(spark, source, output=deduped)
    assert spark.read.parquet(deduped).count() == counts.count()
