"""The maintained active-areas join, one change per batch, through every case
a left join meets: padding, late right rows, filter entry and exit, fan-out,
moved rows, deletes, NULL join keys, key changes and stale replays."""

import datetime as dt
import tempfile

from changeflow.streaming.syncs import active_areas_sync


def _house(hid, site, status):
    return (hid, site, f"H{hid}", "name", "0~4", "cold", dt.datetime(2026, 1, 1), "u1", None, None, status)


def _site(code, wh):
    return (wh, f"site {code}", code)


HOUSE_T = ("struct<HOUSE_ID:bigint,SITE_CODE:string,HOUSE_CODE:string,HOUSE_NAME:string,"
           "TEMPERATURE:string,TEMPERATE_ZONE:string,CREATE_TIME:timestamp_ntz,CREATED_BY:string,"
           "UPDATE_TIME:timestamp_ntz,UPDATED_BY:string,REC_STATUS:string>")
SITE_T = "struct<WAREHOUSE_CODE:string,SITE_COS_NAME:string,SITE_CODE:string>"
SCHEMA = f"_src string, seq bigint, op string, hb {HOUSE_T}, ha {HOUSE_T}, sb {SITE_T}, sa {SITE_T}"


def test_one_change_per_batch(spark):
    # Changes made up for the test.
    def h(seq, op, b, a):
        return ("house", seq, op, b, a, None, None)

    def s(seq, op, b, a):
        return ("site", seq, op, None, None, b, a)

    steps = [
        (h(1, "c", None, _house(1, "A", "1")), {1: ("A", None)}),
        (s(2, "c", None, _site("A", "W1")), {1: ("A", "W1")}),
        (h(3, "c", None, _house(2, "A", "0")), {}),
        (h(4, "u", _house(2, "A", "0"), _house(2, "A", "1")), {2: ("A", "W1")}),
        (s(5, "u", _site("A", "W1"), _site("A", "W2")), {1: ("A", "W2"), 2: ("A", "W2")}),
        (h(6, "u", _house(1, "A", "1"), _house(1, "B", "1")), {1: ("B", None)}),
        (s(7, "d", _site("A", "W2"), None), {2: ("A", None)}),
        (h(8, "u", _house(2, "A", "1"), _house(2, "A", None)), {2: "deleted"}),
        (h(9, "u", _house(1, "B", "1"), _house(1, None, "1")), {1: (None, None)}),
        (h(10, "d", _house(1, None, "1"), None), {1: "deleted"}),
        (h(11, "c", None, _house(3, None, "1")), {3: (None, None)}),
        (s(12, "c", None, _site("C", "W3")), {}),
        (h(13, "d", _house(3, None, "1"), None), {3: "deleted"}),
        (h(1, "c", None, _house(1, "A", "1")), {}),
    ]
    sync = active_areas_sync(spark, tempfile.mkdtemp(prefix="join-scenario-")).initialize()
    for batch_id, (change, expected) in enumerate(steps):
        sync.process_batch(spark.createDataFrame([change], SCHEMA), batch_id)
        got = {}
        for r in sync.changes_of_batch(batch_id).collect():
            got[r["_key"]] = "deleted" if r["_deleted"] else (r["_row"]["wh_code"], r["_row"]["wms_wh_code"])
        assert got == expected, (batch_id, got, expected)
    assert sync.current().count() == 0
