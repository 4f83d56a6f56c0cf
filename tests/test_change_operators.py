"""Change-frame operators on hand-written rows."""

import pytest
from pyspark.sql import types as T

from changeflow.operators.changes import (
    align_to_target, apply_changes, compact_changes, filter_changes, project_changes, to_row_kinds,
)

IMG = "struct<K:bigint,S:string,V:string>"
SCHEMA = f"seq bigint, op string, before {IMG}, after {IMG}"


@pytest.fixture
def changes(spark):
    # A short history made up for the test: key 1 inserted, updated into
    # status '1', updated out of it, deleted; key 2 inserted and deleted.
    rows = [(1, "c", None, (1, "0", "a")), (2, "u", (1, "0", "a"), (1, "1", "b")),
            (3, "u", (1, "1", "b"), (1, "1", "c")), (4, "u", (1, "1", "c"), (1, "0", "c")),
            (5, "c", None, (2, "1", "x")), (6, "d", (2, "1", "x"), None), (6, "d", (2, "1", "x"), None),
            (7, "d", (1, "0", "c"), None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_filter_rewrites_crossings(changes):
    out = filter_changes(changes, lambda img: img["S"] == "1", "K")
    got = sorted((r["seq"], r["op"], r["_key"]) for r in out.collect())
    assert got == [(2, "c", 1), (3, "u", 1), (4, "d", 1), (5, "c", 2), (6, "d", 2)]


def test_compact_keeps_first_before_and_last_after(changes):
    out = {r["_key"]: r for r in compact_changes(changes, "K").collect()}
    assert out[1]["net_op"] == "d" and out[1]["changes"] == 5 and out[1]["before"] is None
    assert out[2]["net_op"] == "d" and out[2]["changes"] == 2


def test_row_kinds(changes):
    rows = to_row_kinds(changes.dropDuplicates(["seq"])).collect()
    kinds = sorted((r["seq"], r["pos"], r["row_kind"]) for r in rows)
    assert kinds[:4] == [(1, 0, "+I"), (2, 0, "-U"), (2, 1, "+U"), (3, 0, "-U")]
    assert (6, 0, "-D") in kinds


def test_project_changes_renames_inside_images(changes):
    out = project_changes(changes, [("V", "value"), ("K", "id")])
    row = out.where("seq = 2").first()
    assert row["before"].asDict() == {"value": "a", "id": 1}
    assert out.where("seq = 1").first()["before"] is None


def test_align_to_target_binds_by_position(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    out = align_to_target(df, schema)
    assert out.schema == schema and out.first()["id"] == 1
    with pytest.raises(ValueError):
        align_to_target(df.select("a"), schema)


def test_apply_changes_upserts_and_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, v string")
    batch = spark.createDataFrame([(2, "b2", 10, False), (2, "b3", 11, False), (3, None, 12, True),
                                   (4, "d", 13, False)], "id bigint, v string, seq bigint, _deleted boolean")
    got = sorted(tuple(r) for r in apply_changes(target, batch, ["id"]).collect())
    assert got == [(1, "a"), (2, "b3"), (4, "d")]
