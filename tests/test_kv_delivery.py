"""Entries written to a key-value store: what the calls leave is what the views say, and large keys are spread."""

import json
import os
import time
import uuid
from collections import Counter

import pytest

from changeflow.plans import kv_jobs
from changeflow.sinks.kv import kv_sink


class RecordingClient:
    """Appends every call, with its time, to a file of its own."""

    def __init__(self, folder):
        self.out = open(os.path.join(folder, uuid.uuid4().hex), "a", encoding="utf-8")

    def __getattr__(self, command):
        return lambda *call: self.out.write(json.dumps([time.time_ns(), command, *call]) + "\n")

    def close(self):
        self.out.close()


def _calls(folder):
    """Every task's calls."""
    return [[json.loads(line) for line in f.read_text(encoding="utf-8").splitlines()] for f in folder.iterdir()]


def _content(calls):
    held = {}
    for _, command, key, *what in calls:
        if command == "set":
            held[key, None] = what[0]
        elif command == "hset":
            held |= {(key, field): value for field, value in what[0].items()}
    return held


@pytest.mark.parametrize("job", [kv_jobs.kv_string_view, kv_jobs.kv_hash_view, kv_jobs.kv_hash_multi_view, kv_jobs.kv_string_mirror])
def test_calls_leave_what_the_view_says(spark, sf001, tmp_path, job):
    view = {(r["key"], r["field"] if "field" in r else None): r["value"]
            for r in job(spark, sf001, lambda: RecordingClient(str(tmp_path))).collect()}
    calls = sum(_calls(tmp_path), [])
    assert _content(calls) == view
    if job is kv_jobs.kv_hash_multi_view:  # both fields of a write in one call
        assert len(calls) == len(view) / 2 and {len(call[3]) for call in calls} == {2}
    if job is kv_jobs.kv_string_mirror:
        gone = {call[2] for call in calls if call[1] == "delete"}
        written = {r["key"] for r in kv_jobs.kv_string_view(spark, sf001).collect()}
        assert gone and gone == written - {key for key, _ in view}


def test_one_key_is_written_by_many_tasks_and_expires_last(spark, tmp_path):
    # Made up for the test: one shop has all items.
    changelog = spark.range(20_000).selectExpr("id AS seq", "'+I' AS row_kind", "id AS n", "id % 5000 AS item", "1 AS shop")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a table would be one task
    try:
        kv_sink(changelog, "hash", "s:${shop}", lambda: RecordingClient(str(tmp_path)), "${item}", "n", expire_seconds=60)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = _calls(tmp_path)
    writes = [sum(call[1] == "hset" for call in calls) for calls in tasks]
    assert sum(writes) == 5000 and max(writes) < 1500
    calls = sorted(sum(tasks, []))
    assert calls[-1][1:] == ["expire", "s:1", 60] and Counter(call[1] for call in calls)["expire"] == 1
    assert _content(calls) == {("s:1", f"{i}_n"): str(15_000 + i) for i in range(5000)}


def test_fields_that_share_a_name_keep_the_last_write(spark, tmp_path):
    # Field "a" with column "b_n" and field "a_b" with column "n" are both "a_b_n".
    rows = [(1, "+I", "a_b", "old", "x"), (2, "+I", "a", "y", "new")]
    changelog = spark.createDataFrame(rows, "seq long, row_kind string, name string, n string, b_n string")
    kv_sink(changelog, "hash", "k", lambda: RecordingClient(str(tmp_path)), "${name}", "n,b_n")
    assert _content(sum(_calls(tmp_path), [])) == {
        ("k", "a_b_n"): "new", ("k", "a_n"): "y", ("k", "a_b_b_n"): "x"}
