"""Key-value modes on a hand-written changelog, option checks, and delivery through a client."""

import datetime as dt
import glob
import json
import os
import tempfile
import uuid

import pytest

from changeflow.functions.columns import instant
from changeflow.functions.templates import TemplateError
from changeflow.operators.kv import (
    kv_expiring_set, kv_expiring_string, kv_hash, kv_set, kv_sorted_set, kv_string, kv_writes,
    rendered_keys,
)
from changeflow.sinks.kv import kv_mirror_sink, kv_operations, kv_sink

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "seq bigint, row_kind string, emitted_at timestamp, n bigint, item bigint, shop int"


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture
def changelog(spark):
    # A running count made up for the test: insert (1, 7, 11), update it to
    # (2, 7, 11), insert (5, 8, 11), delete (5, 8, 11), one second apart.
    rows = [(1, "+I", _at(0), 1, 7, 11), (2, "-U", _at(1), 1, 7, 11), (3, "+U", _at(1), 2, 7, 11),
            (4, "+I", _at(2), 5, 8, 11), (5, "-D", _at(3), 5, 8, 11), (4, "+I", _at(2), 5, 8, 11)]
    return spark.createDataFrame(rows, SCHEMA)


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_modes(changelog):
    w = kv_writes(changelog)
    assert _pairs(kv_string(w, "i:${item}", "n")) == [("i:7", "2"), ("i:8", "5")]
    assert _pairs(kv_hash(w, "s:${shop}", "${item}", ["n"])) == [("s:11", "7_n", "2"), ("s:11", "8_n", "5")]
    assert _pairs(kv_hash(w, "i:${item}", "f", ["n", "shop"])) == [
        ("i:7", "f_n", "2"), ("i:7", "f_shop", "11"), ("i:8", "f_n", "5"), ("i:8", "f_shop", "11")]
    assert _pairs(kv_set(w, "s:${shop}", "n")) == [("s:11", "1"), ("s:11", "2"), ("s:11", "5")]
    assert _pairs(kv_sorted_set(w, "s:${shop}", "n")) == _pairs(kv_set(w, "s:${shop}", "n"))
    assert _pairs(kv_string(w, "k${shop}${item}", "n")) == [("k117", "2"), ("k118", "5")]
    assert _pairs(kv_string(w, "${shop}:${item}", "n")) == [("11:7", "2"), ("11:8", "5")]


def test_expiry(spark, changelog):
    w = kv_writes(changelog)
    as_of = instant("2026-03-02 00:00:11.5")
    assert [(r["key"], r["value"]) for r in kv_expiring_string(w, "i:${item}", "n", 10, as_of).collect()] \
        == [("i:8", "5")]
    extra = spark.createDataFrame([(6, "+I", _at(20), 9, 9, 11)], SCHEMA)
    w2 = kv_writes(changelog.unionByName(extra))
    got = kv_expiring_set(w2, "s:${shop}", "n", 10, instant("2026-03-02 00:00:21"))
    assert _pairs(got) == [("s:11", "9")]


def test_option_errors(changelog):
    w = kv_writes(changelog)
    with pytest.raises(TemplateError):
        rendered_keys(w, "  ")
    with pytest.raises(TemplateError):
        rendered_keys(w, "x:${nope}")
    with pytest.raises(ValueError):
        kv_operations(changelog, "hash", "s:${shop}", None, "n")
    with pytest.raises(ValueError):
        kv_operations(changelog, "list", "s:${shop}", None, "n")
    assert kv_operations(changelog, "SeT", "i:${item}", None, "n").count() == 2


def test_null_value_fails_or_drops(spark):
    rows = spark.createDataFrame([(1, "+I", _at(0), None, 7, 11)], SCHEMA)
    with pytest.raises(Exception):
        kv_string(kv_writes(rows), "i:${item}", "n").collect()
    assert kv_string(kv_writes(rows), "i:${item}", "n", on_null="drop").count() == 0


class FileClient:
    """A store client that appends every call to a file of its own."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.out = open(self.path, "a", encoding="utf-8")

    def _log(self, *call):
        self.out.write(json.dumps(call) + "\n")

    def set(self, key, value):
        self._log("set", key, value)

    def hset(self, key, mapping):
        self._log("hset", key, mapping)

    def delete(self, key):
        self._log("del", key)

    def sadd(self, key, member):
        self._log("sadd", key, member)

    def expire(self, key, seconds):
        self._log("expire", key, seconds)

    def close(self):
        self.out.close()


def _replay(folder):
    store, expiry = {}, {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as f:
            for line in f:
                call = json.loads(line)
                if call[0] == "set":
                    store[call[1]] = call[2]
                elif call[0] == "del":
                    store.pop(call[1], None)
                elif call[0] == "hset":
                    store.setdefault(call[1], {}).update(call[2])
                elif call[0] == "sadd":
                    store.setdefault(call[1], set()).add(call[2])
                else:
                    expiry[call[1]] = call[2]
    return store, expiry


def test_sink_delivers_through_client(changelog):
    folder = tempfile.mkdtemp(prefix="kv-sink-")

    def factory():
        return FileClient(folder)

    kv_sink(changelog, "hash", "s:${shop}", factory, field="${item}", values="n", expire_seconds=60)
    store, expiry = _replay(folder)
    assert store == {"s:11": {"7_n": "2", "8_n": "5"}}
    assert expiry == {"s:11": 60}
    folder2 = tempfile.mkdtemp(prefix="kv-sink-")
    kv_sink(changelog, "sadd", "s:${shop}", lambda: FileClient(folder2), values="n")
    assert _replay(folder2)[0] == {"s:11": {"1", "2", "5"}}


def test_mirror_removes_deleted_rows(changelog):
    folder = tempfile.mkdtemp(prefix="kv-mirror-")
    kv_mirror_sink(changelog, ["item", "shop"], "i:${item}", "n", lambda: FileClient(folder))
    assert _replay(folder)[0] == {"i:7": "2"}


class _FileClient:
    """Appends its calls to a file of its own in a folder."""

    def __init__(self, folder):
        self.calls = open(os.path.join(folder, uuid.uuid4().hex), "a")

    def hset(self, key, mapping):
        self.calls.write(json.dumps(["hset", key, mapping]) + "\n")

    def hdel(self, key, field):
        self.calls.write(json.dumps(["hdel", key, field]) + "\n")

    def close(self):
        self.calls.close()


def test_hash_mirror_sets_current_fields_and_removes_deleted_ones(spark, changelog, tmp_path):
    from changeflow.plans.kv_jobs import kv_hash_mirror

    changelog.write.parquet(f"{tmp_path}/count_changelog.parquet")
    calls = tmp_path / "calls"
    calls.mkdir()
    assert _pairs(kv_hash_mirror(spark, str(tmp_path), lambda: _FileClient(str(calls)))) == [("s:11", "7_n", "2")]
    made = sorted((json.loads(line) for f in calls.iterdir() for line in f.read_text().splitlines()), key=str)
    assert made == [["hdel", "s:11", "8_n"], ["hset", "s:11", {"7_n": "2"}]]
