"""A snapshot taken while its table changes, against the table itself."""

import random

import pytest

from changeflow.sources.snapshots import snapshot_then_changes

IMAGE = "struct<ID: long, V: string>"


class ChangingTable:
    """Four changes are logged while a chunk is read, and its rows show only some of them."""

    def __init__(self, spark, log, now=20, fail_at=None):
        self.spark, self.log, self.now, self.fail_at, self.ends = spark, log, now, fail_at, {}

    def position(self):
        return self.now

    def rows(self, chunk):
        if chunk == self.fail_at:
            raise ConnectionError("the test stops the snapshot here")
        held = {}
        for seq, op, before, after in self.log:
            if seq < self.now + seq % 4 and seq < self.now + 3:
                held[(after or before)[0]] = None if op == "d" else (seq, after)
        self.now += 4
        self.ends[chunk] = self.now
        rows = [(key, seq_row[0], (seq_row[1][1],)) for key, seq_row in held.items() if seq_row and abs(key) % 3 == chunk]
        return self.spark.createDataFrame(rows, "_key long, seq long, _row struct<V: string>")


def _log():
    chance, live, log = random.Random(5), {}, []
    for seq in range(60):
        key = chance.choice([-7, -2, 0, 1, 2, 3, 4, 5, 11])
        old = live.get(key)
        new = None if old and chance.random() < 0.3 else (key, f"v{seq}")
        log.append((seq, "d" if new is None else "u" if old else "c", old, new))
        live[key] = new
    return log


@pytest.mark.parametrize("fail_at", [None, 0, 2])
def test_snapshot_loses_and_repeats_nothing(spark, tmp_path, fail_at):
    log = _log()
    changes = spark.createDataFrame(log + log[-9:], f"seq long, op string, before {IMAGE}, after {IMAGE}")  # some delivered twice
    table = ChangingTable(spark, log, fail_at=fail_at)
    if fail_at is not None:
        with pytest.raises(ConnectionError):
            snapshot_then_changes(table, changes, "ID", ["V"], str(tmp_path), 3)
        ends, table = table.ends, ChangingTable(spark, log, now=table.now)
        table.ends = ends
    got = snapshot_then_changes(table, changes, "ID", ["V"], str(tmp_path), 3).collect()
    want = []
    for chunk, end in table.ends.items():
        held = {}
        for seq, op, before, after in log:
            key = (after or before)[0]
            if abs(key) % 3 == chunk:
                row = (seq, op, key, after and after[1])
                if seq >= end:
                    want.append(row)
                else:
                    held[key] = row
        want += [(seq, "r", key, value) for seq, op, key, value in held.values() if op != "d"]
    assert sorted((r.seq, r.op, r._key, r._row and r._row.V) for r in got) == sorted(want)
