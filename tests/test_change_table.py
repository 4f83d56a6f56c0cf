"""Pairing the rows of a change table into change records, on hand-written rows."""

from changeflow.sources.change_tables import current_from_change_table, lsn, pair_changes, position_range

SCHEMA = ("start_lsn binary, end_lsn binary, seqval binary, operation int, update_mask binary, "
          "command_id int, id bigint, phone string")


def _row(pos, seq, op, id_, phone):
    return (bytearray.fromhex(pos), None, bytearray.fromhex(seq), op, bytearray(b"\x03"), 1, id_, phone)


def test_pairs_halves_and_sets_aside_orphans(spark):
    # Change-table rows made up for the test: an insert, an update whose halves
    # arrive out of order and twice, a delete, and an update missing its new half.
    rows = [_row("0a", "01", 2, 7, "P1"), _row("0b", "01", 4, 7, "P2"), _row("0b", "01", 3, 7, "P1"),
            _row("0b", "01", 4, 7, "P2"), _row("ff", "01", 1, 7, "P2"), _row("0c", "02", 3, 8, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    changes, unpaired = pair_changes(df, ["id", "phone"])
    got = sorted((bytes(r["start_lsn"]).hex(), r["op"], r["before"] and tuple(r["before"]),
                  r["after"] and tuple(r["after"])) for r in changes.collect())
    assert got == [("0a", "c", None, (7, "P1")), ("0b", "u", (7, "P1"), (7, "P2")),
                   ("ff", "d", (7, "P2"), None)]
    orphans = [(bytes(r["start_lsn"]).hex(), r["operation"], tuple(r["image"])) for r in unpaired.collect()]
    assert orphans == [("0c", 3, (8, ""))]
    current = sorted(tuple(r) for r in current_from_change_table(df, "id", ["phone"]).collect())
    assert current == [(8, "")]
    # Unsigned byte order: 0xff sorts after 0x0c, so the delete is the last change of id 7.
    in_range = position_range(df, lsn("0x0b"), lsn("0xff")).collect()
    assert sorted(bytes(r["start_lsn"]).hex() for r in in_range) == ["0b", "0b", "0b", "0c"]
