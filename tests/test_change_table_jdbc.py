"""Reading a change table over JDBC by commit-position ranges (embedded Derby)."""

import os
from changeflow.sources.change_tables import (
    position_predicates, split_positions,
)
from changeflow.sources.tables import read_table

DDL = ("CREATE TABLE PHONE_CT (start_lsn VARCHAR(10) FOR BIT DATA, end_lsn VARCHAR(10) FOR BIT DATA, "
       "seqval VARCHAR(10) FOR BIT DATA, operation INTEGER, update_mask VARCHAR(8) FOR BIT DATA, "
       "command_id INTEGER, id BIGINT, phone CLOB)")


def test_ranges_cover_once():
    ranges = split_positions(bytes.fromhex("0000000100"), bytes.fromhex("00000fff00"), 4)
    assert ranges[0][0] is None and ranges[-1][1] is None
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    assert position_predicates([(None, b"\x01")], dialect="sqlserver") == ["start_lsn < 0x01"]
