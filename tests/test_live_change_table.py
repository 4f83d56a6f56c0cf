"""Following a change table by commit position: ranges, stops, replays and purges."""

import os

import pytest
from pyspark.sql import functions as F

from changeflow.plans.contacts import SYNC_USER_CONTACTS_SQL
from changeflow.sources.change_tables import LiveChangeTable, range_predicates
from changeflow.sources.tables import read_table
from changeflow.streaming import jobs
from changeflow.streaming.syncs import contacts_rows, run_until_drained
from tests.oracle import assert_same, duck


class GrowingTable(LiveChangeTable):
    """The phone change table as it stood when ``upto`` was its last position; it keeps what it is asked for."""

    def __init__(self, rows):
        self.rows, self.low, self.asked = rows, None, []
        self.positions = sorted(bytes(r[0]) for r in rows.select("start_lsn").distinct().collect())
        self.upto = self.positions[-1]

        def read(after, upto):
            self.asked.append((after, upto))
            return rows.where((F.col("start_lsn") > F.lit(after)) & (F.col("start_lsn") <= F.lit(upto)))
        super().__init__(read, lambda: (self.low or self.positions[0], self.upto))


def test_each_run_reads_on_from_the_last_position(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = GrowingTable(read_table(spark, source, "phone_ct").cache())

    def run():
        query, sync = jobs.run_live_user_contacts(spark, f"{source}/member_changes.parquet", table, str(tmp_path / "state"),
                                                  str(tmp_path / "checkpoint"))
        run_until_drained(query)
        return sync

    n = len(table.positions)
    for stop in (n // 3, n // 3, n // 2, n - 1):  # the second run finds nothing new
        table.upto = table.positions[stop]
        sync = run()
    starts, ends = zip(*table.asked)
    assert starts[0] == b"" and list(starts[1:]) == list(ends[:-1]) and ends[-1] == table.positions[-1]
    assert_same(contacts_rows(sync), duck(source), SYNC_USER_CONTACTS_SQL)

    # A batch that is run again reads its own range, though the table has grown since.
    assert sync.range_of(1) == table.asked[1]
    # Purged up to the last position, nothing is lost; beyond it, the job stops.
    table.low = table.positions[-1]
    run()
    table.low = table.upto = b"\xff" * 10
    with pytest.raises(Exception, match="were purged"):
        run()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contacts_by_position_match_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(jobs.sync_user_contacts_by_position(spark, source), duck(source), SYNC_USER_CONTACTS_SQL)


def test_ranges_for_tasks_cover_every_position_once():
    found = range_predicates(b"\x00\x05", b"\x01\x00", 3)
    assert found == ["start_lsn > 0x0005 AND start_lsn <= 0x0059", "start_lsn > 0x0059 AND start_lsn <= 0x00ad",
                     "start_lsn > 0x00ad AND start_lsn <= 0x0100"]
    assert range_predicates(b"\x01", b"\x01", 4) == ["1 = 0"]
