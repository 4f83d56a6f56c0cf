"""Property: for a random legal history of both tables, cut into random
batches in random order with repeated deliveries, the maintained view equals
the view recomputed from the whole history."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.plans.areas import active_areas
from changeflow.streaming.syncs import active_areas_rows, active_areas_sync
from tests.test_join_scenario import SCHEMA, _house, _site

SITES = ["A", "B", "a", "B ", None]


@st.composite
def histories(draw):
    """Legal change histories over a few houses and sites, with their batch split
    (generated, made up for the test)."""
    houses, sites, log, seq = {}, {}, [], 0
    for _ in range(draw(st.integers(4, 22))):
        seq += 1
        if draw(st.booleans()):
            hid = draw(st.integers(1, 5))
            old = houses.get(hid)
            if old is None:
                new = _house(hid, draw(st.sampled_from(SITES)), draw(st.sampled_from(["1", "0", None, "1 "])))
                log.append(("house", seq, "c", None, new, None, None))
            elif draw(st.integers(0, 4)) == 0:
                new = None
                log.append(("house", seq, "d", old, None, None, None))
            else:
                new = _house(hid, draw(st.sampled_from(SITES)), draw(st.sampled_from(["1", "0"])))
                log.append(("house", seq, "u", old, new, None, None))
            houses[hid] = new
        else:
            code = draw(st.sampled_from(["A", "B", "a"]))
            old = sites.get(code)
            if old is None:
                new = _site(code, draw(st.sampled_from(["W1", "W2"])))
                log.append(("site", seq, "c", None, None, None, new))
            elif draw(st.booleans()):
                new = None
                log.append(("site", seq, "d", None, None, old, None))
            else:
                new = _site(code, draw(st.sampled_from(["W1", "W2", "W3"])))
                log.append(("site", seq, "u", None, None, old, new))
            sites[code] = new
    batches = draw(st.integers(1, 3))
    labels = [draw(st.integers(0, batches - 1)) for _ in log]
    repeats = [draw(st.booleans()) for _ in log]
    return log, labels, repeats, batches


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_batches_do_not_change_the_result(spark, history):
    log, labels, repeats, batches = history
    sync = active_areas_sync(spark, tempfile.mkdtemp(prefix="prop-"), snapshot_every=2).initialize()
    for b in range(batches):
        rows = [r for r, lab in zip(log, labels) if lab == b]
        rows += [r for r, lab, rep in zip(log, labels, repeats) if rep and lab != b and lab < b]
        sync.process_batch(spark.createDataFrame(list(reversed(rows)), SCHEMA), b)
    whole = spark.createDataFrame(log, SCHEMA)
    house = whole.where("_src = 'house'").selectExpr("seq", "op", "hb AS before", "ha AS after")
    site = whole.where("_src = 'site'").selectExpr("seq", "op", "sb AS before", "sa AS after")
    want = sorted(map(tuple, active_areas(house, site).collect()), key=repr)
    got = sorted(map(tuple, active_areas_rows(sync).collect()), key=repr)
    assert got == want
