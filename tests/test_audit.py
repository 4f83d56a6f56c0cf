"""The audit trail equals its SQL statement, also over NULLs, repeated rows and repeated keys."""

import os

import pytest

from changeflow.plans.audit import HOUSE_AUDIT_TRAIL_SQL, house_audit_trail
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_trail_matches_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(house_audit_trail(spark, source), duck(source), HOUSE_AUDIT_TRAIL_SQL)
