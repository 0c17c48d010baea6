"""Each report with reference SQL equals that SQL on the real and the odd tables."""

import pytest

from shopfloor.jobs.catalog import REPORTS
from shopfloor.plans import reference_sql
from tests.compare import assert_same, duck

NAMES = [n for n in reference_sql.available() if n in REPORTS]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(REPORTS[name](spark, sf001), duck(sf001), reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(REPORTS[name](spark, odd), duck(odd), reference_sql.load(name))
