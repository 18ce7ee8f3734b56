"""Every job with reference SQL returns the same bag of rows as DuckDB does."""

import pytest

from martforge.jobs import audits, buyers, cleaning, orders, places, reports, timelines, warehouse
from martforge.jobs.reference_sql import reference_names, reference_sql
from tests.compare import assert_same_bag, duck

JOBS = {}
for module in (cleaning, audits, warehouse, reports, buyers, orders, timelines, places):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, sf001, name):
    cols, rows = duck(sf001, reference_sql(name))
    assert_same_bag(JOBS[name](spark, sf001), cols, rows)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    cols, rows = duck(odd_dir, reference_sql(name))
    assert_same_bag(JOBS[name](spark, odd_dir), cols, rows)
