"""Physical plans stay JVM-side and never pair rows: no Python evaluation, no Cartesian
product, no nested-loop join, for every batch job."""

import pytest

from martforge.jobs import audits, buyers, cleaning, orders, places, reports, timelines, warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = {
    name: getattr(module, name)
    for module in (cleaning, audits, warehouse, reports, buyers, orders, timelines, places)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"write_clean_tables", "build_warehouse", "input_fingerprint", "audit_frames", "purchases"}
}
# Jobs that must fail on the sample data by definition.
FAILS_BY_DESIGN = {"repair_city_names"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_row_pairing_or_python(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"
    if name not in FAILS_BY_DESIGN:
        df.write.format("noop").mode("overwrite").save()
        final = df._jdf.queryExecution().executedPlan().toString()
        for op in FORBIDDEN:
            assert op not in final, f"{name} uses {op} after adaptive re-planning"
