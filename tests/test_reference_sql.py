"""Every job that has reference SQL beside it equals that SQL run by DuckDB."""

import importlib

import pytest

from compare import diff
from contrail.plans import reference_sql, reference_sql_names

PACKAGES = ["contrail.plans.bookings", "contrail.plans.revenue", "contrail.plans.catalog", "contrail.plans.quality",
            "contrail.plans.build"]
CASES = [(p, n) for p in PACKAGES for n in reference_sql_names(p)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("package,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_dir, scale, package, name):
    root = f"{data_dir}/{scale}"
    job = getattr(importlib.import_module(package), name)
    problem = diff(job(spark, root), reference_sql(package, name), root)
    assert problem is None, problem
