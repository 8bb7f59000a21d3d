"""Declared data checks: the report covers all 46 and agrees with the detail jobs."""

import pandas as pd
import pytest

from contrail.operators import quality as q
from contrail.plans import quality


def test_declared_checks():
    kinds = [c.kind for c in q.DECLARED_CHECKS]
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("accepted_values")) == (39, 4, 3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_agrees_with_details(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    report = {(x.model, x.column_name, x.check_name): x for x in quality.quality_report(spark, root).collect()}
    assert len(report) == 46
    nulls = {(x.model, x.column_name): x.failures for x in quality.null_violations(spark, root).collect()}
    assert len(nulls) == 39
    for (model, column), n in nulls.items():
        assert report[(model, column, "not_null")].failures == n
        assert report[(model, column, "not_null")].passed == (n == 0)
    dups = pd.DataFrame([x.asDict() for x in quality.duplicate_keys(spark, root).collect()],
                        columns=["model", "column_name", "value", "occurrences"])
    for c in q.DECLARED_CHECKS:
        if c.kind == "unique":
            expected = len(dups[(dups.model == c.model) & (dups.column_name == c.column)])
            assert report[(c.model, c.column, "unique")].failures == expected
    assert (dups.occurrences >= 2).all() and dups.value.notna().all()
    bad = pd.DataFrame([x.asDict() for x in quality.unaccepted_values(spark, root).collect()],
                       columns=["model", "column_name", "value", "occurrences"])
    for c in q.DECLARED_CHECKS:
        if c.kind == "accepted_values":
            sub = bad[(bad.model == c.model) & (bad.column_name == c.column)]
            assert report[(c.model, c.column, "accepted_values")].failures == int(sub.occurrences.sum())
            assert not sub.value.isin(c.values).any()


def test_checks_on_made_up_rows(spark):
    # A tiny made-up client table with one violation of each kind.
    clients = spark.createDataFrame([("A", "UTC", "EUR"), ("A", None, "usd"), (None, "UTC", None)],
                                    "client_code STRING, reporting_timezone STRING, reporting_currency STRING")
    checks = [q.Check("c", "client_code", "not_null"), q.Check("c", "reporting_timezone", "not_null"),
              q.Check("c", "client_code", "unique"), q.Check("c", "reporting_currency", "accepted_values", ("EUR",))]
    got = {(x.column_name, x.check_name): x.failures for x in q.quality_report(spark, {"c": clients}, checks).collect()}
    assert got == {("client_code", "not_null"): 1, ("reporting_timezone", "not_null"): 1,
                   ("client_code", "unique"): 1, ("reporting_currency", "accepted_values"): 1}


def test_checks_of_a_stored_build_match_checks_from_raw(spark, data_dir, scratch):
    from contrail.plans import build

    root = f"{data_dir}/sf0.01"
    target = f"{scratch}/warehouse"
    summary, built = build.run_build(spark, root, target)
    assert summary.count() == 11
    stored = {(x.model, x.column_name, x.check_name): x.failures for x in quality.check_build(spark, target).collect()}
    raw = {(x.model, x.column_name, x.check_name): x.failures for x in quality.quality_report(spark, root).collect()}
    assert stored == raw == {(x.model, x.column_name, x.check_name): x.failures for x in built.collect()}
