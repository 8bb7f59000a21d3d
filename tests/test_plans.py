"""Plan shape: no Python in the hot path, no cartesian products, pruned scans,
broadcast reference tables."""

import pytest

from contrail.plans import bookings, catalog, revenue


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [revenue.mrr_fact, revenue.consolidated_mrr_monthly_eur, bookings.route_summary,
                                 bookings.booking_dimension, catalog.catalog_price_diff, revenue.dedupe_events])
def test_no_python_or_cartesian(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_reference_tables_are_broadcast(spark, data_dir):
    text = plan(revenue.mrr_fact(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 3


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(revenue.consolidated_mrr_monthly_eur(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line and "renewal_events" in line][0]
    for unused in ("eventId", "event,", "subscriptionId", "invoiceId", "baseProduct", "phase", "hub", "file_name"):
        assert unused not in scan.split("ReadSchema")[1]


def test_success_filter_reaches_scan(spark, data_dir):
    text = plan(revenue.successful_renewals(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(success)]" in text


@pytest.mark.parametrize("job", [catalog.catalog_schema_drift, catalog.catalog_changes, catalog.catalog_reverts,
                                 revenue.missing_fx_months, revenue.client_mrr_change])
def test_no_cartesian_joins(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_bounded_broadcast_falls_back_to_a_shuffle_join(spark):
    from contrail.operators.core import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        within = big.join(bounded_broadcast(small, max_rows=10), "k")
        beyond = big.join(bounded_broadcast(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in plan(within)
        assert "BroadcastHashJoin" not in plan(beyond) and "SortMergeJoin" in plan(beyond)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
