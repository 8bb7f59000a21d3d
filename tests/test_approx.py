"""Approximate distinct counts and quantiles against exact brute force."""

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import bookings as b
from contrail.operators import revenue as r
from contrail.plans import bookings, revenue


def within(approx, exact):
    if exact <= 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_route_summary(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    keys = ["source_system", "origin", "destination"]
    exact = {tuple(x[k] for k in keys): x for x in bookings.route_summary(spark, root).collect()}
    approx = {tuple(x[k] for k in keys): x for x in bookings.approx_route_summary(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.segments == e.segments
        assert within(a.bookings_approx, e.bookings), (k, a, e)
        assert within(a.passengers_approx, e.passengers), (k, a, e)


def test_approx_distinct_large_group(spark):
    df = spark.range(0, 50_000).select(F.lit("g").alias("g"), (F.col("id") % 20_000).cast("string").alias("v"))
    got = df.groupBy("g").agg(b.approx_distinct("v").alias("n")).first().n
    assert within(got, 20_000)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_active_subscriptions(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    keys = ["client_code", "recognition_month"]
    exact = {tuple(x[k] for k in keys): x.subscriptions for x in revenue.active_subscriptions_monthly(spark, root).collect()}
    approx = {tuple(x[k] for k in keys): x.subscriptions_approx
              for x in revenue.approx_active_subscriptions(spark, root).collect()}
    assert exact.keys() == approx.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def rank_ok(values, returned, p):
    """The returned value is in the group and one of its ranks is within 1% of ceil(p*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == returned]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mrr_eur_quantiles(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    fact = revenue.mrr_fact_frame(spark, root).where("mrr_eur IS NOT NULL AND recognition_month IS NOT NULL")
    groups = {}
    for x in fact.select("recognition_month", F.col("mrr_eur").cast("double").alias("v")).collect():
        groups.setdefault(x.recognition_month, []).append(x.v)
    got = revenue.mrr_eur_quantiles(spark, root).collect()
    assert {x.recognition_month for x in got} == set(groups)
    for x in got:
        vals = groups[x.recognition_month]
        assert x.events == len(vals)
        assert rank_ok(vals, x.p50_mrr_eur, 0.5) and rank_ok(vals, x.p90_mrr_eur, 0.9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_booking_lead_time_quantiles(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    staged = bookings.stage_bookings(spark, root).where(
        "booking_created_at IS NOT NULL AND departure_date IS NOT NULL AND origin IS NOT NULL")
    lead = F.datediff("departure_date", F.to_date("booking_created_at"))
    groups = {}
    for x in staged.select("source_system", "origin", lead.alias("d")).collect():
        groups.setdefault((x.source_system, x.origin), []).append(x.d)
    got = bookings.booking_lead_time_quantiles(spark, root).collect()
    assert {(x.source_system, x.origin) for x in got} == set(groups)
    for x in got:
        vals = groups[(x.source_system, x.origin)]
        assert x.segments == len(vals)
        assert rank_ok(vals, x.p50_lead_days, 0.5) and rank_ok(vals, x.p90_lead_days, 0.9)


def test_quantiles_on_small_odd_groups(spark):
    # Made-up fact rows: one month with a single value, one with ties, NULLs ignored.
    import datetime as dt
    from decimal import Decimal
    rows = [(dt.date(2025, 1, 1), Decimal("5")), (dt.date(2025, 2, 1), Decimal("1")), (dt.date(2025, 2, 1), Decimal("1")),
            (dt.date(2025, 2, 1), Decimal("2")), (dt.date(2025, 2, 1), None), (None, Decimal("3"))]
    df = spark.createDataFrame(rows, "recognition_month DATE, mrr_eur DECIMAL(28,6)")
    got = {x.recognition_month: (x.events, x.p50_mrr_eur, x.p90_mrr_eur) for x in r.mrr_eur_quantiles(df).collect()}
    assert got == {dt.date(2025, 1, 1): (1, 5.0, 5.0), dt.date(2025, 2, 1): (3, 1.0, 2.0)}


def test_small_counts_are_exact_with_empty_text(spark):
    from contrail.operators.core import approx_distinct

    df = spark.createDataFrame([("a",), ("",), (None,), ("a",)], "v STRING")
    assert df.agg(approx_distinct("v").alias("n")).first().n == 2
