"""Renewal failure model: history features by brute force, and held-out quality."""

import datetime as dt
from decimal import Decimal

from contrail.operators import risk
from contrail.plans import revenue

EVENT_DDL = ("event_id STRING, is_success BOOLEAN, client_code STRING, subscription_id STRING, invoice_id STRING, "
             "currency_native STRING, amount_native DECIMAL(18,2), event_ts_utc TIMESTAMP_NTZ, "
             "quota_from_date DATE, quota_to_date DATE, billing_period_hint STRING, base_product STRING, phase STRING")


def test_history_features(spark):
    def t(d):
        return dt.datetime(2025, 1, d)

    ten = Decimal("10.00")
    # Made-up renewal attempts: one invoice retried twice, one with no invoice id.
    rows = [("e1", False, "AA00", "s1", "i1", "EUR", ten, t(1)), ("e2", False, "AA00", "s1", "i1", "EUR", ten, t(2)),
            ("e3", True, "AA00", "s1", "i1", "EUR", ten, t(3)), ("e4", True, "AA00", "s1", None, "EUR", ten, t(4)),
            ("e5", None, "AA00", "s1", "i2", "EUR", ten, t(5)), ("e6", True, "BB11", "s2", "i3", None, None, None)]
    df = spark.createDataFrame([r + (None, None, "", "NET-DOM-RT-2", None) for r in rows], EVENT_DDL)
    got = {x.event_id: (x.prior_invoice_attempts, x.prior_subscription_failures, x.label)
           for x in risk.outcome_features(df).collect()}
    assert got == {"e1": (0.0, 0.0, 1.0), "e2": (1.0, 1.0, 1.0), "e3": (2.0, 2.0, 0.0), "e4": (0.0, 2.0, 0.0)}


def test_model_beats_base_rate_on_later_events(spark, data_dir):
    quality = revenue.renewal_failure_model_quality(spark, f"{data_dir}/sf0.1").first()
    assert quality.holdout_events > 1000
    assert quality.model_log_loss <= quality.base_rate_log_loss
    assert quality.holdout_auc > 0.5


def test_scores_renewals_that_are_still_to_come(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    newest = revenue.stage_subscription_events(spark, root).selectExpr("trunc(max(event_ts_utc), 'month') m").first().m
    scored = revenue.renewal_failure_risk(spark, root).collect()
    assert scored and len({x.subscription_id for x in scored}) == len(scored)
    assert all(0.0 <= x.failure_probability <= 1.0 and x.next_renewal_month >= newest for x in scored)


def test_repeated_deliveries_are_removed_once(spark, data_dir, monkeypatch):
    runs, once = [], risk.delivered_once
    monkeypatch.setattr(risk, "delivered_once", lambda events: runs.append(events) or once(events))
    assert revenue.renewal_failure_risk(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(runs) == 1


def test_a_repeated_delivery_does_not_see_itself(spark):
    # A made-up failed renewal that was delivered twice.
    row = ("e1", False, "AA00", "s1", "i1", "EUR", Decimal("10.00"), dt.datetime(2025, 1, 1), None, None, "", None, None)
    features = risk.outcome_features(spark.createDataFrame([row, row], EVENT_DDL)).collect()
    assert [(x.prior_invoice_attempts, x.prior_subscription_failures) for x in features] == [(0.0, 0.0)]


def test_running_total_matches_plain_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from contrail.operators.core import running_total_before

    # Made-up events: one key holds most rows, several share a day, some keys are NULL.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        rows.append((f"e{i:03d}", key, ts, rng.randrange(0, 3)))
    df = spark.createDataFrame(rows, "event_id STRING, k STRING, ts TIMESTAMP_NTZ, v INT")
    got = {x.event_id: x.total for x in running_total_before(df, "k", F.col("v"), "ts", "event_id", "total").collect()}
    w = Window.partitionBy("k").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("total", F.when(F.col("k").isNotNull(), F.coalesce(F.sum("v").over(w), F.lit(0)))
                          .otherwise(F.lit(0)).cast("double"))
    assert got == {x.event_id: x.total for x in plain.collect()}
