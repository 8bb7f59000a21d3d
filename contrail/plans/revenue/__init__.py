"""Revenue jobs over ``renewal_events``, ``client_settings`` and ``fx_quotes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import catalog as catalog_ops
from contrail.operators import revenue as ops
from contrail.operators.core import bounded_broadcast
from contrail.sources import publish_view, read_table
from contrail.sources.parts import PartedTable


def stage_clients(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_clients(read_table(spark, root, "client_settings"))


def client_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The staged clients, published unchanged as the view ``client_dimension``."""
    return publish_view(stage_clients(spark, root), "client_dimension")


def stage_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_fx_rates(read_table(spark, root, "fx_quotes"))


def monthly_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_fx_rates(stage_fx_rates(spark, root))


def stage_subscription_events(spark: SparkSession, root: str, keep_source: bool = False) -> DataFrame:
    return ops.stage_subscription_events(read_table(spark, root, "renewal_events"), keep_source)


def successful_renewals(spark: SparkSession, root: str) -> DataFrame:
    return ops.successful_renewals(stage_subscription_events(spark, root))


def recognition_month(spark: SparkSession, root: str) -> DataFrame:
    """Every staged event with its recognition date and month."""
    enriched = ops.enrich_with_clients(stage_subscription_events(spark, root), stage_clients(spark, root))
    return ops.with_recognition(enriched).select(
        "event_id", "client_code", "reporting_timezone", "event_ts_utc", "recognition_date", "recognition_month")


def billing_period(spark: SparkSession, root: str) -> DataFrame:
    events = stage_subscription_events(spark, root)
    return events.select("event_id", "billing_period_hint", ops.span_days().alias("span_days"),
                         ops.billing_period().alias("billing_period"))


def monthly_amount(spark: SparkSession, root: str) -> DataFrame:
    df = ops.with_monthly_amount(ops.with_billing_period(successful_renewals(spark, root)))
    return df.select("event_id", "billing_period", "amount_native", "mrr_native")


def enrich_events_with_clients(spark: SparkSession, root: str) -> DataFrame:
    df = ops.enrich_with_clients(stage_subscription_events(spark, root), stage_clients(spark, root))
    return df.select("event_id", "client_code", "client_name", "reporting_timezone", "reporting_currency",
                     "currency_native", "amount_native", "is_success")


def _fact_rows(spark: SparkSession, root: str, success: bool = True, keep_source: bool = False) -> DataFrame:
    return ops.mrr_rows(stage_subscription_events(spark, root, keep_source), stage_clients(spark, root),
                        monthly_fx_rates(spark, root), success)


def attach_monthly_fx(spark: SparkSession, root: str) -> DataFrame:
    return _fact_rows(spark, root).select(
        "event_id", "client_code", "currency_native", "reporting_currency", "recognition_month",
        "eur_per_unit_native", "eur_per_unit_reporting")


def mrr_fact_frame(spark: SparkSession, root: str, success: bool = True) -> DataFrame:
    return _fact_rows(spark, root, success).select(*ops.FACT_COLUMNS)


def stored_mrr_fact(spark: SparkSession, path: str) -> PartedTable:
    """The fact stored under ``path`` with one part for each recognition month."""
    return PartedTable(spark, path, ops.FACT_DDL, "recognition_month")


def refresh_mrr_fact(events: DataFrame, clients: DataFrame, fx_monthly: DataFrame, path: str) -> str | None:
    """Bring the fact stored under ``path`` up to date with newly delivered event files.

    ``events`` are staged events with their ``file_name``. Files taken before are
    passed over, and only months that gain rows are written again. Returns the
    version written, or None if no file is new. Rows of earlier files keep the
    client settings and rates they were built with.
    """
    fact = stored_mrr_fact(events.sparkSession, path)
    files = events.select(F.coalesce("file_name", F.lit("")).alias("delivery")).distinct()
    fresh = files.join(fact.deliveries(), "delivery", "left_anti")
    if fresh.isEmpty():
        return None
    arrived = events.join(bounded_broadcast(fresh), F.coalesce("file_name", F.lit("")) == F.col("delivery"), "left_semi")
    return fact.add(ops.mrr_fact(arrived, clients, fx_monthly), fresh)


def mrr_fact(spark: SparkSession, root: str) -> DataFrame:
    """The MRR fact, published as the view ``mrr_fact``."""
    return publish_view(mrr_fact_frame(spark, root), "mrr_fact")


def client_mrr_monthly(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(ops.client_mrr_monthly(mrr_fact_frame(spark, root)), "client_mrr_monthly")


def consolidated_mrr_monthly_eur(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(ops.consolidated_mrr_monthly_eur(mrr_fact_frame(spark, root)),
                        "consolidated_mrr_monthly_eur")


def mrr_fact_daily_fx(spark: SparkSession, root: str) -> DataFrame:
    return ops.mrr_fact_daily_fx(stage_subscription_events(spark, root), stage_clients(spark, root),
                                 stage_fx_rates(spark, root))


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedupe_events(stage_subscription_events(spark, root, keep_source=True))


def at_risk_mrr_monthly_eur(spark: SparkSession, root: str) -> DataFrame:
    return ops.at_risk_mrr_monthly_eur(mrr_fact_frame(spark, root, success=False))


def at_risk_mrr_by_client(spark: SparkSession, root: str) -> DataFrame:
    return ops.at_risk_mrr_by_client(mrr_fact_frame(spark, root, success=False))


def mrr_by_client_month_eur(spark: SparkSession, root: str) -> DataFrame:
    return ops.mrr_by_client_month_eur(mrr_fact_frame(spark, root))


def mrr_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.mrr_by_product_month(mrr_fact_frame(spark, root))


def active_subscriptions_monthly(spark: SparkSession, root: str) -> DataFrame:
    return ops.active_subscriptions_monthly(mrr_fact_frame(spark, root))


def approx_active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_active_subscriptions(mrr_fact_frame(spark, root))


def mrr_eur_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.mrr_eur_quantiles(mrr_fact_frame(spark, root))


def client_mrr_change(spark: SparkSession, root: str) -> DataFrame:
    return ops.client_mrr_change(ops.client_mrr_monthly(mrr_fact_frame(spark, root)))


def renewal_outcomes_monthly(spark: SparkSession, root: str) -> DataFrame:
    enriched = ops.enrich_with_clients(stage_subscription_events(spark, root), stage_clients(spark, root))
    return ops.renewal_outcomes_monthly(ops.with_recognition(enriched))


def missing_fx_months(spark: SparkSession, root: str) -> DataFrame:
    return ops.missing_fx_months(_fact_rows(spark, root), monthly_fx_rates(spark, root))


def unknown_client_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.unknown_client_events(stage_subscription_events(spark, root), stage_clients(spark, root))


def invoice_retries(spark: SparkSession, root: str) -> DataFrame:
    return ops.invoice_retries(dedupe_events(spark, root))


def late_arriving_events(spark: SparkSession, root: str) -> DataFrame:
    rows = _fact_rows(spark, root, keep_source=True)
    return ops.late_arriving_events(rows.select("recognition_month", "mrr_eur", F.col("file_name")))


def renewal_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming renewals scored by a failure model learned from past outcomes."""
    from contrail.operators import risk

    events = stage_subscription_events(spark, root)
    return risk.renewal_failure_risk(events, mrr_fact_frame(spark, root))


def renewal_failure_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Held-out quality of the renewal failure model: trained on the earlier
    80% of events, evaluated on the later 20%, next to the base-rate predictor."""
    from contrail.operators import risk

    features = risk.outcome_features(stage_subscription_events(spark, root)).persist()
    try:
        train, holdout = risk.time_split(features)
        quality = risk.holdout_quality(risk.fit_failure_model(train), holdout, train)
        return spark.createDataFrame(quality.collect(), quality.schema)
    finally:
        features.unpersist()


def mrr_spread_monthly(spark: SparkSession, root: str) -> DataFrame:
    """EUR MRR per calendar month with each payment spread over the months it covers."""
    return ops.mrr_spread_monthly(mrr_fact_frame(spark, root))


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months without an FX quote inside each currency's quoted range."""
    rates = stage_fx_rates(spark, root)
    return ops.fx_rate_gaps(rates, ops.monthly_fx_rates(rates))


def _paid_renewals(spark: SparkSession, root: str) -> DataFrame:
    events = ops.enriched_outcomes(stage_subscription_events(spark, root, keep_source=True), stage_clients(spark, root))
    return ops.with_monthly_amount(ops.with_billing_period(ops.with_recognition(events)))


def mrr_movements_monthly(spark: SparkSession, root: str) -> DataFrame:
    """New, reactivated, expanded, contracted and churned MRR per currency and month."""
    return ops.mrr_movements_monthly(_paid_renewals(spark, root))


def subscription_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the subscriptions that started in a month, how many are still paid for in each later one."""
    return ops.subscription_retention(_paid_renewals(spark, root))


def billed_price_vs_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Renewals whose amount is not a price of the catalog in force when they are recognised."""
    return catalog_ops.billed_price_check(_paid_renewals(spark, root), read_table(spark, root, "catalog_files"))
