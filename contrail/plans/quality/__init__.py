"""Data-check jobs over the staged and analytics tables built from the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import bookings as booking_ops
from contrail.operators import quality as ops
from contrail.operators import revenue as revenue_ops
from contrail.plans import bookings, revenue


def checked_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The checked tables, computed from the raw inputs (lazily)."""
    staged = bookings.stage_bookings(spark, root)
    clients = revenue.stage_clients(spark, root)
    rates = revenue.stage_fx_rates(spark, root)
    monthly = revenue_ops.monthly_fx_rates(rates)
    events = revenue.stage_subscription_events(spark, root)
    fact = revenue_ops.mrr_fact(events, clients, monthly)
    return {
        "stage_bookings": staged,
        "stage_clients": clients,
        "stage_fx_rates": rates,
        "monthly_fx_rates": monthly,
        "stage_subscription_events": events,
        "booking_dimension": booking_ops.booking_dimension(staged),
        "client_dimension": clients,
        "mrr_fact": fact,
        "client_mrr_monthly": revenue_ops.client_mrr_monthly(fact),
        "consolidated_mrr_monthly_eur": revenue_ops.consolidated_mrr_monthly_eur(fact),
    }


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return ops.null_violations(checked_tables(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_keys(checked_tables(spark, root))


def unaccepted_values(spark: SparkSession, root: str) -> DataFrame:
    return ops.unaccepted_values(checked_tables(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.quality_report(spark, checked_tables(spark, root))


def stored_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The checked tables of the current published build under ``target``: the
    six stored tables, and the views derived from them."""
    from contrail.sources import TableStore

    store = TableStore(spark, target)
    t = {name: store.read(name) for name in ("stage_bookings", "stage_clients", "stage_fx_rates",
                                             "monthly_fx_rates", "stage_subscription_events", "booking_dimension")}
    fact = revenue_ops.mrr_fact(t["stage_subscription_events"], t["stage_clients"], t["monthly_fx_rates"])
    t["client_dimension"] = t["stage_clients"]
    t["mrr_fact"] = fact
    t["client_mrr_monthly"] = revenue_ops.client_mrr_monthly(fact)
    t["consolidated_mrr_monthly_eur"] = revenue_ops.consolidated_mrr_monthly_eur(fact)
    return t


def check_build(spark: SparkSession, target: str) -> DataFrame:
    """Run the declared checks over the current published build, reading the
    stored tables instead of re-parsing the raw inputs."""
    return ops.quality_report(spark, stored_tables(spark, target))
