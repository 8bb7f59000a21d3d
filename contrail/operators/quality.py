"""Declared data checks, evaluated as Spark jobs over the built tables.

Three kinds of check: ``not_null`` (no NULL in a column; ``''`` passes),
``unique`` (no non-NULL value twice) and ``accepted_values`` (every non-NULL
value in a list). Checks report and never block: a failing check yields
counts, not an exception.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str
    values: tuple[str, ...] = ()


def _not_null(model: str, *columns: str) -> list[Check]:
    return [Check(model, c, "not_null") for c in columns]


# The declared checks of the staged and analytics tables.
DECLARED_CHECKS: list[Check] = [
    *_not_null("stage_bookings", "booking_id", "passenger_name", "origin", "destination", "flight_number",
               "departure_date", "source_system"),
    *_not_null("stage_clients", "client_code", "reporting_timezone", "reporting_currency"),
    Check("stage_clients", "client_code", "unique"),
    Check("stage_clients", "reporting_currency", "accepted_values", ("EUR", "USD", "GBP", "MXN", "SAR")),
    *_not_null("stage_fx_rates", "rate_date", "currency", "eur_per_unit"),
    *_not_null("monthly_fx_rates", "fx_month", "currency", "eur_per_unit"),
    *_not_null("stage_subscription_events", "event_id", "is_success", "client_code", "subscription_id",
               "currency_native", "amount_native", "event_ts_utc"),
    Check("stage_subscription_events", "event_id", "unique"),
    Check("stage_subscription_events", "event_name", "accepted_values",
          ("SubscriptionRenewedEvent", "SubscriptionRenewalFailedEvent")),
    *_not_null("booking_dimension", "booking_sk", "booking_id", "source_system"),
    Check("booking_dimension", "booking_sk", "unique"),
    *_not_null("client_dimension", "client_code", "reporting_timezone", "reporting_currency"),
    Check("client_dimension", "client_code", "unique"),
    *_not_null("mrr_fact", "client_code", "subscription_id", "recognition_month", "billing_period",
               "currency_native", "mrr_native", "mrr_eur"),
    Check("mrr_fact", "billing_period", "accepted_values", ("MONTHLY", "QUARTERLY", "ANNUAL")),
    *_not_null("client_mrr_monthly", "client_code", "recognition_month"),
    *_not_null("consolidated_mrr_monthly_eur", "recognition_month"),
]


def _of_kind(checks: Iterable[Check], kind: str) -> list[Check]:
    return [c for c in checks if c.kind == kind]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_violations(tables: Mapping[str, DataFrame], checks: Iterable[Check] = DECLARED_CHECKS) -> DataFrame:
    """``(model, column_name, failures)``: rows with a NULL, one aggregate pass per table."""
    by_model: dict[str, list[str]] = {}
    for c in _of_kind(checks, "not_null"):
        by_model.setdefault(c.model, []).append(c.column)
    frames = []
    for model, columns in by_model.items():
        counts = tables[model].agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures")) for i, c in enumerate(columns)
        ]))
        frames.append(counts.select(F.lit(model).alias("model"), stacked.alias("s"))
                      .select("model", "s.column_name", "s.failures"))
    return _union(frames)


def duplicate_keys(tables: Mapping[str, DataFrame], checks: Iterable[Check] = DECLARED_CHECKS) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for non-NULL values seen twice or more."""
    frames = []
    for c in _of_kind(checks, "unique"):
        frames.append(
            tables[c.model].where(F.col(c.column).isNotNull()).groupBy(c.column).count()
            .where(F.col("count") >= 2)
            .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                    F.col(c.column).cast("string").alias("value"), F.col("count").alias("occurrences"))
        )
    return _union(frames)


def unaccepted_values(tables: Mapping[str, DataFrame], checks: Iterable[Check] = DECLARED_CHECKS) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for non-NULL values outside the list."""
    frames = []
    for c in _of_kind(checks, "accepted_values"):
        col = F.col(c.column)
        frames.append(
            tables[c.model].where(col.isNotNull() & ~col.isin(*c.values)).groupBy(c.column).count()
            .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                    col.cast("string").alias("value"), F.col("count").alias("occurrences"))
        )
    return _union(frames)


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                   checks: Iterable[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per declared check with its failure count; ``passed`` when zero.

    ``unique`` counts distinct repeated values, ``accepted_values`` counts
    offending rows.
    """
    checks = list(checks)
    declared = spark.createDataFrame([(c.model, c.column, c.kind) for c in checks],
                                     "model STRING, column_name STRING, check_name STRING")
    parts = [null_violations(tables, checks).withColumn("check_name", F.lit("not_null"))]
    if _of_kind(checks, "unique"):
        parts.append(duplicate_keys(tables, checks).groupBy("model", "column_name")
                     .agg(F.count(F.lit(1)).alias("failures")).withColumn("check_name", F.lit("unique")))
    if _of_kind(checks, "accepted_values"):
        parts.append(unaccepted_values(tables, checks).groupBy("model", "column_name")
                     .agg(F.sum("occurrences").alias("failures")).withColumn("check_name", F.lit("accepted_values")))
    failures = _union([p.select("model", "column_name", "check_name", F.col("failures").cast("bigint"))
                       for p in parts])
    # ``failures`` holds at most one row per declared check, so it is broadcast.
    return (
        declared.join(F.broadcast(failures), ["model", "column_name", "check_name"], "left")
        .select("model", "column_name", "check_name",
                F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )
