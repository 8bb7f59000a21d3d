"""Booking jobs over the three raw feeds (``amadeus_feed``, ``sabre_feed``,
``vueling_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import bookings as ops
from contrail.operators import revenue as revenue_ops
from contrail.sources import preview, read_stored, read_table, write_table


def amadeus_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "amadeus_feed")


def sabre_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sabre_feed")


def vueling_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vueling_feed")


def amadeus_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the first delimited feed as eleven typed fields."""
    return ops.parse_amadeus(amadeus_lines(spark, root))


def sabre_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the second delimited feed as eleven typed fields."""
    return ops.parse_sabre(sabre_lines(spark, root))


def vueling_flat(spark: SparkSession, root: str) -> DataFrame:
    """Nested booking documents as booking x passenger x flight rows."""
    return ops.flatten_vueling(vueling_docs(spark, root))


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The flattened nested feed with textual 'null' turned into NULL."""
    return ops.null_tokens(vueling_flat(spark, root))


def stage_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The unified passenger-by-flight table of all three feeds."""
    return ops.stage_bookings(amadeus_lines(spark, root), sabre_lines(spark, root), vueling_docs(spark, root))


def booking_dimension(spark: SparkSession, root: str) -> DataFrame:
    return ops.booking_dimension(stage_bookings(spark, root))


def route_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.route_summary(stage_bookings(spark, root))


def route_summary_all_sources(spark: SparkSession, root: str) -> DataFrame:
    return ops.route_summary_all_sources(stage_bookings(spark, root))


def top_routes_per_source(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_routes_per_source(route_summary(spark, root))


def cross_feed_booking_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.cross_feed_booking_ids(stage_bookings(spark, root))


def duplicate_booking_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_booking_rows(stage_bookings(spark, root))


def daily_bookings_created(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_bookings_created(stage_bookings(spark, root))


def passenger_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.passenger_type_mix(stage_bookings(spark, root))


def approx_route_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_route_summary(stage_bookings(spark, root))


def booking_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.booking_lead_time_quantiles(stage_bookings(spark, root))


def untyped_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delimited lines that do not fit the layout, for the quarantine table."""
    return ops.untyped_lines(amadeus_lines(spark, root), "amadeus").unionByName(
        ops.untyped_lines(sabre_lines(spark, root), "sabre"))


def feed_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any ``n`` raw lines of each delimited feed."""
    return preview(amadeus_lines(spark, root), n).select(F.lit("amadeus").alias("feed"), "c1", "file_name") \
        .unionByName(preview(sabre_lines(spark, root), n).select(F.lit("sabre").alias("feed"), "c1", "file_name"))


def quarantine_feed_lines(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the lines that do not fit the layout to their own table at
    ``target`` (a new version replacing the previous one) and return it."""
    write_table(untyped_feed_lines(spark, root), target)
    return read_stored(spark, target)


def unparsed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per feed and reason that fail the layout, for load monitoring."""
    return untyped_feed_lines(spark, root).groupBy("feed", "reason").count()


def route_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Nested-feed booking revenue per creation month, first-leg route and currency,
    counting each booking's price once."""
    return ops.route_revenue_monthly(vueling_docs(spark, root))


def booking_revenue_by_currency_eur(spark: SparkSession, root: str) -> DataFrame:
    """Nested-feed booking revenue per creation month and currency, also in EUR at the month's rate."""
    rates = revenue_ops.monthly_fx_rates(revenue_ops.stage_fx_rates(read_table(spark, root, "fx_quotes")))
    return ops.booking_revenue_by_currency(vueling_docs(spark, root), rates)
