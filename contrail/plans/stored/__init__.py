"""Jobs that store what they compute and return the stored result.

Tables lie under ``tables`` in the session's shared checkpoint folder. Each run
replaces its table in full; earlier versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import bookings as booking_ops
from contrail.operators import catalog as catalog_ops
from contrail.operators import cleaning, client_reports
from contrail.plans import bookings, build, catalog, revenue
from contrail.session import checkpoint_root, work_dir
from contrail.sources import write_table


def _replaced(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, f"{checkpoint_root(spark)}/tables/{name}"))


def stage_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(bookings.stage_bookings(spark, root), "stage_bookings")


def booking_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(booking_ops.booking_dimension(stage_bookings(spark, root)), "booking_dimension")


def stage_clients(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(revenue.stage_clients(spark, root), "stage_clients")


def stage_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(revenue.stage_fx_rates(spark, root), "stage_fx_rates")


def monthly_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(revenue.monthly_fx_rates(spark, root), "monthly_fx_rates")


def stage_subscription_events(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(revenue.stage_subscription_events(spark, root), "stage_subscription_events")


def untyped_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that do not fit their layout, in a quarantine table of their own."""
    return bookings.quarantine_feed_lines(spark, root, f"{checkpoint_root(spark)}/tables/untyped_feed_lines")


def new_catalog_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """A new version history with every content of the uploaded catalogs once.

    To extend an existing history, call ``record_new_snapshots`` with its path.
    """
    history = work_dir(spark, "catalog_history")
    catalog.record_new_snapshots(spark, catalog.catalog_files(spark, root), history)
    return catalog.read_history(spark, history)


def amadeus_flat(spark: SparkSession, root: str) -> DataFrame:
    return _counted(bookings.amadeus_lines(spark, root), booking_ops.parse_amadeus, "amadeus_flat")


def sabre_flat(spark: SparkSession, root: str) -> DataFrame:
    return _counted(bookings.sabre_lines(spark, root), booking_ops.parse_sabre, "sabre_flat")


def _counted(lines: DataFrame, parse, name: str) -> DataFrame:
    """Parse, and count on the way the lines whose time or date does not parse.

    The count is reported to query listeners as the observed metric ``name``.
    """
    problem = booking_ops.line_problem("c1")
    return parse(lines.observe(name, F.count("*").alias("lines"), F.count_if(problem.isNotNull()).alias("unparsed")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all tables, then report how many rows fail each declared check."""
    return build.run_build(spark, root, work_dir(spark, "checked_build"))[1]


def plan_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog plan with its attributes and the periods in which they applied."""
    return _replaced(catalog_ops.plan_dimension(catalog.catalog_files(spark, root)), "plan_dimension")


def booking_entities(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, passengers and flight segments as tables of their own; returns the counts per booking."""
    entities = booking_ops.booking_entities(bookings.stage_bookings(spark, root))
    stored = {name: _replaced(entities[name], name) for name in ("booking", "passenger", "segment")}
    return booking_ops.booking_completeness(entities | stored)


def clean_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The clean booking table; rows that lack a required value are stored as ``rejected_bookings``."""
    rows = cleaning.clean_bookings(bookings.amadeus_lines(spark, root), bookings.sabre_lines(spark, root), bookings.vueling_docs(spark, root))
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _replaced(rows.where(F.size("missing") > 0), "rejected_bookings")
        return _replaced(rows.where(F.size("missing") == 0).drop("missing"), "clean_bookings")
    finally:
        rows.unpersist()


def client_exports(spark: SparkSession, root: str) -> DataFrame:
    """Each client's renewals and monthly revenue in a folder of its own; returns how many rows of each it holds."""
    fact = revenue.mrr_fact_frame(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        exports = client_reports.write_exports(revenue.stage_clients(spark, root), fact, f"{checkpoint_root(spark)}/tables/client_exports")
    finally:
        fact.unpersist()
    return client_reports.exported_rows(spark, exports)
