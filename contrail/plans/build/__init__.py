"""Whole-project entry points: register the raw sources, and rebuild every
stored table and published view in dependency order, then run the checks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import bookings as booking_ops
from contrail.operators import quality as quality_ops
from contrail.operators import revenue as revenue_ops
from contrail.session import work_dir
from contrail.sources import (
    TableStore,
    publish_view,
    read_delimited,
    read_table,
    register_source,
)
from contrail.sources.json_feeds import load_feed

RAW_SOURCES = ["amadeus_feed", "sabre_feed", "vueling_feed", "renewal_events", "client_settings", "fx_quotes",
               "catalog_files"]


def register_raw_sources(spark: SparkSession, root: str, names: list[str] | None = None,
                         database: str = "raw") -> DataFrame:
    """Register each raw input as the table ``<database>.<name>`` with its
    declared schema (the raw layer gets its own database, so the names never
    collide with views or tables of other layers).

    Returns ``(source, columns, rows)`` with the row count read through the
    registered name. Calling it again re-registers and refreshes the file
    listing, so files added meanwhile are counted.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stats = []
    for name in names or RAW_SOURCES:
        ddl = schemas.RAW_TABLES[name]
        table = register_source(spark, f"{database}.{name}", f"{root.rstrip('/')}/{name}.parquet", "parquet", ddl)
        stats.append(table.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("source"), F.lit(len(schemas.column_names(ddl))).alias("columns"),
                             "rows"))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def register_sources(spark: SparkSession, root: str) -> DataFrame:
    return register_raw_sources(spark, root)


TABLE_ORDER = ["stage_bookings", "stage_clients", "stage_fx_rates", "monthly_fx_rates",
               "stage_subscription_events", "booking_dimension"]
VIEW_ORDER = ["route_summary", "client_dimension", "mrr_fact", "client_mrr_monthly",
              "consolidated_mrr_monthly_eur"]


def delivered_files(spark: SparkSession, folder: str, loaded: str) -> dict[str, DataFrame]:
    """The raw inputs of a build, read from files as they are delivered.

    ``folder`` holds ``amadeus`` and ``sabre`` (CSV), ``vueling`` (JSON arrays of
    bookings), and ``events``, ``clients`` and ``fx`` (JSON lines). Each JSON feed
    is loaded into a table under ``loaded``, which also keeps its malformed
    records; those don't stop the build.
    """
    def records(name: str, schema: str, arrays: bool = False) -> DataFrame:
        return load_feed(spark, f"{folder}/{name}", schema, f"{loaded}/{name}", arrays)[0].withColumnRenamed("file_path", "file_name")
    return {
        "amadeus_feed": read_delimited(spark, f"{folder}/amadeus"),
        "sabre_feed": read_delimited(spark, f"{folder}/sabre"),
        "vueling_feed": records("vueling", schemas.VUELING_BOOKING, arrays=True),
        "renewal_events": records("events", schemas.RENEWAL_EVENT),
        "client_settings": records("clients", schemas.CLIENT_SETTINGS),
        "fx_quotes": records("fx", schemas.FX_QUOTES),
    }


def build_from_files(spark: SparkSession, folder: str, target: str, database: str | None = None) -> DataFrame:
    """Build all tables and views into ``target`` from the delivered files in ``folder``.

    Every call reads all files that are there by then. Returns
    ``(model, kind, rows, failures)``, with the failed checks of each model.
    """
    summary, quality = run_build(spark, "", target, delivered_files(spark, folder, f"{target}/loaded"), database)
    failures = quality.groupBy("model").agg(F.sum("failures").alias("failures"))  # one row a model
    return summary.join(F.broadcast(failures), "model", "left").fillna(0, ["failures"])


def run_build(spark: SparkSession, root: str, target: str, raw: dict[str, DataFrame] | None = None,
              database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild everything from the raw inputs under ``root`` into ``target``.

    ``raw`` gives the inputs themselves instead, such as ``delivered_files``. With
    ``database`` the stored tables can be queried by name there, also in later
    sessions of the same catalog.

    Six tables are written under a new build folder and read back, so each
    later step reads Parquet instead of re-parsing text. Five views are
    computed over them and the data checks run. Only after everything succeeds
    does the build become the current one and do the views show it; a failed run
    leaves the previous build readable. Returns ``(summary, quality)``.
    """
    store = TableStore(spark, target)
    raw = raw or {n: read_table(spark, root, n) for n in RAW_SOURCES}
    t: dict[str, DataFrame] = {}
    t["stage_bookings"] = store.write("stage_bookings", booking_ops.stage_bookings(
        raw["amadeus_feed"], raw["sabre_feed"], raw["vueling_feed"]))
    t["stage_clients"] = store.write("stage_clients", revenue_ops.stage_clients(raw["client_settings"]))
    t["stage_fx_rates"] = store.write("stage_fx_rates", revenue_ops.stage_fx_rates(raw["fx_quotes"]))
    t["monthly_fx_rates"] = store.write("monthly_fx_rates", revenue_ops.monthly_fx_rates(t["stage_fx_rates"]))
    t["stage_subscription_events"] = store.write(
        "stage_subscription_events", revenue_ops.stage_subscription_events(raw["renewal_events"]))
    t["booking_dimension"] = store.write("booking_dimension", booking_ops.booking_dimension(t["stage_bookings"]))

    # The fact feeds three views and six checks; keep it for the rest of the
    # build instead of recomputing its joins each time.
    fact = revenue_ops.mrr_fact(t["stage_subscription_events"], t["stage_clients"],
                                t["monthly_fx_rates"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        t["route_summary"] = booking_ops.route_summary(t["stage_bookings"])
        t["client_dimension"] = t["stage_clients"]
        t["mrr_fact"] = fact
        t["client_mrr_monthly"] = revenue_ops.client_mrr_monthly(fact)
        t["consolidated_mrr_monthly_eur"] = revenue_ops.consolidated_mrr_monthly_eur(fact)
        counts = [(name, "table" if name in TABLE_ORDER else "view", t[name].count()) for name in TABLE_ORDER + VIEW_ORDER]
        quality = store.write("quality_report", quality_ops.quality_report(spark, t))
        store.publish()
        for name in VIEW_ORDER:  # last, so that a failed run leaves views on the previous build
            publish_view(t[name], name)
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            for name in TABLE_ORDER:
                register_source(spark, f"{database}.{name}", store.path(name), "parquet", t[name].schema.toDDL())
    finally:
        fact.unpersist()
    return spark.createDataFrame(counts, "model STRING, kind STRING, rows BIGINT"), quality


def nightly_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild all outputs into ``target`` (default: a fresh folder under the
    session's checkpoint folder) and return ``(model, kind, rows)``."""
    summary, _ = run_build(spark, root, target or work_dir(spark, "nightly_build"))
    return summary
