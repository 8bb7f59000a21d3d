"""Every model under its layer and name, for anyone who can write SQL.

Fourteen models have names such as ``analytics.mrr_fact``. Six are stored tables.
Eight are views, whose SQL lies in this folder as ``<layer>.<model>.sql``; they
read tables by name, so they follow when a table is rebuilt.

A catalog that outlives the session keeps the names itself. Without one, the
definitions that are stored with the tables give a later session the same names
(``open_models``).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import bookings as booking_ops
from contrail.operators import revenue as revenue_ops
from contrail.session import work_dir
from contrail.sources import read_stored, read_table, register_source, write_table

LAYERS = ["raw", "staging", "analytics"]
SOURCES = ["amadeus_feed", "sabre_feed", "vueling_feed", "renewal_events", "client_settings", "fx_quotes"]
#: Views in an order in which each comes after those that it reads.
VIEWS = ["raw.amadeus_flat", "raw.sabre_flat", "raw.vueling_flat", "analytics.route_summary", "analytics.client_dimension",
         "analytics.mrr_fact", "analytics.client_mrr_monthly", "analytics.consolidated_mrr_monthly_eur"]

_DEFINITIONS = "position INT, name STRING, kind STRING, definition STRING, columns STRING"


def view_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def build_tables(spark: SparkSession, root: str, target: str) -> list[tuple[str, str, str]]:
    """Write the six tables under ``target``, replacing each in full: (name, path, columns)."""
    raw = {name: read_table(spark, root, name) for name in SOURCES}
    written = []

    def store(name: str, table: DataFrame) -> DataFrame:
        path = write_table(table, f"{target}/{name}")
        written.append((name, path, table.schema.toDDL()))
        return spark.read.parquet(path)
    bookings = store("staging.stage_bookings", booking_ops.stage_bookings(raw["amadeus_feed"], raw["sabre_feed"], raw["vueling_feed"]))
    store("staging.stage_clients", revenue_ops.stage_clients(raw["client_settings"]))
    rates = store("staging.stage_fx_rates", revenue_ops.stage_fx_rates(raw["fx_quotes"]))
    store("staging.monthly_fx_rates", revenue_ops.monthly_fx_rates(rates))
    store("staging.stage_subscription_events", revenue_ops.stage_subscription_events(raw["renewal_events"]))
    store("analytics.booking_dimension", booking_ops.booking_dimension(bookings))
    return written


def publish_models(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Build the tables from the raw inputs under ``root`` and name all models.

    Publishing again replaces the tables; the names then mean the new ones, in
    views too. A run that breaks off while it builds leaves all names as they were.
    Returns ``(layer, model, kind, columns, rows)``, read back by name.
    """
    sources = [(f"raw.{name}", "source", f"{root.rstrip('/')}/{name}.parquet", schemas.RAW_TABLES[name]) for name in SOURCES]
    tables = [(name, "table", path, columns) for name, path, columns in build_tables(spark, root, target)]
    views = [(name, "view", view_sql(name), None) for name in VIEWS]
    rows = [(i, *row) for i, row in enumerate(sources + tables + views)]
    write_table(spark.createDataFrame(rows, _DEFINITIONS).coalesce(1), f"{target}/definitions")
    return open_models(spark, target)


def open_models(spark: SparkSession, target: str) -> DataFrame:
    """Give this session the names of the models last published under ``target``."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    found = []
    for model in read_stored(spark, f"{target}/definitions").orderBy("position").collect():
        if model.kind == "view":
            spark.sql(f"CREATE OR REPLACE VIEW {model.name} AS {model.definition}")
        else:
            register_source(spark, model.name, model.definition, "parquet", model.columns)
        if model.kind != "source":
            found.append((model.name, model.kind))
    counts = [spark.table(name).agg(F.count("*").alias("rows")).select(
        F.lit(name.split(".")[0]).alias("layer"), F.lit(name.split(".")[1]).alias("model"), F.lit(kind).alias("kind"),
        F.lit(len(spark.table(name).columns)).alias("columns"), "rows") for name, kind in found]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out


def named_models(spark: SparkSession, root: str) -> DataFrame:
    """Publish all models, with their tables in the session's shared work folder."""
    return publish_models(spark, root, work_dir(spark, "models"))
