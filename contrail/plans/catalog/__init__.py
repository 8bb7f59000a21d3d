"""Catalog jobs over ``catalog_files`` (one whole JSON document per upload)
and ``currency_codes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import catalog as ops
from contrail.session import checkpoint_root, work_dir
from contrail.sources import TableStore, publish_view, read_table, read_uploads


def catalog_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_files")


def catalog_versions(spark: SparkSession, root: str) -> DataFrame:
    return ops.catalog_versions(catalog_files(spark, root))


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    return ops.catalog_items(catalog_files(spark, root))


def catalog_prices(spark: SparkSession, root: str) -> DataFrame:
    return ops.catalog_prices(catalog_items(spark, root))


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_catalog(catalog_versions(spark, root))


def latest_two_versions(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_versions(catalog_versions(spark, root), 2).select(
        "rn", "catalog_hash", "effective_date", "detected_ts", "filename")


def prices_of_current_catalog(spark: SparkSession, root: str) -> DataFrame:
    return ops.prices_of_version(catalog_prices(spark, root), current_catalog(spark, root))


def catalog_price_diff(spark: SparkSession, root: str) -> DataFrame:
    return ops.catalog_price_diff(catalog_versions(spark, root), catalog_prices(spark, root))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    files = catalog_files(spark, root)
    return ops.catalog_changes(ops.catalog_versions(files), ops.catalog_items(files, with_source=True),
                               ops.catalog_prices(ops.catalog_items(files)))


def new_catalog_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return ops.new_snapshots(catalog_files(spark, root))


def catalog_reverts(spark: SparkSession, root: str) -> DataFrame:
    return ops.catalog_reverts(catalog_versions(spark, root))


def catalog_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return ops.schema_drift(catalog_files(spark, root))


def catalog_checks(spark: SparkSession, root: str) -> DataFrame:
    items = catalog_items(spark, root)
    return ops.catalog_checks(items, ops.catalog_prices(items), read_table(spark, root, "currency_codes"))


def catalog_item_price_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_price_history(catalog_versions(spark, root), catalog_prices(spark, root))


HISTORY_DDL = "content_sha256 STRING, file_path STRING, detected_ts TIMESTAMP_NTZ"


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The stored version history (empty when nothing has been recorded yet)."""
    try:
        return spark.read.schema(HISTORY_DDL).parquet(history)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], HISTORY_DDL)
        raise


def record_new_snapshots(spark: SparkSession, docs: DataFrame, history: str) -> DataFrame:
    """Append the uploads whose canonical content is not yet in the history
    table at ``history`` and return the appended rows. Running it again over
    the same files appends nothing.

    The new rows are checkpointed (in the session's shared checkpoint folder)
    before the append, so the write does not re-read the table it extends.
    """
    checkpoint_root(spark)
    fresh = ops.new_snapshots(docs, read_history(spark, history)).checkpoint()
    fresh.write.mode("append").parquet(history)
    return fresh


def build_catalog(spark: SparkSession, folder: str, target: str, currency_codes: DataFrame) -> DataFrame:
    """Build all catalog tables and views into ``target`` from the snapshot files that lie in ``folder`` by then.

    Files that are no valid documents go into ``catalog_quarantine`` and don't stop
    the build. The small files are read once and kept in the work folder, since
    three tables are made from them. Views show the new build only when all of it
    succeeded. Returns ``(model, kind, rows, failures)``, with the failed checks of
    each model.
    """
    uploads = read_uploads(spark, folder).withColumn("intact", ops.is_document("content"))
    read = work_dir(spark, "catalog_uploads")
    uploads.write.partitionBy("intact").parquet(read)
    uploads = spark.read.schema(uploads.schema).parquet(read)
    docs, store = uploads.where("intact").drop("intact"), TableStore(spark, target)
    models = {"catalog_quarantine": store.write("catalog_quarantine", uploads.where("NOT intact").drop("intact")),
              "catalog_versions": store.write("catalog_versions", ops.catalog_versions(docs)),
              "catalog_items": store.write("catalog_items", ops.catalog_items(docs))}
    models["catalog_prices"] = store.write("catalog_prices", ops.catalog_prices(models["catalog_items"]))
    views = {"current_catalog": ops.current_catalog(models["catalog_versions"]),
             "catalog_price_diff": ops.catalog_price_diff(models["catalog_versions"], models["catalog_prices"])}
    checks = {r.check_name: r.failures for r in ops.catalog_checks(models["catalog_items"], models["catalog_prices"], currency_codes).collect()}  # three rows
    failures = {"catalog_items": checks["not_null"] + checks["unique"], "catalog_prices": checks["accepted_currency"]}
    rows = [(name, "view" if name in views else "table", df.count(), failures.get(name, 0)) for name, df in (models | views).items()]
    store.publish()
    for name, view in views.items():
        publish_view(view, name)
    return spark.createDataFrame(rows, "model STRING, kind STRING, rows BIGINT, failures BIGINT")
