"""Structured Streaming jobs that keep the staged tables current as files arrive.

Every job reads a folder of delivered files with a declared schema, keeps its
progress in a checkpoint folder, and runs with ``trigger(availableNow=True)``:
it processes every file not loaded before and stops, so it can run on a
schedule and resume after a stop or a lost executor without losing or
repeating a file.

Plain appends use the file sink, whose commit log makes each batch visible
exactly once. Jobs that need more than an append write each micro-batch with
``foreachBatch``. Each attempt at a batch has a folder of its own, which is
recorded once it is complete; readers use one recorded attempt per batch. So a
batch that broke off half-way is written again in full, a batch replayed after
it was recorded adds nothing, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from contrail import schemas
from contrail.operators import bookings as booking_ops
from contrail.operators import catalog as catalog_ops
from contrail.operators import revenue as revenue_ops
from contrail.operators.core import bounded_broadcast, latest_per_key
from contrail.session import checkpoint_root
from contrail.sources import json_feeds


def file_stream(spark: SparkSession, path: str, fmt: str, schema: str | None = None,
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A stream of the rows of files arriving under ``path`` (sub-folders included)."""
    reader: DataStreamReader = spark.readStream.format(fmt).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append every new row to the Parquet folder ``target`` exactly once."""
    _run(stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append"))


_ATTEMPTS = "batch_id BIGINT, attempt STRING"


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add a micro-batch to ``target`` exactly once, whenever an attempt broke off."""
    spark = df.sparkSession
    if recorded_batches(spark, target).where(F.col("batch_id") == batch_id).isEmpty():
        attempt = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(f"{target}/rows/attempt={attempt}")
        spark.createDataFrame([(batch_id, attempt)], _ATTEMPTS).coalesce(1).write.mode("append").json(f"{target}/complete")


def recorded_batches(spark: SparkSession, target: str) -> DataFrame:
    """(batch_id, attempt): the complete attempt that counts for each batch."""
    return _read(spark, f"{target}/complete", "json", _ATTEMPTS).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def _read(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """A folder that another run may not have written yet (then no rows)."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def foreach_batch_stream(stream: DataFrame, checkpoint: str,
                         handle: Callable[[DataFrame, int], None]) -> None:
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All rows written by a ``foreachBatch`` job, with their ``batch_id`` (empty if it has not run)."""
    rows = _read(spark, f"{target}/rows", "parquet", schema + ", attempt STRING")
    return rows.join(recorded_batches(spark, target), "attempt").drop("attempt")


def ingest_new_files(spark: SparkSession, path: str, fmt: str, schema: str | None, target: str, checkpoint: str,
                     transform: Callable[[DataFrame], DataFrame] | None = None,
                     max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Load only the files under ``path`` not loaded before, optionally
    transform their rows, and append them to the Parquet table ``target``."""
    stream = file_stream(spark, path, fmt, schema, max_files_per_trigger, **options)
    append_stream(transform(stream) if transform else stream, target, checkpoint)
    return spark.read.parquet(target)


def load_feed_stream(spark: SparkSession, path: str, schema: str, target: str, checkpoint: str,
                     arrays: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load newly arrived JSON files; malformed lines or array files are kept apart.

    Records and malformed text are those that ``json_feeds.load_feed`` gives for
    the same files.
    """
    checkpoint_root(spark)
    lines = json_feeds.feed_lines(spark, path, stream=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(json_feeds.parse_feed(batch, schema, arrays), target, batch_id)

    foreach_batch_stream(lines, checkpoint, handle)
    stored = f"file_path STRING, place BIGINT, intact BOOLEAN, record STRUCT<{schemas.as_fields(schema)}>, malformed STRING"
    return json_feeds.split(read_batches(spark, target, stored))


# --- renewal events ------------------------------------------------------------

def ingest_events(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "json",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Load newly arrived renewal-event files into the staged events table."""
    return ingest_new_files(spark, source, fmt, schemas.RENEWAL_EVENTS, target, checkpoint,
                            revenue_ops.stage_subscription_events, max_files_per_trigger)


ARRIVAL = ("_time", "_file", "_row")


def _arrival_order(raw: DataFrame) -> DataFrame:
    """Add the arrival position of each row: when its file came, the file, and its row in it."""
    return raw.select("*", F.col("_metadata.file_modification_time").alias("_time"), F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))


EVENT_DDL = schemas.STAGED_EVENT


#: Parts that stored events are split into by a hash of their id.
ID_PARTS = 64


def _id_part(parts: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(parts)).cast("int").alias("id_part")


def stored_ids(spark: SparkSession, target: str, parts: list[int]) -> DataFrame:
    """(event_id, batch_id) of stored events in some of the parts; other parts are not read."""
    return read_batches(spark, target, "event_id STRING, id_part INT").where(F.col("id_part").isin(parts)).select("event_id", "batch_id")


def dedupe_events_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, parts: int = ID_PARTS) -> DataFrame:
    """Keep each event id once: the first-arriving row, across batches and restarts.

    ``source`` holds Parquet files (their row positions give the arrival order
    inside a file). Events are stored in ``parts`` by a hash of their id, and a
    batch looks up its ids (size-checked, then broadcast) only in the parts they
    fall into; the stored ids are never shuffled. The table itself is the state,
    so no state store grows. A table keeps the number of parts it began with.
    """
    raw = _arrival_order(file_stream(spark, source, "parquet", schemas.RENEWAL_EVENTS, max_files_per_trigger))
    staged = _staged_with_order(raw)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("event_id").isNotNull())
        first = latest_per_key(keyed, ["event_id"], [F.col(c) for c in ARRIVAL],
                               payload=[c for c in revenue_ops.EVENT_COLUMNS if c != "event_id"], largest=False)
        needed = [row.id_part for row in keyed.select(_id_part(parts)).distinct().collect()]
        stored = stored_ids(spark, target, needed).where(F.col("batch_id") != batch_id).select("event_id")
        seen = stored.join(bounded_broadcast(first.select("event_id")), "event_id", "left_semi")
        fresh = first.join(seen, "event_id", "left_anti").select(*revenue_ops.EVENT_COLUMNS, _id_part(parts))
        write_batch(fresh.repartition("id_part"), target, batch_id, ("id_part",))

    foreach_batch_stream(staged, checkpoint, handle)
    return read_batches(spark, target, EVENT_DDL).select(*revenue_ops.EVENT_COLUMNS)


def _staged_with_order(raw: DataFrame) -> DataFrame:
    return revenue_ops.stage_subscription_events(raw, extra=ARRIVAL)


MONTHLY_PARTIAL_DDL = "recognition_month DATE, mrr_eur DECIMAL(38,6)"


def mrr_monthly_eur_stream(spark: SparkSession, source: str, clients: DataFrame, fx_monthly: DataFrame,
                           target: str, checkpoint: str, fmt: str = "json",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep consolidated monthly EUR MRR current as event files arrive.

    Each fact row depends only on its own event and the static client and
    rate tables. Every micro-batch stores its months' partial sums in
    ``target/partials`` and then appends, to ``target/monthly``, the restated
    totals of exactly the months it touched; a late event restates its month.
    The current figure of a month is its most recent restatement (see
    :func:`read_mrr_monthly_eur`). Both outputs are append-only.
    """
    checkpoint_root(spark)  # each batch's partial sums are checkpointed in the shared folder
    raw = file_stream(spark, source, fmt, schemas.RENEWAL_EVENTS, max_files_per_trigger)
    events = revenue_ops.stage_subscription_events(raw)
    partials_path, monthly_path = f"{target}/partials", f"{target}/monthly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fact = revenue_ops.mrr_fact(batch, clients, fx_monthly)
        write_batch(revenue_ops.consolidated_mrr_monthly_eur(fact).checkpoint(), partials_path, batch_id)
        partials = read_batches(spark, partials_path, MONTHLY_PARTIAL_DDL)
        touched = partials.where(F.col("batch_id") == batch_id).select(F.col("recognition_month").alias("_touched"))
        totals = (partials.where(F.col("batch_id") <= batch_id)
                  .join(touched, F.col("recognition_month").eqNullSafe(F.col("_touched")), "left_semi")
                  .groupBy("recognition_month").agg(F.sum("mrr_eur").cast("decimal(38,6)").alias("mrr_eur")))
        write_batch(totals, monthly_path, batch_id)

    foreach_batch_stream(events, checkpoint, handle)
    return read_mrr_monthly_eur(spark, target)


def read_mrr_monthly_eur(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly EUR MRR: each month's most recent restatement."""
    restated = read_batches(spark, f"{target}/monthly", MONTHLY_PARTIAL_DDL)
    return latest_per_key(restated, ["recognition_month"], [F.col("batch_id")], payload=["mrr_eur"])


# --- catalog snapshots -----------------------------------------------------------

SNAPSHOT_DDL = "content_sha256 STRING, file_path STRING, detected_ts TIMESTAMP_NTZ"


def catalog_file_stream(spark: SparkSession, source: str, relative_to: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """(file_path, content) of uploaded catalog files, each read whole."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # wholetext must be given as the text() keyword; as a reader option it is ignored.
    docs = reader.text(source, wholetext=True)
    path = F.col("_metadata.file_path")
    if relative_to:
        tail = relative_to.rstrip("/").rsplit("/", 1)[-1]
        path = F.regexp_extract(path, "(" + tail + "/.*)$", 1)
    return docs.select(path.alias("file_path"), F.col("value").alias("content"))


def ingest_catalog_stream(uploads: DataFrame, history: str, checkpoint: str) -> DataFrame:
    """Keep a version history of catalog contents from a stream of (file_path, content).

    Every batch adds the earliest upload of each content it holds. The history
    is the earliest of those, so it does not depend on how uploads fall into
    batches, and a re-upload or a revert adds no version.
    """
    spark = uploads.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(catalog_ops.new_snapshots(batch), history, batch_id)

    foreach_batch_stream(uploads, checkpoint, handle)
    return catalog_ops.earliest_uploads(read_batches(spark, history, SNAPSHOT_DDL))


# --- booking feeds -------------------------------------------------------------------

def booking_file_streams(spark: SparkSession, amadeus: str, sabre: str, vueling: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Newly delivered files of the three feeds: two of CSV files read one whole
    line per row, and one of booking documents as JSON lines."""
    line_options = {"header": "true", "sep": "\u0001", "quote": '"', "escape": '"'}
    return (file_stream(spark, amadeus, "csv", "c1 STRING", **line_options), file_stream(spark, sabre, "csv", "c1 STRING", **line_options),
            file_stream(spark, vueling, "json", schemas.VUELING_BOOKING))


def ingest_booking_streams(amadeus: DataFrame, sabre: DataFrame, vueling: DataFrame, target: str, checkpoint: str,
                           loaded_at: Column | None = None) -> DataFrame:
    """Append what arrives on the three booking feeds to the staged table.

    ``loaded_at`` is each batch's load time.
    """
    append_stream(booking_ops.stage_bookings(amadeus, sabre, vueling, loaded_at), target, checkpoint)
    return amadeus.sparkSession.read.parquet(target)
