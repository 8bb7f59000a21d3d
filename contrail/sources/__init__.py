"""Readers and writers for the raw feeds and the stored tables.

Every reader declares its schema. Raw folders are read as they are delivered:
delimited booking files with one text column per line, JSON documents, JSON
lines and whole-file catalog snapshots. Stored tables are Parquet.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas

# A field separator that never occurs in a booking line, so the CSV reader
# hands over the whole line (still honouring quotes and headers) as ``c1``.
_WHOLE_LINE_SEP = "\u0001"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored input table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    ddl = schemas.RAW_TABLES.get(name)
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _relative_path(path: Column, base: str | None) -> Column:
    if not base:
        return path
    # Paths come back as URIs; keep what follows the base folder's own name.
    tail = base.rstrip("/").rsplit("/", 1)[-1]
    return F.regexp_extract(path, "(" + tail.replace(".", r"\.") + "/.*)$", 1)


def read_delimited(spark: SparkSession, path: str, header: bool = True,
                   whole_line: bool = True, glob: str | None = None,
                   relative_to: str | None = None) -> DataFrame:
    """Read a folder of delimited booking files into ``(c1, file_name)``.

    ``c1`` holds the entire line; splitting into fields is the parsers' job.
    One header line per file is skipped. Lines wrapped in double quotes lose
    their quotes. With ``whole_line=False`` the file is read as ordinary CSV and
    only its first field lands in ``c1``.
    """
    reader = spark.read.schema("c1 STRING").option("header", header).option("mode", "PERMISSIVE")
    if whole_line:
        reader = reader.option("sep", _WHOLE_LINE_SEP).option("quote", '"').option("escape", '"')
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.option("recursiveFileLookup", True).csv(path)
    return df.select("c1", _relative_path(F.col("_metadata.file_path"), relative_to or path).alias("file_name"))


def read_delimited_columns(spark: SparkSession, path: str, columns: list[str], header: bool = True,
                           relative_to: str | None = None) -> DataFrame:
    """Read delimited booking files as ordinary quoted CSV into named text columns.

    For deliveries whose lines are not wrapped in quotes: every field lands in
    its own column (a quoted field may contain a comma), plus ``file_name``.
    """
    ddl = ", ".join(f"{c} STRING" for c in columns)
    df = (spark.read.schema(ddl).option("header", header).option("mode", "PERMISSIVE")
          .option("recursiveFileLookup", True).csv(path))
    return df.select(*columns, _relative_path(F.col("_metadata.file_path"), relative_to or path).alias("file_name"))


def read_json_lines(spark: SparkSession, path: str, schema: str, glob: str | None = None,
                    relative_to: str | None = None) -> DataFrame:
    """Read JSON-lines files, one object per line, failing on malformed lines."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.json(path)
    return df.select("*", _relative_path(F.col("_metadata.file_path"), relative_to or path).alias("file_name"))


def read_json_documents(spark: SparkSession, path: str, schema: str,
                        relative_to: str | None = None) -> DataFrame:
    """Read JSON files whose top level is an array; one row per array element.

    A multi-line JSON file cannot be split, so parallelism comes from the
    number of files.
    """
    df = (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
          .option("recursiveFileLookup", True).json(path))
    return df.select("*", _relative_path(F.col("_metadata.file_path"), relative_to or path).alias("file_name"))


def read_snapshots(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Read one whole catalog document per file as ``(file_path, content)``.

    Folders carry ``effective_date=`` and ``ts=`` names that are not uniform
    (some lack ``ts=``), so partition discovery is switched off and the values
    are taken from the path and the document instead.
    """
    # wholetext must be given as the text() keyword; as a reader option it is ignored.
    df = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return df.select(_relative_path(F.col("_metadata.file_path"), relative_to or path).alias("file_path"),
                     F.col("value").alias("content"))


def _decoded(text: Column) -> Column:
    """Percent-encoded text as it was; text that isn't encoded validly stays."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read one whole document per file as ``(file_path, content)``, with paths below ``folder`` as they were uploaded.

    Where a path holds characters that a file system or Spark doesn't take as they
    are, such as a leading underscore, its name on disk has them percent-encoded.
    Spark passes over files without a single byte.
    """
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    path, base = _decoded(F.col("_metadata.file_path")), F.lit(re.sub("^[a-z0-9]+:/*", "/", folder.rstrip("/")) + "/")
    return files.select(_decoded(F.substring(path, F.instr(path, base) + F.length(base), F.length(path))).alias("file_path"), F.col("value").alias("content"))


def register_source(spark: SparkSession, name: str, path: str, fmt: str, schema: str,
                    **options: str) -> DataFrame:
    """Expose a folder as the named table ``name`` with a declared schema.

    Registering again replaces the definition and refreshes the file listing,
    so files added since the last call become visible.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table; refusing to replace it")
        # dropping an external table removes its definition only, never its files
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=_ddl_schema(spark, schema), **options)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _ddl_schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Replace the table at ``path`` in full, without deleting anything.

    The rows go into a new version folder ``path/v=<version>``; once written,
    the version is appended to the table's manifest ``path/_versions``, and
    :func:`read_stored` reads the newest recorded version. Earlier versions
    stay readable until their owner removes them. Returns the version's path.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)
    df.sparkSession.createDataFrame([(version,)], "version STRING").coalesce(1).write.mode("append").json(
        f"{path.rstrip('/')}/_versions")
    return target


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by :func:`write_table`."""
    rows = spark.read.schema("version STRING").json(f"{path.rstrip('/')}/_versions").agg(
        F.max("version").alias("v")).first()
    if rows is None or rows.v is None:
        raise FileNotFoundError(f"no version recorded under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/v={rows.v}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a source, to eyeball a delivery."""
    return df.limit(n)


class TableStore:
    """Stored tables of one build, published together.

    Each build writes its tables under ``root/builds/<build id>/``; only when
    every table is written does :meth:`publish` append the build to
    ``root/published``, and readers take the most recently published build. A
    build that fails half way leaves the previous tables readable.
    """

    def __init__(self, spark: SparkSession, root: str, build_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.build_id = build_id or uuid.uuid4().hex
        self.written: list[str] = []

    def path(self, name: str, build_id: str | None = None) -> str:
        return f"{self.root}/builds/{build_id or self.build_id}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.written.append(name)
        return self.spark.read.parquet(self.path(name))

    def publish(self) -> None:
        """Record this build as the current one (appended; nothing is rewritten)."""
        pointer = self.spark.createDataFrame([(time.time_ns(), self.build_id)], "published BIGINT, build_id STRING")
        pointer.coalesce(1).write.mode("append").json(f"{self.root}/published")

    def current_build(self) -> str | None:
        try:
            rows = (self.spark.read.schema("published BIGINT, build_id STRING").json(f"{self.root}/published")
                    .orderBy(F.col("published").desc()).take(1))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows[0].build_id if rows else None

    def read(self, name: str) -> DataFrame:
        build = self.current_build()
        if build is None:
            raise FileNotFoundError(f"no published build under {self.root}")
        return self.spark.read.parquet(self.path(name, build))
