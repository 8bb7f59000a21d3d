"""Stored tables that are replaced part by part, such as month by month.

A write puts the parts it replaces into a folder of its own and then records them
all in one manifest file. Readers take the newest recorded folder of each part. So
they see a write as a whole or not at all, and other parts are never touched.

A write can also record which deliveries its rows came from, so that a later run
knows what is new.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MANIFEST = "version STRING, part STRING"
_NULL = "__HIVE_DEFAULT_PARTITION__"


class PartedTable:
    """The table under ``path`` with one part for each value of the column ``by`` (NULL is a value)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, by: str) -> None:
        self.spark, self.path, self.by = spark, path.rstrip("/"), by
        self.schema = StructType.fromDDL(schema)

    def _recorded(self) -> DataFrame:
        try:
            return self.spark.read.schema(_MANIFEST).json(f"{self.path}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _MANIFEST)

    def _part(self) -> F.Column:
        return F.coalesce(F.col(self.by).cast("string"), F.lit(_NULL))

    def parts(self) -> dict[str, str]:
        """The version that counts for each part."""
        newest = self._recorded().where("part IS NOT NULL").groupBy("part").agg(F.max("version").alias("version"))
        return {row.part: row.version for row in newest.collect()}

    def read(self, only: list[str] | None = None) -> DataFrame:
        """All rows, or those of some parts, with the ``version`` that wrote them."""
        folders = [f"{self.path}/rows/version={version}/{self.by}={part}" for part, version in self.parts().items() if only is None or part in only]
        schema = StructType([*self.schema.fields, *StructType.fromDDL("version STRING").fields])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders).select(schema.names)

    def deliveries(self) -> DataFrame:
        """(delivery): what recorded writes took their rows from."""
        versions = self._recorded().select("version").distinct()
        try:
            return self.spark.read.schema("delivery STRING, version STRING").parquet(f"{self.path}/deliveries").join(versions, "version").select("delivery")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "delivery STRING")

    def add(self, rows: DataFrame, deliveries: DataFrame | None = None) -> str:
        """Add rows, writing again only the parts that they belong to. Returns the version.

        Some parts may gain nothing; they stay as they are. The new rows are
        stored once before they are joined by the old ones.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.select(self.schema.names).write.parquet(f"{self.path}/added/version={version}")
        added = self.spark.read.schema(self.schema).parquet(f"{self.path}/added/version={version}")
        touched = [row.part for row in added.select(self._part().alias("part")).distinct().collect()]
        if touched:
            whole = self.read(touched).drop("version").unionByName(added)
            whole.write.partitionBy(self.by).parquet(f"{self.path}/rows/version={version}")
        if deliveries is not None:
            deliveries.toDF("delivery").write.parquet(f"{self.path}/deliveries/version={version}")
        # one file, so that all parts change at once; a write without parts still records its deliveries
        self.spark.createDataFrame([(version, part) for part in touched or [None]], _MANIFEST).coalesce(1).write.mode("append").json(f"{self.path}/manifest")
        return version
