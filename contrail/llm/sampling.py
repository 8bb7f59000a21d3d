"""Bounded samples of labelled rows on which small models are fitted in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled rows per label that a model is fitted on.
ROWS_PER_LABEL = 4_000


def labelled_sample(labelled: DataFrame, key: str, label: str, most: int = ROWS_PER_LABEL) -> DataFrame:
    """About ``most`` rows of each label at most, by a hash of ``key``; all rows of a rarer label.

    Rows without a label are left out. The share taken of a label follows from
    its row count, so the choice needs no sort and repeats itself.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    counts = labelled.groupBy(F.col(label).alias("_label")).count()
    limit = F.lit(float(most * (1 << 31))) / F.col("count")
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 31))
    return labelled.join(F.broadcast(counts), F.col(label) == F.col("_label")).where(draw < limit).drop("_label", "count")
