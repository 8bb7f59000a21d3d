"""Run a per-value function inside Spark tasks, a bounded piece of a batch at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes that a task turns into Python or NumPy objects at once (a longer
#: single text goes alone).
PIECE_BYTES = 2_000_000


def pieces(batches: Iterable[pa.RecordBatch], column: int = 0, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most`` bytes in each."""
    for batch in batches:
        for start, end in cuts(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), most):
            yield batch.slice(start, end - start)
        del batch
        pa.default_memory_pool().release_unused()  # workers live on, beside those of other stages


def cuts(sizes: Iterable[int], most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes sum to ``most`` at most, or of a single larger one."""
    start = end = total = 0
    for size in sizes:
        if end > start and total + size > most:
            yield start, end
            start, total = end, 0
        end, total = end + 1, total + size
    if end > start:
        yield start, end


def map_column(df: DataFrame, column: str, into: str, kind: str, make: Callable[[], Callable]) -> DataFrame:
    """Add ``into`` = f(value of ``column``), where ``make()`` builds f once per task.

    ``kind`` is its Spark type. Rows and all other columns are left alone; an
    input column named ``into`` is replaced.
    """
    @F.pandas_udf(kind)
    def mapped(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        f = make()
        for values in batches:
            for start, end in cuts(len(v) if v is not None else 0 for v in values):
                yield pd.Series([f(v) for v in values.iloc[start:end]], dtype=object)
    return df.withColumn(into, mapped(F.col(column)))


def fields_of(column: str, fields: str, make: Callable[[], Callable[[pa.Array], list]], most: int = PIECE_BYTES) -> Column:
    """A struct computed from the texts of ``column``.

    ``fields`` is its DDL; ``make()`` builds, once per task, a function from an
    Arrow array of texts to one array for each field. It gets about ``most`` bytes
    at once.
    """
    kind = StructType.fromDDL(fields)

    @F.arrow_udf(kind)
    def made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        f = make()
        for texts in batches:
            for start, end in cuts(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), most):
                yield pa.StructArray.from_arrays(f(texts.slice(start, end - start)), kind.names)
            del texts
            pa.default_memory_pool().release_unused()
    return made(F.col(column))


def with_fields(df: DataFrame, column: str, fields: str, make: Callable[[], Callable[[pa.Array], list]], most: int = PIECE_BYTES) -> DataFrame:
    """Add the fields of ``fields_of`` as columns.

    Rows and all other columns are left alone; input columns of the same names
    are replaced.
    """
    temporary = f"made_{uuid.uuid4().hex}"
    return (df.withColumn(temporary, fields_of(column, fields, make, most))
            .withColumns({name: F.col(temporary)[name] for name in StructType.fromDDL(fields).names}).drop(temporary))
