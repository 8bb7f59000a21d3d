"""A set of 64-bit keys in a bitmap of fixed size, for filters before a shuffle.

Whatever their number, keys take the same memory, so the bitmap can go to every
task. A key that is in the set is always found; others pass by chance, more of
them the fuller it is, and are sorted out by the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bitmap(keys: DataFrame) -> Broadcast:
    """From a table with one long column."""
    key = F.col(keys.columns[0])
    found = (keys.select(F.shiftright(F.pmod(key, F.lit(BITS)), 6).cast("int").alias("word"),
                         F.expr(f"shiftleft(1L, cast(pmod(`{keys.columns[0]}`, 64) as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(BITS // 64, np.uint64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned key may be in the set."""
    at = keys & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
