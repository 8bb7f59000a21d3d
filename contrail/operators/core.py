"""General table operators used by all three pipelines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest row count a side may have to be shipped whole to every executor
# (reference tables here are a few columns wide, so this stays well under the
# executors' broadcast budget).
BROADCAST_MAX_ROWS = 500_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str] | None = None,
                   largest: bool = True) -> DataFrame:
    """One row per key: the row that is largest (or smallest) by ``order``.

    Written as ``max(struct(order..., payload...))`` so the choice is made by a
    partial (map-side) aggregate before the shuffle: a key holding a large
    share of the rows costs one buffered struct per task, not one sorted
    partition. Ties beyond ``order`` are broken by the payload values, so the
    result is repeatable. In a struct comparison NULL ranks lowest.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, order_names)], *[F.col(c) for c in payload])
    pick = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def flatten(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """Inner lateral join of each row with the elements of an array column.

    A NULL or empty array yields no rows.
    """
    return df.withColumn(alias, F.explode(F.col(array_col)))


def conform(df: DataFrame, mapping: Mapping[str, Column | str | None], schema_ddl: str) -> DataFrame:
    """Project ``df`` onto a canonical column list.

    ``mapping`` gives, per canonical column, the source column or expression;
    canonical columns without one become typed NULLs.
    """
    out = []
    for part in _ddl_columns(schema_ddl):
        name, dtype = part
        src = mapping.get(name)
        if src is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            c = F.col(src) if isinstance(src, str) else src
            out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def _ddl_columns(ddl: str) -> list[tuple[str, str]]:
    cols, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            name, dtype = ddl[start:i].strip().split(" ", 1)
            cols.append((name, dtype))
            start = i + 1
    return cols


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The bound is checked with a ``limit(max_rows + 1)`` count, which stops
    reading once the bound is exceeded. Above it the frame is returned as is
    and the join shuffles both sides (adaptive execution may still pick a
    broadcast from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``n``.

    Rank is 1 + the number of rows of the group that come strictly before, so
    ties share a rank and every row tied at rank ``n`` or better is kept.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def running_total_before(df: DataFrame, key: str, value: Column, ts: str, tiebreak: str, alias: str) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over earlier rows of the same key
    (ordered by ``ts`` then ``tiebreak``), 0 for the first row; rows whose key
    or time is NULL get 0.

    Written in two levels so that a key holding a large share of the rows is
    not sorted in one task: per-day totals get a running sum per key (one small
    row per key and day), and only the remainder within a day is a window,
    partitioned by key and day.
    """
    keyed = F.col(key).isNotNull() & F.col(ts).isNotNull()
    rows = df.where(keyed).withColumn("_day", F.to_date(F.col(ts))).withColumn("_v", value.cast("double"))
    daily = rows.groupBy(key, "_day").agg(F.sum("_v").alias("_day_total"))
    by_key = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = daily.withColumn("_before_day", F.coalesce(F.sum("_day_total").over(by_key), F.lit(0.0))) \
        .drop("_day_total")
    within = Window.partitionBy(key, "_day").orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    out = (rows.withColumn("_within", F.coalesce(F.sum("_v").over(within), F.lit(0.0))).join(before_day, [key, "_day"])
           .select(*df.columns, (F.col("_before_day") + F.col("_within")).alias(alias)))
    # rows without a key have no history and stay out of the windows
    return out.union(df.where(~keyed).withColumn(alias, F.lit(0.0)))


# DataSketches HLL precision: 2^14 registers, about 0.8% standard error; small
# counts are held as an exact list of hashes.
HLL_LG_K = 14


def approx_distinct(col: str) -> Column:
    """Mergeable approximate distinct count of the non-NULL values of ``col``."""
    # the sketch skips empty strings, which count as values: give every value a first letter
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col)), HLL_LG_K))
