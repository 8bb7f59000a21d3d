"""Near-duplicate vectors by cosine, comparing all with all in tiles.

A rotation puts the directions of largest variance first. Products are summed in
that order. What the remaining dimensions can still add is at most the product of
the two vectors' norms in them, so most pairs are ruled out by their first
dimensions, and only those that can still reach the threshold go on.

Vectors are dealt into blocks of equal size, and a task compares two blocks. It reads
both from the checkpoint folder, so that no block is shuffled once for each of its
partners. Blocks grow with the table, up to a size that fits into a task. Pairs
of a large group of copies are counted where they are found and never leave the
task: it returns the number of links of each vector and one chain of links through
each connected part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.graph import components
from contrail.session import checkpoint_root

#: The rotation is fitted on about so many vectors; it changes the speed, not the result.
SAMPLE = 20_000
#: Rows of a block that are worth a task of their own.
BLOCK_ROWS = 4_096
#: With so many blocks there is work for many tasks; then blocks grow up to BLOCK_BYTES.
ENOUGH_BLOCKS = 12
BLOCK_BYTES = 32 << 20
#: Dimensions added at a time before pairs are ruled out.
STEP = 16
#: Vectors of each block that are multiplied at once.
ROWS_AT_ONCE, PARTNERS_AT_ONCE = 256, 4_096


def _unit(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, padded with zeros to ``width``, and the rows they belong to.

    Null and zero vectors and those with a null or non-finite component have none.
    """
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null becomes NaN
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), lengths, 0)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    with np.errstate(all="ignore"):
        largest = np.abs(out).max(axis=1, initial=0)
        good = np.flatnonzero(np.isfinite(largest) & (largest > 0))
        out = out[good] / largest[good, None]  # keeps squares of very large or small components in range
    return out / np.linalg.norm(out, axis=1)[:, None], good


def _rotation(width: int):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x, _ = _unit(batch.column(0), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([np.linalg.eigh(total)[1][:, ::-1].tobytes()])], ["axes"])
    return fit


def _rotated(axes: np.ndarray):
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _unit(batch.column(1), len(axes))
            packed = pa.array([row.tobytes() for row in x @ axes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), packed], ["vec_id", "vector"])
    return rotate


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a product of at least ``threshold``, for unit vectors in rotated axes."""
    width = a.shape[1]
    cuts = [*range(STEP, width, STEP), width]
    rest = [[np.sqrt(np.maximum(1 - (x[:, :c] ** 2).sum(axis=1), 0)) for c in cuts] for x in (a, b)]
    total, dense, done = a[:, :cuts[0]] @ b[:, :cuts[0]].T, True, cuts[0]
    i = j = np.zeros(0, np.int64)
    for step, cut in enumerate(cuts):
        if cut > done:
            if dense:
                total += a[:, done:cut] @ b[:, done:cut].T
            else:
                total = total + (a[i, done:cut] * b[j, done:cut]).sum(axis=1)
            done = cut
        if cut == width:
            reach = total
        elif dense:
            reach = total + np.outer(rest[0][step], rest[1][step]) + 1e-9
        else:
            reach = total + rest[0][step][i] * rest[1][step][j] + 1e-9
        open_pairs = reach >= threshold
        if dense:
            if cut == width or open_pairs.mean() < 0.02:
                i, j = np.nonzero(open_pairs)
                total, dense = total[i, j], False
        else:
            i, j, total = i[open_pairs], j[open_pairs], total[open_pairs]
        if not dense and not len(i):
            break
    return i, j


def _compared(threshold: float):
    """(ids_a, a, ids_b, b, same block) -> (vec_id, other, links): links of a vector, or a link to ``other``"""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids_a, a, ids_b, b, same in zip(*batch.columns):
                ids_a, ids_b = (np.frombuffer(x.as_py(), np.int64) for x in (ids_a, ids_b))
                a, b = (np.frombuffer(x.as_py(), np.float64).reshape(len(ids), -1) for x, ids in ((a, ids_a), (b, ids_b)))
                yield _tile(ids_a, a, ids_b, b, same.as_py(), threshold)
    return compare


def _tile(ids_a, a, ids_b, b, same: bool, threshold: float) -> pa.RecordBatch:
    ids, second = (ids_a, 0) if same else (np.concatenate([ids_a, ids_b]), len(ids_a))
    links, part, chain = np.zeros(len(ids), np.int64), np.arange(len(ids)), [np.zeros((0, 2), np.int64)]
    for start in range(0, len(a), ROWS_AT_ONCE):
        for begin in range(0, len(b), PARTNERS_AT_ONCE):
            i, j = linked(a[start:start + ROWS_AT_ONCE], b[begin:begin + PARTNERS_AT_ONCE], threshold)
            i, j = i + start, j + begin
            other = ids_a[i] != ids_b[j]
            i, j = i[other], j[other] + second
            np.add.at(links, i, 1)
            if not same:
                np.add.at(links, j, 1)
            part, joined = _united(part, i, j)
            chain.append(ids[joined])
    found, chain = np.flatnonzero(links), np.concatenate(chain)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([ids[found], chain[:, 0]])), pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(chain[:, 1])]),
        pa.array(np.concatenate([links[found], np.zeros(len(chain), np.int64)]))], ["vec_id", "other", "links"])


def _united(part: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts after linking ``i`` with ``j``, and the pairs of former parts that this joined, without circles."""
    joined = [np.zeros((0, 2), np.int64)]
    while (apart := part[i] != part[j]).any():
        i, j = i[apart], j[apart]
        high, at = np.unique(np.maximum(part[i], part[j]), return_index=True)
        low = np.minimum(part[i], part[j])[at]
        joined.append(np.stack([high, low], axis=1))
        root = np.arange(len(part))
        root[high] = low
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
        part = root[part]
    return part, np.concatenate(joined)


def _packed(table: pa.Table) -> pa.Table:
    return pa.table({"block": table["block"][:1], "ids": pa.array([table["vec_id"].to_numpy().tobytes()]), "vectors": pa.array([b"".join(table["vector"].to_pylist())])})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each distinct id.

    Two vectors are linked if their cosine, in double precision, is ``threshold`` or
    more. ``n_links`` counts the vectors of other ids linked directly,
    ``component_id`` is the smallest id reachable, itself included, and ``kept`` marks
    the vectors that carry it. Null and zero vectors and those with a null or
    non-finite component link with nothing; shorter vectors are padded with zeros.
    Repeated rows count once; different vectors of one id share its row. A row
    without an id can't be linked and is kept.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    ids = rows.select("vec_id").distinct()
    usable = rows.where("vec_id is not null and size(embedding) > 0").distinct()
    size = usable.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    if not size.n:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 31)) <= F.lit(int((1 << 31) * min(1.0, SAMPLE / size.n)))
    axes = usable.where(draw).select("embedding").repartition(1).mapInArrow(_rotation(size.width), "axes binary").first()
    axes = np.frombuffer(axes.axes, np.float64).reshape(size.width, size.width) if axes else np.eye(size.width)
    n = max(min(ENOUGH_BLOCKS, -(-size.n // BLOCK_ROWS)), -(-size.n * size.width * 8 // BLOCK_BYTES))
    blocks = (usable.mapInArrow(_rotated(axes), "vec_id long, vector binary").withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int"))
              .groupBy("block").applyInArrow(_packed, "block int, ids binary, vectors binary").repartitionById(n, F.col("block")).checkpoint())
    # each block meets the half of the circle after it, so all have equally many partners
    ahead = F.pmod(F.col("b") - F.col("a"), F.lit(n))
    partners = blocks.toDF("b", "ids_b", "vectors_b").hint("shuffle_replicate_nl")  # every task reads its two blocks, nothing is written
    tiles = blocks.withColumnRenamed("block", "a").join(partners, (ahead * 2 < n) | ((ahead * 2 == n) & (F.col("a") < F.col("b"))))
    found = (tiles.select("ids", "vectors", "ids_b", "vectors_b", (F.col("a") == F.col("b")).alias("same"))
             .mapInArrow(_compared(threshold), "vec_id long, other long, links long").checkpoint())
    links = found.where("other is null").groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.where("other is not null").select("vec_id", "other"), "vec_id", "other").withColumnRenamed("node", "vec_id")
    return (ids.join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
