"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products, and a tree answers them exactly. Vectors get one more
component that gives all of them the same length (zero for the vector searched
for), so a higher product is a smaller distance. Each node of the tree has up to
sixteen split points, drawn from a bounded sample, and a row goes on to the split
point nearest to it; there a hyperplane lies between any two of them. Each split
point keeps the range of its distances to all rows below each of its siblings.

A search asks for the best rows whose score lies in a window, so for rows in a
ring around its vector. It starts in one leaf. The scores found there narrow the
ring, and a sibling goes whenever a split point's range for it doesn't meet the
ring. What is left is compared in full.

Rows with a null label, a null vector, or a null or non-finite component take no
part. Shorter vectors count as filled up with zeros. An empty table gives no
rows. Ids identify rows; a repeated row counts each time it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import work_dir

FANOUT = 16
SAMPLE = 20_000      # rows that split points are drawn from, at most
LEAF_ROWS = 8_192    # rows that a leaf should hold
BLOCK_ROWS = 16_384  # rows of a leaf, and searches in it, that one task compares
AT_ONCE = 256        # searches whose scores are held at the same time

_HITS = "search long, id long, score long"


@dataclass(eq=False)
class Node:
    """Split points with what lies below each of them: another node or a leaf's number."""

    points: np.ndarray
    below: list[Node | int]
    nearest: np.ndarray = field(init=False)
    farthest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        m = len(self.points)
        self.nearest, self.farthest = np.full((m, m), np.inf), np.full((m, m), -np.inf)


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """A multiway tree over ``sample``, deep enough for ``rows`` rows."""

    def __init__(self, sample: np.ndarray, rows: int) -> None:
        self.nodes: list[Node] = []
        self.leaves = 0
        self.slack = 1e-6 * (1 + np.sqrt((sample[:1] ** 2).sum()))  # all rows have this length; distances are rounded
        self.root = self._grow(np.unique(sample, axis=0), rows / max(len(sample), 1))

    def _grow(self, sample: np.ndarray, rows_each: float) -> Node | int:
        fanout = min(FANOUT, len(sample), int(np.ceil(len(sample) * rows_each / LEAF_ROWS)))
        if fanout < 2:
            self.leaves += 1
            return self.leaves - 1
        chosen = [0]  # split points far from each other
        gap = _distances(sample, sample[:1])[:, 0]
        while len(chosen) < fanout:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _distances(sample, sample[chosen[-1:]])[:, 0])
        node = Node(sample[chosen], [])
        self.nodes.append(node)
        side = _distances(sample, node.points).argmin(1)
        node.below = [self._grow(sample[side == i], rows_each) for i in range(fanout)]
        return node

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """Each row's leaf, and for each node passed its distances to the split
        points: (node, nearest, farthest) by split point and branch.
        """
        leaf, seen = np.zeros(len(rows), np.int64), []
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                leaf[at] = node
            elif len(at):
                gaps = _distances(rows[at], node.points)
                side = gaps.argmin(1)
                low, high = np.full_like(node.nearest, np.inf), np.full_like(node.farthest, -np.inf)
                for i in np.unique(side):
                    inside = side == i
                    low[:, i], high[:, i] = gaps[inside].min(0), gaps[inside].max(0)
                    todo.append((node.below[i], at[inside]))
                seen.append((self.nodes.index(node), low, high))
        return leaf, seen

    def visits(self, vector: np.ndarray, near: float, far: float) -> list[int]:
        """Leaves that may hold rows between ``near`` and ``far`` from a vector."""
        found, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, int):
                found.append(node)
                continue
            gap = _distances(vector[None], node.points)[0][:, None]
            closest = np.maximum(gap - node.farthest, node.nearest - gap)
            may = ((closest <= far + self.slack) & (gap + node.farthest >= near - self.slack)).all(0)
            todo += [node.below[i] for i in np.flatnonzero(may)]
        return found

    def start(self, vector: np.ndarray, near: float) -> int:
        """The leaf to search first: at each node the split point that lies closest to the ring's inner edge."""
        node = self.root
        while not isinstance(node, int):
            node = node.below[int(np.abs(_distances(vector[None], node.points)[0] - near).argmin())]
        return node


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer components of a batch, one vector a row, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(codes: np.ndarray, longest: float) -> np.ndarray:
    return np.hstack([codes, np.sqrt(np.maximum(longest - (codes ** 2).sum(1), 0))[:, None]])


class _Index:
    """All rows by leaf, and the tree that says which leaves a search needs."""

    def __init__(self, rows: DataFrame) -> None:
        self.spark = rows.sparkSession
        folder = work_dir(self.spark, "negatives")
        rows.write.parquet(f"{folder}/rows")
        rows = self.spark.read.parquet(f"{folder}/rows")
        square = F.aggregate("code", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        count, self.width, self.longest = rows.agg(
            F.count("*"), F.coalesce(F.max(F.size("code")), F.lit(0)), F.coalesce(F.max(square), F.lit(0.0))).first()
        width, longest = self.width, self.longest
        draw = F.pmod(F.xxhash64("id", F.lit("split points")), F.lit(1 << 31)) < F.lit(int((1 << 31) * min(1, SAMPLE / max(count, 1))))
        sample = rows.where(draw).select("code").toArrow()["code"].combine_chunks()
        tree = Tree(_lifted(_matrix(sample, width), longest), count)

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf, _ = tree.place(_lifted(_matrix(batch["code"], width), longest))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low = {i: node.nearest.copy() for i, node in enumerate(tree.nodes)}
            high = {i: node.farthest.copy() for i, node in enumerate(tree.nodes)}
            for batch in batches:
                for node, near, far in tree.place(_lifted(_matrix(batch["code"], width), longest))[1]:
                    low[node], high[node] = np.minimum(low[node], near), np.maximum(high[node], far)
            for node in low:
                yield pa.RecordBatch.from_pydict({
                    "node": np.full(low[node].size, node), "cell": np.arange(low[node].size),
                    "low": low[node].ravel(), "high": high[node].ravel()})

        for r in (rows.mapInArrow(ranges, "node long, cell long, low double, high double")
                  .groupBy("node", "cell").agg(F.min("low").alias("low"), F.max("high").alias("high")).toLocalIterator()):
            tree.nodes[r.node].nearest.flat[r.cell], tree.nodes[r.node].farthest.flat[r.cell] = r.low, r.high
        self.tree = self.spark.sparkContext.broadcast(tree)
        rows.mapInArrow(placed, "id long, label string, code array<long>, leaf long").write.parquet(f"{folder}/placed")
        self.rows = self.spark.read.parquet(f"{folder}/placed")
        self.folder = folder

    def best(self, searches: DataFrame, most: int) -> DataFrame:
        """The ``most`` best rows of each search: (search, id, score).

        ``searches`` has (search, id, label, code, same, low, high): whether to
        look among rows of the ``same`` label or of others, never the row ``id``
        itself, with scores from ``low`` to ``high``; null is no limit.
        """
        first = self._found(self._visits(searches.withColumn("reached", F.lit(None).cast("long")), True), most)
        path = f"{self.folder}/{uuid.uuid4().hex}"
        first.write.parquet(path)
        first = self.spark.read.parquet(path)
        reached = first.groupBy("search").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == most)
        narrowed = searches.join(reached.select("search", F.col("least").alias("reached")), "search", "left")
        return _top(first.unionByName(self._found(self._visits(narrowed, False), most)), most)

    def _visits(self, searches: DataFrame, start: bool) -> DataFrame:
        """One row for each leaf that a search has to see: the first one, or all others."""
        tree, width, longest = self.tree, self.width, self.longest

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = np.hstack([_matrix(batch["code"], width), np.zeros((len(batch), 1))])
                squares = (vectors ** 2).sum(1) + longest
                low, high, reached = (np.array(batch[name].to_pylist(), float) for name in ("low", "high", "reached"))
                near = np.sqrt(np.maximum(squares - 2 * np.where(np.isnan(high), np.inf, high), 0))
                far = np.sqrt(np.maximum(squares - 2 * np.fmax(np.where(np.isnan(low), -np.inf, low), reached), 0))
                at, leaves = [], []
                for i, vector in enumerate(vectors):
                    first = tree.value.start(vector, near[i])
                    found = [first] if start else [leaf for leaf in tree.value.visits(vector, near[i], far[i]) if leaf != first]
                    at += [i] * len(found)
                    leaves += found
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at, pa.int64())).columns, pa.array(leaves, pa.int64())],
                                                 [*batch.schema.names, "leaf"])
        columns = "search long, id long, label string, code array<long>, same boolean, low long, high long, reached long"
        return searches.select(*(part.split()[0] for part in columns.split(", "))).mapInArrow(visits, columns + ", leaf long")

    def _found(self, visits: DataFrame, most: int) -> DataFrame:
        """Compare rows and searches that meet in a leaf, a block of each at a time."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        visits.write.parquet(path)
        visits = self.spark.read.parquet(path)

        def blocks(table: DataFrame, name: str) -> DataFrame:  # one row a leaf: as many as the tree has
            return table.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
        sizes = F.broadcast(blocks(self.rows, "row_blocks").join(blocks(visits, "search_blocks"), "leaf"))

        def spread(table: DataFrame, key: str, own: str, other: str) -> DataFrame:
            """Give each row its block, and a copy for each block of the other table."""
            return (table.join(sizes, "leaf").withColumn(own, F.pmod(F.xxhash64(key, F.lit("block")), F.col(own)).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))
        rows = spread(self.rows, "id", "row_blocks", "search_blocks")
        searches = spread(visits, "search", "search_blocks", "row_blocks")
        key, width = ["leaf", "row_blocks", "search_blocks"], self.width

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            return _compare(left, right, width, most)
        return _top(searches.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(compare, _HITS), most)


def _top(hits: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), "id")
    return hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def _compare(searches: pa.Table, rows: pa.Table, width: int, most: int) -> pa.Table:
    """The best rows of a block for each search of a block."""
    out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    if len(rows) and len(searches):
        rows = rows.sort_by("id")
        data, ids = _matrix(rows["code"].combine_chunks(), width), rows["id"].to_numpy()
        labels = pa.chunked_array([*searches["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        wanted, theirs = labels[:len(searches)], labels[len(searches):]
        vectors = _matrix(searches["code"].combine_chunks(), width)
        # products of doubles are exact up to 2**53, those of integers are slower
        exact = np.abs(data).max(initial=0) * np.abs(vectors).max(initial=0) * width < 2**53
        data, vectors = (data, vectors) if exact else (data.astype(np.int64), vectors.astype(np.int64))
        number, own, same = (searches[name].to_numpy() for name in ("search", "id", "same"))
        low, high, reached = (np.array(searches[name].to_pylist(), float)[:, None] for name in ("low", "high", "reached"))
        for start in range(0, len(searches), AT_ONCE):
            part = slice(start, start + AT_ONCE)
            scores = vectors[part] @ data.T
            fits = ((theirs == wanted[part, None]) == same[part, None]) & (ids != own[part, None])
            fits &= ~(scores < low[part]) & ~(scores > high[part]) & ~(scores < reached[part])
            at, column = np.nonzero(fits)
            score = scores[at, column].astype(np.int64)
            order = np.lexsort((column, -score, at))  # columns are in the order of ids
            at, column, score = at[order], column[order], score[order]
            first = np.searchsorted(at, at)
            best = np.arange(len(at)) - first < most
            out.append((number[part][at[best]], ids[column[best]], score[best]))
    return pa.table([np.concatenate(parts) for parts in zip(*out)], ["search", "id", "score"])


def coded(vectors: DataFrame, key: str, vector: str, label: str, scale: int = 256) -> DataFrame:
    """(id, label, code) of the rows that take part: components times ``scale``, rounded down."""
    value = F.col(vector)
    usable = F.col(label).isNotNull() & value.isNotNull() & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.transform(
        value, lambda x: F.floor(x.cast("double") * scale)).cast("array<long>").alias("code"))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and positive, the best rows of another label in a window below the positive.

    ``rows`` come from ``coded``, ``anchors`` are some of them. An anchor's positives
    are the ``positives`` rows of its label with the highest scores. A negative's score
    is from ``lowest`` to ``highest`` percent of the positive's. Ties go to the smaller id.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    index = _Index(rows)
    path = f"{index.folder}/{uuid.uuid4().hex}"
    nothing = F.lit(None).cast("long")
    alike = index.best(anchors.select(F.col("id").alias("search"), "id", "label", "code", F.lit(True).alias("same"),
                                      nothing.alias("low"), nothing.alias("high")), positives)
    pairs = alike.select(F.col("search").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = F.ceil(F.col("positive_score") * lowest / 100), F.floor(F.col("positive_score") * highest / 100)
    pairs.withColumn("search", F.monotonically_increasing_id()).withColumns({
        "low": low.cast("long"), "high": high.cast("long")}).where("low <= high").write.parquet(path)
    pairs = index.spark.read.parquet(path)
    windows = pairs.join(anchors, pairs["anchor_id"] == anchors["id"]).select("search", "id", "label", "code", F.lit(False).alias("same"), "low", "high")
    found = index.best(windows, negatives).select("search", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    order = Window.partitionBy("search").orderBy(F.col("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).join(pairs, "search").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
