"""Near-duplicate documents by word shingles.

Every document's set of shingles gets a similarity sketch: in each round all
shingles are thrown into the bins with fresh hashes, and a bin keeps the
smallest value of the first round that reaches it. After as many rounds as there
are bins, each further round serves one bin from all shingles, so every bin is
filled, and small sets cost no accuracy. A bin agrees between two sets with
the probability of their Jaccard similarity.

Bands of bins find the candidates: documents that share a whole band. Links are
then confirmed on the full sets. A band's bucket may hold a large share of all
documents, so its pairs are not listed. A bucket's smallest member is its head. Every
document is first compared with the head it shares most bands with, then with
heads that this has not connected it to; at last members of one bucket that are
still apart are compared with each other if they share rare shingles. What this leaves
out is already connected, so the groups come out as if all pairs had been tried.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from contrail.llm.graph import components
from contrail.llm.rows import pieces
from contrail.llm.words import mix, powers, shingle_sets, text_bytes
from contrail.session import checkpoint_root

SHINGLE_WORDS = 5
#: Jaccard similarity from which documents are near-duplicates, in percent.
SIMILAR_PERCENT = 75
#: At exactly that similarity a pair shares no band with probability
#: (1 - 0.75**6)**54 = 0.00003; at 0.8 with 0.00000006.
BANDS, BAND_BINS = 54, 6

_CELLS = 1 << 19
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEED = 0xA0761D6478BD642F


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each non-empty set of 64-bit hashes."""
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    out = np.full(len(sets) * bins, _EMPTY)
    for turn in range(2 * bins):
        thrown = mix(values + np.uint64((turn + 1) * _SEED % (1 << 64)))
        into = owner * bins + ((thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) \
            if turn < bins else owner * bins + (turn - bins)
        free = np.flatnonzero(out[into] == _EMPTY)
        np.minimum.at(out, into[free], mix(thrown[free]))
        if turn % 4 == 3 or turn >= bins:
            open_sets = (out.reshape(-1, bins) == _EMPTY).any(axis=1)
            if not open_sets.any():
                break
            kept = open_sets[owner]
            if kept.mean() < 0.8:
                values, owner = values[kept], owner[kept]
    return out.reshape(-1, bins)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> (doc_id, n_shingles, print_a, print_b, bands)"""
    for batch in pieces(batches, 1):
        sets = shingle_sets(batch.column(1), SHINGLE_WORDS)
        full = [i for i, s in enumerate(sets) if len(s)]
        prints, bands = np.zeros((2, len(sets)), np.uint64), [None] * len(sets)
        if full:
            values = sketches([sets[i] for i in full], BANDS * BAND_BINS).reshape(-1, BANDS, BAND_BINS)
            keys = mix((values * powers(_SEED, BAND_BINS)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            for i, key in zip(full, keys.view(np.int64)):
                bands[i] = key
                prints[0, i] = sets[i].sum(dtype=np.uint64)
                prints[1, i] = mix(sets[i]).sum(dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, prints.view(np.int64)),
            pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "print_a", "print_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> (doc_id, shingles as packed ascending integers)"""
    for batch in pieces(batches, 1):
        packed = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), SHINGLE_WORDS)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["doc_id", "shingles"])


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if len(x) > len(y):
            x, y = y, x
        shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
        out.append(100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
    return pd.Series(out, dtype=bool)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked if their sets of distinct five-word shingles have a
    Jaccard similarity of 0.75 or more; ``component_id`` is the smallest id
    reachable by links, itself included, and ``kept`` marks the rows that carry
    it. A text of fewer than five words is one shingle. A null, empty or blank
    text has none and is linked with nothing. Repeated rows each come out, with
    the same group. A row without an id can't name a group: it comes out with a
    null component and is kept.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = source.mapInArrow(_sketched, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>").checkpoint()
    # documents with equal sets are one class, named by their smallest id
    classes = (rows.where("n_shingles > 0 and doc_id is not null").groupBy("print_a", "print_b")
               .agg(F.min("doc_id").alias("class"), F.any_value("bands").alias("bands")).checkpoint())
    links = _links(source, classes.select("class", "bands"))
    groups = components(links)
    named = (classes.select("print_a", "print_b", "class")
             .join(groups.withColumnRenamed("node", "class"), "class", "left")
             .select("print_a", "print_b", F.coalesce("component", "class").alias("found")))
    return (rows.drop("bands").join(named, ["print_a", "print_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id.

    Repeated rows leave one. Rows without an id can't be told apart from their
    group and stay, once for each text.
    """
    own = f"kept_{uuid.uuid4().hex}"
    kept = near_duplicate_groups(docs, doc_id, text).where("kept").select(F.col("doc_id").alias(own)).distinct()
    return docs.join(kept, docs[doc_id].eqNullSafe(F.col(own)), "left_semi").dropDuplicates([doc_id, text])


def _links(source: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that connect what all links connect."""
    members = classes.select("class", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("class").alias("first"), F.max("class").alias("last"), F.count("*").alias("n")).where("n > 1")
    buckets = buckets.checkpoint()
    shared = members.join(buckets.where("n > 2").select("band", "first"), "band").checkpoint()
    heads = (buckets.where("n = 2").select(F.col("first").alias("a"), F.col("last").alias("b"))
             .union(shared.where("class > first").select("first", "class"))
             .groupBy("a", "b").agg(F.count("*").alias("bands")).checkpoint())
    needed = heads.select(F.explode(F.array("a", "b")).alias("doc_id")).union(shared.select("class")).distinct()
    sets = (source.join(needed, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary")
            .groupBy("doc_id").agg(F.max("shingles").alias("shingles")).checkpoint())
    # every member first tries the head it shares most bands with, then those it is still apart from
    best = heads.groupBy("b").agg(F.max_by("a", F.struct("bands", -F.col("a"))).alias("a")).select("a", "b")
    found = _confirmed(best, sets).checkpoint()
    groups = components(found)
    apart = _placed(_placed(heads.select("a", "b"), groups, "a"), groups, "b").where("part_a != part_b")
    found = found.union(_confirmed(apart.select("a", "b").join(best, ["a", "b"], "left_anti"), sets)).checkpoint()
    groups = components(found)
    placed = _placed(shared, groups, "class")
    mixed = placed.groupBy("band").agg(F.min("part_class").alias("low"), F.max("part_class").alias("high")).where("low != high").select("band")
    rest = placed.join(mixed, "band", "left_semi").select(F.col("class").alias("doc_id"), F.col("part_class").alias("part")).distinct()
    return found.union(_confirmed(_sharing_rare_shingles(sets.join(rest, "doc_id")), sets))


def _sharing_rare_shingles(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different parts that can be similar enough.

    In any fixed order of shingles, what two sets share begins at their first common
    one, so its places bound the similarity. In order of rarity a copy's own edits
    come first. They push the shared rest too far back for copies that differ too much,
    and for sets that only have a frequent passage in common, however many there are.
    """
    sets = sets.checkpoint()
    counts = sets.select("shingles").mapInArrow(_cell_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    row = counts.repartition(1).mapInArrow(_table, "counts binary").first()  # none if nothing is left to compare
    frequency = np.frombuffer(row.counts, np.int32) if row else np.zeros(_CELLS, np.int32)
    rare = sets.select("doc_id", "part", "shingles").mapInArrow(
        _rarest(sets.sparkSession.sparkContext.broadcast(frequency)), "doc_id long, part long, size long, left long, shingle long").checkpoint()
    # most sets with a shingle are of one part, and need no comparison with each other
    mixed = (rare.groupBy("shingle", "part").count().groupBy("shingle").agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts"))
             .where("parts > 1").select("shingle", "main"))
    rare = rare.join(mixed, "shingle")
    one, other = rare.where("part != main").alias("one"), rare.alias("other")
    size = F.col("one.size") + F.col("other.size")
    fits = ((F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.part") != F.col("other.part"))
            & ((F.col("other.part") == F.col("other.main")) | (F.col("one.doc_id") < F.col("other.doc_id")))
            & ((100 + SIMILAR_PERCENT) * F.least("one.left", "other.left") >= SIMILAR_PERCENT * size))
    return one.join(other, fits).select(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b")).distinct()


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets hold a shingle, counted by a hash of it in a table of fixed size."""
    total = np.zeros(_CELLS, np.int64)
    for batch in pieces(batches, 0):
        data, _ = text_bytes(batch.column(0))
        total += np.bincount((data.view(np.uint64) & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS)
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])


def _table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All counts in one row of fixed size."""
    total = np.zeros(_CELLS, np.int32)
    for batch in batches:
        total[batch.column(0).to_numpy()] = np.minimum(batch.column(1).to_numpy(), 2**31 - 1)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])


def _rarest(frequency: Broadcast):
    """(doc_id, part, shingles) -> the rarest shingles of each set, with how many are left from there on

    A similar set shares one of them: it has at least 75 percent of this one.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2):
            chosen, sizes, left = [], [], []
            for packed in batch.column(2):
                values = np.frombuffer(packed.as_py(), np.uint64)
                n = len(values)
                first = n - (SIMILAR_PERCENT * n + 99) // 100 + 1
                chosen.append(values[np.argsort(frequency.value[(values & np.uint64(_CELLS - 1)).astype(np.int64)], kind="stable")[:first]])
                sizes.append(n)
                left.append(n - np.arange(first))
            owner = np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), pa.array(np.array(sizes, np.int64)[owner]),
                pa.array(np.concatenate(left)), pa.array(np.concatenate(chosen).view(np.int64))], ["doc_id", "part", "size", "left", "shingle"])
    return choose


def _placed(rows: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Add the component of a column's class as ``part_<column>``; a class without links is its own."""
    return (rows.join(groups.select(F.col("node").alias(column), F.col("component").alias("_part")), column, "left")
            .withColumn(f"part_{column}", F.coalesce("_part", column)).drop("_part"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").where(_similar("set_a", "set_b")).select("a", "b")
