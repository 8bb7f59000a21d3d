"""Benchmark items that stand inside documents.

A short item inside a long document has a tiny Jaccard similarity with it, which
a MinHash search can't see. So sizes are partitioned: items by their number of
shingles, into classes that double, and each document into overlapping windows
for each class, so that an item fits into a window at most four times its size.
There it shares each of 64 minima with a probability of a quarter or more
(0.18 for an item of which three quarters are left). Items of up to eight shingles
are too short for that and are looked up by shingles of their own: of those, a
document may lack so few that any three of an item's hold one that it has.

Documents are many and items few, so only minima that may belong to an item
leave a document's task. A bitmap of fixed size tells them, however many items
there are; what passes by chance is sorted out by the join. Candidates are
confirmed by the exact share of the item's shingles in the whole document.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bitmap import bitmap, may_hold
from contrail.llm.rows import pieces
from contrail.llm.words import mix, shingles, words
from contrail.session import checkpoint_root

SHINGLE_WORDS = 5
#: Share of an item's distinct shingles that a document must hold.
CONTAINED = 0.75
#: An item at that share stays unseen with probability (1 - 0.176)**64 = 0.000004.
MINIMA = 64
SMALLEST = 16
#: Items of so many shingles at most are found without minima.
SHORT = 8

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def size_class(n: int) -> int:
    """Number of shingles that items of this class have at most; 0 for short items."""
    return 0 if n <= SHORT else max(SMALLEST, 1 << (max(n, 1) - 1).bit_length())


def _marks(minima: np.ndarray, turn: int, size: int) -> np.ndarray:
    return mix(np.atleast_1d(minima) + np.uint64(turn * 1_000_003 + size.bit_length()))


def _item_marks(shingles: np.ndarray) -> np.ndarray:
    """What a document must share with an item of these distinct shingles to be compared with it."""
    n = len(shingles)
    if n <= SHORT:
        return _marks(shingles[:n - math.ceil(CONTAINED * n) + 1], MINIMA, 0) if n else shingles
    return np.concatenate([_marks((shingles * f).min(), j, size_class(n)) for j, f in enumerate(_FACTORS)])


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, text) -> (item_id, size, shingles, marks); items without words have none"""
    for batch in pieces(batches, 1):
        found = words(batch.column(1))
        hashes, at = shingles(found, SHINGLE_WORDS)
        borders = np.searchsorted(found.text[at], np.arange(batch.num_rows + 1))
        sets = [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:])]
        marks = [_item_marks(s).view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([size_class(len(s)) for s in sets], pa.int64()),
            pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
            ["item_id", "size", "shingles", "marks"])


def _search(item_marks, item_shingles, sizes: list[int]):
    """(doc_id, text) -> (doc_id, marks, shingles) of documents that may hold an item"""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, shingled = item_marks.value, item_shingles.value
        for batch in pieces(batches, 1):
            found = words(batch.column(1))
            hashes, at = shingles(found, SHINGLE_WORDS)
            if not len(hashes):
                continue
            text = found.text[at]
            short = _marks(hashes, MINIMA, 0)
            hit = np.flatnonzero(may_hold(marked, short))
            seen_text, seen_mark = [text[hit]], [short[hit]]
            first = np.searchsorted(text, text)
            place = np.arange(len(text)) - first
            steps = np.flatnonzero(place % SMALLEST == 0)  # a document's windows start at its beginning
            owner, step = text[steps], place[steps] // SMALLEST
            for turn, factor in enumerate(_FACTORS if sizes else ()):
                low = np.minimum.reduceat(hashes * factor, steps)
                for size in sizes:
                    blocks = np.flatnonzero(step % (size // SMALLEST) == 0)
                    by_block = np.minimum.reduceat(low, blocks)
                    inside = owner[blocks]
                    windows = by_block.copy()  # each block with the next one of its document
                    same = inside[1:] == inside[:-1]
                    windows[:-1] = np.where(same, np.minimum(by_block[:-1], by_block[1:]), by_block[:-1])
                    marks = _marks(windows, turn, size)
                    hit = np.flatnonzero(may_hold(marked, marks))
                    seen_text.append(inside[hit])
                    seen_mark.append(marks[hit])
            seen_text, seen_mark = np.concatenate(seen_text), np.concatenate(seen_mark)
            held = np.flatnonzero(may_hold(shingled, hashes))
            held = held[np.isin(text[held], seen_text)]
            rows = np.unique(seen_text)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), _lists(rows, seen_text, seen_mark), _lists(rows, text[held], hashes[held])],
                ["doc_id", "marks", "held"])
    return search


def _lists(rows: np.ndarray, owner: np.ndarray, values: np.ndarray) -> pa.Array:
    """For each row its distinct values."""
    pairs = np.unique(np.rec.fromarrays([owner, values.view(np.int64)], names="o,v"))
    borders = np.append(np.searchsorted(pairs["o"], rows), len(pairs)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(np.ascontiguousarray(pairs["v"])))


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared): items of which a document holds
    at least 0.75 of the distinct five-word shingles.

    An item of fewer than five words is one shingle, which only a document of
    the same words has. Null, empty and blank texts hold nothing and are held by
    nothing. Repeated rows of either table give one pair; rows without an id are
    left out, as a pair could not name them.
    """
    checkpoint_root(docs.sparkSession)
    named = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("item_id is not null").distinct()
    kind = named.schema["item_id"].dataType.simpleString()
    listed = named.mapInArrow(_items, f"item_id {kind}, size long, shingles array<long>, marks array<long>").where("size(shingles) > 0").checkpoint()
    sizes = sorted(r.size for r in listed.select("size").where("size > 0").distinct().collect())  # one for each doubling
    marked = bitmap(listed.select(F.explode("marks").alias("key")))
    shingled = bitmap(listed.select(F.explode("shingles").alias("key")))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    kind = texts.schema["doc_id"].dataType.simpleString()
    seen = texts.mapInArrow(_search(marked, shingled, sizes), f"doc_id {kind}, marks array<long>, held array<long>").checkpoint()
    candidates = (seen.select("doc_id", "held", F.explode("marks").alias("mark"))
                  .join(listed.select("item_id", F.explode("marks").alias("mark")), "mark")
                  .select("doc_id", "held", "item_id").distinct())
    shared = F.size(F.array_intersect("held", "shingles")).cast("long")
    return (candidates.join(listed.select("item_id", "shingles"), "item_id")
            .select("doc_id", "item_id", F.size("shingles").cast("long").alias("n_shingles"), shared.alias("n_shared"))
            .where(F.col("n_shared") >= CONTAINED * F.col("n_shingles")).distinct())


def without_benchmark(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    own = f"held_{uuid.uuid4().hex}"
    found = contained_items(docs, items, doc_id, text=text).select(F.col("doc_id").alias(own)).distinct()
    return docs.join(found, docs[doc_id] == F.col(own), "left_anti")
