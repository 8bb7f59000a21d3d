"""Exact removal of byte strings that occur more than once in a corpus.

The suffixes of all texts are sorted into buckets by their first bytes, and
buckets are refined: suffixes of one bucket are told apart by the buckets of the
suffixes some bytes later, which doubles the length that a bucket vouches for.
Refinements are reused for the next ones, up to the wanted length. A bucket's identifier
is a 64-bit hash of those it was made from, not a rank, so tasks name buckets
alike without a global sort, and only counts of equal identifiers are shuffled.

Not every suffix takes part at first. Of each string of that length only the suffix
inside it with the smallest bucket counts, which is the same one wherever the
string stands. Neighbouring strings mostly share it; they are one segment.

1. Segments alone in their bucket hold no repeated string: most text ends here.
2. If all segments of a bucket are equal, every string in them is repeated.
3. Else one segment of each kind is cut into strips, and strips are refined in the
   same way, at last down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bitmap import bitmap, may_hold
from contrail.llm.rows import pieces
from contrail.llm.words import mix, text_bytes
from contrail.session import checkpoint_root

LENGTH = 400  # bytes of a string, unless a caller wants another length
FIRST = 32   # bytes of the first buckets
LONGEST = FIRST + 510  # a segment's place has nine bits for its strings
STRIP = 16   # neighbouring strings refined together
AT_ONCE = 200_000  # bytes whose buckets are computed at once; they fit the processor's cache

_CODEC = pa.Codec("zstd", 1)
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xE7037ED1A0B428DB)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def refine(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings: a suffix's bucket with that of the suffix ``offset`` later."""
    n = max(len(bucket) - offset, 0)
    out, other = bucket[:n] * _A, bucket[offset:offset + n] * _B
    out += other
    out ^= np.right_shift(out, np.uint64(29), out=other)
    return out


def buckets(data: np.ndarray, length: int, inner: int = FIRST) -> dict[int, np.ndarray]:
    """The bucket of the string at every position, by length: FIRST, ``inner`` (a power of two) and ``length``."""
    out, size = {1: _BYTE[data]}, 1
    while 2 * size <= length:
        shorter = out[size] if size in (FIRST, inner) else out.pop(size)
        out[2 * size] = refine(shorter, size)
        size *= 2
    if size < length:
        out[length] = refine(out[size], length - size)
    return out


def chosen(first: np.ndarray, length: int) -> np.ndarray:
    """For the string at each position, the suffix in it with the smallest first bucket (then the leftmost)."""
    window = length - FIRST + 1
    low = (first & ~np.uint64(0xFFFFFFFF)) | np.arange(len(first), dtype=np.uint64)
    size = 1
    while 2 * size <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (window - size)], low[window - size:])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _joined(ids: np.ndarray, first: np.ndarray, last: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """One bucket for all strings from ``first`` to ``last``, seen from a suffix ``offset`` bytes on."""
    return mix(ids[first] * _A + ids[last] * _B + offset.astype(np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def _segments(shared: Broadcast | None, length: int):
    """(row, bytes) -> (bucket, kind, row, place) for each segment, or for those in buckets that may be shared.

    Equal segments are of one kind. ``place`` packs where a segment starts, its
    number of strings and the offset of the suffix they share.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1, AT_ONCE):
            data, borders = text_bytes(batch.column(1))
            if len(data) < length:
                continue
            ids = buckets(data, length)
            lead = chosen(ids[FIRST], length)
            n = len(lead)
            text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
            whole = text[:n] == text[length - 1:]
            new = np.ones(n, bool)
            new[1:] = (lead[1:] != lead[:-1]) | (whole[1:] != whole[:-1]) | (text[1:n] != text[:n - 1])
            start = np.flatnonzero(new)
            last = np.append(start[1:], n) - 1
            kept = whole[start]
            bucket = mix(ids[FIRST][lead[start]])
            if shared is not None:
                kept &= may_hold(shared.value, bucket)
            start, last, bucket = start[kept], last[kept], bucket[kept]
            at = lead[start] - start
            place = (start - borders[text[start]]) << 18 | (last - start + 1) << 9 | at
            yield pa.RecordBatch.from_arrays([_signed(bucket), _signed(_joined(ids[length], start, last, at)), batch.column(0).take(pa.array(text[start])),
                                              pa.array(place)], ["bucket", "kind", "row", "place"])
    return cut


def _cut_out(length: int):
    """(packed bytes, wanted: list of (kind, place, many)) -> (kind, lead, many, bytes) for each"""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0, AT_ONCE):
            data, borders = text_bytes(pa.array([_unpack(x.as_py()) for x in batch.column(0)], pa.binary()))
            wanted = batch.column(1)
            text = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            rows = wanted.flatten()
            place = rows.field("place").to_numpy()
            begin = borders[text] + (place >> 18)
            end = begin + (place >> 9 & 511) + length - 1
            raw = data.tobytes()
            strings = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([rows.field("kind"), pa.array((place & 511).astype(np.int32)), rows.field("many"), pa.array(strings, pa.binary())],
                                             ["kind", "lead", "many", "bytes"])
    return cut


def _rows_in(rows: Broadcast):
    """(row, bytes, ...): the rows that may be in the bitmap, with packed bytes."""
    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            batch = batch.filter(pa.array(may_hold(rows.value, batch.column(0).to_numpy().view(np.uint64))))
            packed = pa.array([_pack(data.as_buffer()) for data in batch.column(1)], pa.binary())
            yield batch.set_column(1, "bytes", packed)
    return filtered


def _pack(data: pa.Buffer) -> bytes:
    """Compressed bytes behind their size; texts shrink more than a shuffle's own codec makes them."""
    return data.size.to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def _unpack(packed: bytes) -> bytes:
    return _CODEC.decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def _strips(step: int, length: int):
    """(kind, lead, many, bytes[, strips]) -> (kind, many, part, core, whole) for strips of ``step`` strings.

    Strips are counted back from the suffix that all strings of a segment share,
    so that equal strings fall into equal strips. ``core`` is what all strings of
    the strip have in common, ``whole`` all that the segment has of the strip.
    """
    common = length - step + 1
    inner = 1 << common.bit_length() - 1  # two strings of this length cover the core

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 3, AT_ONCE):
            data, borders = text_bytes(batch.column(3))
            ids = buckets(data, length, inner)
            lead = batch.column(1).to_numpy().astype(np.int64)
            size = np.diff(borders) - length + 1
            text = np.repeat(np.arange(len(size)), size)
            start = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + borders[text]
            back = lead[text] - (start - borders[text])  # bytes from a string's start to the shared suffix
            part = back // step
            if batch.num_columns > 4:
                listed = batch.column(4)
                wanted = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy()) * 100_000 + listed.flatten().to_numpy()
                kept = np.isin(text * 100_000 + back // STRIP, wanted)
                text, start, part = text[kept], start[kept], part[kept]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (part[1:] != part[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(text)) - 1
            text, part, first, last = text[first], part[first], start[first], start[last]
            # the strings of a strip start at most step - 1 bytes apart and all hold [latest, earliest + length)
            latest = borders[text] + lead[text] - part * step
            core = mix(ids[inner][latest] * _A + ids[inner][latest + common - inner] * _B + part.astype(np.uint64))
            whole = _joined(ids[length], first, last, part * 1000 + latest - first)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), batch.column(2).take(pa.array(text)), pa.array(part.astype(np.int32)),
                _signed(core), _signed(whole), pa.array((first - borders[text]).astype(np.int32)),
                pa.array((last - first + 1).astype(np.int32))], ["kind", "many", "part", "core", "whole", "first", "size"])
    return cut


_STRIPS = "kind long, many boolean, part int, core long, whole long, first int, size int"


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, spans) with spans that touch or overlap made one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column(1)
        spans, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        order = np.lexsort((spans, owner))
        spans, owner = spans[order], owner[order]
        begin = spans >> 32
        apart = owner << 33  # no span reaches into the next list
        end = np.maximum.accumulate(apart + begin + (spans & 0xFFFFFFFF))
        new = np.ones(len(spans), bool)
        new[1:] = (owner[1:] != owner[:-1]) | ((apart + begin)[1:] > end[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(spans)) - 1
        runs = (begin[first] << 32) + end[last] - apart[first] - begin[first]
        borders = np.searchsorted(owner[first], np.arange(len(lists) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(borders), pa.array(runs))], batch.schema.names)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, spans) for texts (row long, bytes binary): where repeated strings of ``length`` bytes start.

    Each span is a start times 2**32 plus a size: at so many positions from the
    start stands a string that also stands elsewhere. Rows without any are left out.
    """
    if not FIRST + STRIP <= length <= LONGEST:
        raise ValueError(f"length must be from {FIRST + STRIP} to {LONGEST} bytes, not {length}")
    checkpoint_root(texts.sparkSession)
    columns = "bucket long, kind long, row long, place long"
    shared = (texts.mapInArrow(_segments(None, length), columns).groupBy("bucket")
              .agg(F.count("*").alias("n"), (F.min("kind") != F.max("kind")).alias("mixed")).where("n > 1").select("bucket", "mixed").checkpoint())
    repeated = (texts.mapInArrow(_segments(bitmap(shared.select("bucket")), length), columns).join(shared, "bucket")
                .select("kind", "row", "place", "mixed").checkpoint())
    order = F.xxhash64("row", "place")
    kinds = (repeated.where("mixed").groupBy("kind")
             .agg(*(F.max_by(c, order).alias(c) for c in ("row", "place")), (F.count("*") > 1).alias("many")))
    wanted = kinds.groupBy("row").agg(F.collect_list(F.struct("kind", "place", "many")).alias("wanted")).checkpoint()
    strings = (texts.mapInArrow(_rows_in(bitmap(wanted.select("row"))), "row long, bytes binary").join(wanted, "row").select("bytes", "wanted")
               .mapInArrow(_cut_out(length), "kind long, lead int, many boolean, bytes binary").checkpoint())
    strips = _told_apart(strings.mapInArrow(_strips(STRIP, length), _STRIPS)).checkpoint()
    open_strips = strips.where("open").groupBy("kind").agg(F.collect_set("part").alias("parts"))
    single = _told_apart(strings.join(open_strips, "kind").select("kind", "lead", "many", "bytes", "parts").mapInArrow(_strips(1, length), _STRIPS))
    found = strips.where("twice").select("kind", "first", "size").union(single.where("twice").select("kind", "first", "size"))
    inside = found.groupBy("kind").agg(F.collect_list(F.expr("shiftleft(cast(first AS long), 32) + size")).alias("inside")).mapInArrow(_merged, "kind long, inside array<long>").checkpoint()
    start = "shiftleft(shiftright(place, 18), 32)"
    equal = repeated.where("not mixed").select("row", F.expr(f"{start} + (shiftright(place, 9) & 511)").alias("span"))
    partly = repeated.where("mixed").join(inside, "kind").select("row", F.expr(start).alias("start"), F.explode("inside").alias("span")).select(
        "row", (F.col("start") + F.col("span")).alias("span"))
    return equal.union(partly).groupBy("row").agg(F.collect_list("span").alias("spans")).mapInArrow(_merged, "row long, spans array<long>")


def _told_apart(strips: DataFrame) -> DataFrame:
    """Adds ``twice``: the whole strip is repeated; ``open``: its strings must be looked at one by one.

    A strip with a core of its own holds nothing repeated. One of a kind that
    stands in several places is repeated as it is.
    """
    wholes = strips.groupBy("core", "whole").agg((F.count("*") > 1).alias("several"), F.max("many").alias("many"))
    cores = wholes.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    marked = wholes.select("core", "whole", (F.col("several") | F.col("many")).alias("twice")).join(cores, "core")
    return (strips.drop("many").join(marked, ["core", "whole"])
            .select("kind", "part", "first", "size", "twice", (F.col("mixed")).alias("open")))


def _result(doc: pa.Array, kept: list[bytes], removed: list[int], runs: list[int], as_text: bool) -> pa.RecordBatch:
    size = [len(k) + r for k, r in zip(kept, removed)]
    column = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
    return pa.RecordBatch.from_arrays([doc, pa.array(size, pa.int64()), column, pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["doc", "n_bytes", "kept", "n_removed", "n_spans"])


def _untouched(rows: Broadcast, as_text: bool):
    """(row, bytes, doc) -> results of the texts that are not in the bitmap"""
    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            batch = batch.filter(pa.array(~may_hold(rows.value, batch.column(0).to_numpy().view(np.uint64))))
            nothing = [0] * batch.num_rows
            yield _result(batch.column(2), batch.column(1).to_pylist(), nothing, nothing, as_text)
    return pass_on


def _kept(as_text: bool, length: int):
    """(packed bytes, spans, doc) -> results of texts with spans to remove"""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0):
            kept, removed, runs = [], [], []
            for data, spans in zip(batch.column(0), batch.column(1)):
                data, count, number = _unpack(data.as_py()), 0, 0
                if spans.is_valid and len(spans):
                    packed = spans.values.to_numpy()
                    start, size = packed >> 32, packed & 0xFFFFFFFF
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + length - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    count, number = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                kept.append(data)
                removed.append(count)
                runs.append(number)
            yield _result(batch.column(2), kept, removed, runs, as_text)
    return remove


def without_repeats(docs: DataFrame, text: str = "text", as_text: bool = False, length: int = LENGTH) -> DataFrame:
    """(doc, n_bytes, kept, n_removed, n_spans) for each row of ``docs``.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else, in
    the same or another text, is removed; strings are judged on the input, and
    what remains is joined in ``kept``: bytes, which a cut inside a character can
    leave incomplete, or with ``as_text`` a string without such characters. ``doc`` is a struct of the row's other columns, so no name
    can clash. A null text counts as empty. Repeated rows repeat each other's
    text, so all strings of that length go from each of them.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    texts = docs.select(others.alias("doc"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("bytes"))
    texts = texts.withColumn("row", F.xxhash64("doc", "bytes"))
    spans = repeated_spans(texts.select("row", "bytes").where(F.length("bytes") >= length), length).checkpoint()
    touched = bitmap(spans.select("row"))
    texts = texts.select("row", "bytes", "doc")
    kind = f"doc {texts.schema['doc'].dataType.simpleString()}, n_bytes long, kept {'string' if as_text else 'binary'}, n_removed long, n_spans long"
    # texts that keep every byte need no shuffle
    whole = texts.mapInArrow(_untouched(touched, as_text), kind)
    cut = texts.mapInArrow(_rows_in(touched), texts.schema).join(spans, "row", "left")
    return cut.select("bytes", "spans", "doc").mapInArrow(_kept(as_text, length), kind).union(whole)
