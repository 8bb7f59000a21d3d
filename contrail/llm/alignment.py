"""Which tokens of two tokenizers cover the same text, and how often they meet.

Both tokenizers cut the same bytes. An Arrow batch of documents becomes two flat
tables of tokens: lists are flattened, the parent indices name each token's
document, and segmented cumulative sums of token lengths give its end there. A
hash join on (document, end) finds the ends that both have, which cut the tokens
into groups. Between neighbouring ends of either kind lies one link: the token of
each side that covers these bytes.

Links are counted by document and id pair inside the tasks, and Spark adds the
counts up over the corpus. Each document's links then look up their pair's total.
The most frequent pairs, a bounded number, go to every task; only links of rarer
pairs are shuffled, so no frequent pair makes a large group.

A text that is null or empty, or that one of the tokenizers doesn't give back
byte for byte, has no tokens here.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bpe import SPLIT_PATTERN
from contrail.llm.rows import with_fields
from contrail.session import work_dir

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
#: Id pairs that go to every task at most; each takes some 40 bytes there.
FREQUENT_PAIRS = 500_000
PIECE_BYTES = 1_000_000

_FIELDS = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<struct<pair: long, n: long>>")


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two tokenizer files in ``folder``, by default the one named by TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (BYTE_VOCABULARY, PIECE_VOCABULARY):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the entries of a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _run_together(parts: pa.LargeBinaryArray, offsets: pa.Array, drop: int = 0) -> pa.Array:
    """Join neighbouring ``parts`` between ``offsets``, less the last ``drop`` bytes of each result.

    Parts lie one behind the other already, so only the places change where they begin.
    """
    _, places, data = parts.buffers()
    begins = np.frombuffer(places, np.int64)[offsets.to_numpy()]
    joined = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(begins), data])
    return pc.binary_slice(joined, 0, -drop) if drop else joined


class Tokens:
    """Encodes texts with one tokenizer and knows the bytes of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list], spelled: list[bytes], last: str) -> None:
        self.encode = encode
        self.spelled = pa.array(spelled, pa.large_binary())
        self.sizes = pa.array([len(token) for token in spelled], pa.int64())
        #: each id as text, before another token of its side and before the other side
        self.written = pa.array([f"{i}{mark}" for i in range(len(spelled)) for mark in (",", last)], pa.large_binary())

    def lists(self, texts: list[str]) -> pa.LargeListArray:
        ids = self.encode(texts)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        flat = np.concatenate([np.zeros(0, np.int32), *(np.asarray(i, np.int32) for i in ids)])
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(flat))

    def joined(self, lists: pa.LargeListArray) -> pa.Array:
        return _run_together(self.spelled.take(lists.flatten()), pc.subtract(lists.offsets, lists.offsets[0]))


#: White space that would fill the stack of the library's pattern matcher.
_LONG_SPACE = regex.compile(r"\s{1000,}+(?=\S)")


def _encode_any(encode: Callable[[str], list[int]], text: str) -> list[int]:
    """Encode a text with white space of any length.

    The pattern leaves the last character of white space to what follows, so the
    text may be cut there.
    """
    cuts = [0, *(found.end() - 1 for found in _LONG_SPACE.finditer(text)), len(text)]
    return encode(text) if len(cuts) == 2 else [i for start, end in zip(cuts, cuts[1:]) for i in encode(text[start:end])]


@lru_cache(maxsize=1)
def byte_tokens(vocabulary: bytes) -> Tokens:
    """The byte-level tokenizer, given a space before each text.

    Its ids are in the order of its merges, so they serve as ranks.
    """
    letters = byte_letters()
    entries = json.loads(vocabulary)
    special = {token["id"] for token in entries["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, entry)): i for entry, i in entries["model"]["vocab"].items() if i not in special}
    pattern = SPLIT_PATTERN.replace(r"|\s+(?!", r"|\s++$|\s+(?!")  # the same pieces, without a stack for a text's end
    encode = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return Tokens(lambda texts: [_encode_any(encode, " " + text) for text in texts], spelled, "|")


@lru_cache(maxsize=1)
def piece_tokens(model: bytes) -> Tokens:
    """The tokenizer of pieces, which puts a space before each text itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [bytes.fromhex(pieces.id_to_piece(i)[3:5]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(SPACE, " ").encode()
               for i in range(pieces.get_piece_size())]
    return Tokens(lambda texts: pieces.encode(texts, num_threads=1), spelled, ";")


def _ends(lists: pa.LargeListArray, tokens: Tokens, side: str) -> pa.Table:
    """A row for each token: its document and end in one key, and its id."""
    ids, parent = lists.flatten(), pc.list_parent_indices(lists)
    running = pc.cumulative_sum(tokens.sizes.take(ids))
    starts = pa.concat_arrays([pa.array([0], pa.int64()), running]).take(lists.offsets).take(parent)
    return pa.table({"key": pc.add(pc.shift_left(parent, 40), pc.subtract(running, starts)), side: ids})


def align(texts: pa.Array, a: Tokens, b: Tokens) -> list[pa.Array]:
    """For each text its tokens on both sides, groups, links, the groups' ids, and its links by id pair."""
    texts = texts.cast(pa.large_string()).fill_null("")
    values = texts.to_pylist()
    with_space = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())).cast(pa.large_binary())
    sides = [side.lists(values) for side in (a, b)]
    whole = pc.and_(pc.not_equal(texts, ""), pc.and_(*(pc.equal(side.joined(ids), with_space) for side, ids in zip((a, b), sides))))
    kept = pc.indices_nonzero(whole)
    of_a, of_b = (ids.take(kept) for ids in sides)

    links = _ends(of_a, a, "a").join(_ends(of_b, b, "b"), "key", join_type="full outer", use_threads=False).sort_by("key").combine_chunks()
    both = pc.and_(links["a"].is_valid(), links["b"].is_valid()).to_numpy()
    written = _written_groups(links, both, of_a, of_b, a, b)
    document = pc.shift_right(links["key"], 40)
    pair = pc.bit_wise_or(pc.shift_left(pc.fill_null_backward(links["a"]).cast(pa.int64()), 32), pc.fill_null_backward(links["b"]).cast(pa.int64()))
    counts = pa.table({"document": document, "pair": pair}).group_by(["document", "pair"], use_threads=False).aggregate(
        [([], "count_all")]).sort_by("document").combine_chunks()

    def per_document(of: np.ndarray) -> np.ndarray:  # rows before each document's first, and all of them
        return np.searchsorted(of, np.arange(len(kept) + 1))
    first_link, first_pair = per_document(document.to_numpy()), per_document(counts["document"].to_numpy())
    groups = np.concatenate([[0], np.cumsum(both)])[first_link]
    place = np.full(len(texts), -1)
    place[kept.to_numpy()] = np.arange(len(kept))
    place = pa.array(place, mask=place < 0)

    def number(values: pa.Array | np.ndarray) -> pa.Array:
        return pc.fill_null(pa.array(values).cast(pa.int64()).take(place), 0)
    pairs = pa.StructArray.from_arrays([counts["pair"].combine_chunks(), counts["count_all"].combine_chunks()], ["pair", "n"])
    return [number(pc.list_value_length(of_a)), number(pc.list_value_length(of_b)), number(np.diff(groups)), number(np.diff(first_link)),
            written.take(place).fill_null("").cast(pa.string()), pa.ListArray.from_arrays(pa.array(first_pair, pa.int32()), pairs).take(place)]


def _written_groups(links: pa.Table, both: np.ndarray, of_a: pa.LargeListArray, of_b: pa.LargeListArray, a: Tokens, b: Tokens) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    group = np.cumsum(both) - both
    in_a, in_b = (group[links[side].is_valid().to_numpy()] for side in ("a", "b"))
    parts = pa.concat_arrays([a.written, b.written])
    order = np.empty(len(in_a) + len(in_b), np.int64)
    for own, other, ids, side, shift in ((in_a, in_b, of_a, "left", 0), (in_b, in_a, of_b, "right", len(a.written))):
        last = np.append(own[1:] != own[:-1], True)[:len(own)]
        order[np.arange(len(own)) + np.searchsorted(other, own, side)] = 2 * ids.flatten().to_numpy().astype(np.int64) + last + shift
    offsets = pc.add(pc.subtract(of_a.offsets, of_a.offsets[0]), pc.subtract(of_b.offsets, of_b.offsets[0]))
    return _run_together(parts.take(pa.array(order)), offsets, drop=1).cast(pa.large_string())


def aligned(docs: DataFrame, vocabularies: tuple[bytes, bytes], text: str = "text") -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``pairs`` to each document.

    ``groups`` lists the ids of both sides as text (``a1,a2|b1;a3|b2,b3``), ``pairs``
    how many links each id pair has; ``a`` is the byte-level tokenizer. A pair's
    number is ``a * 2**32 + b``. Input columns of these names are replaced.
    """
    return with_fields(docs, text, _FIELDS, lambda: lambda texts: align(texts, byte_tokens(vocabularies[0]), piece_tokens(vocabularies[1])), PIECE_BYTES)


def with_link_totals(documents: DataFrame) -> DataFrame:
    """Add to the results of ``aligned`` how common each document's links are in all of them.

    ``count_sum`` adds up, over a document's links, how many links of all documents
    have the same id pair; ``n_best`` counts the links whose pair is the most
    common one of its ``b`` id, ties included. ``pairs`` goes. Repeated rows are
    documents of their own. Other columns stay.
    """
    spark, folder = documents.sparkSession, work_dir(documents.sparkSession, "alignment")
    row = f"row_{uuid.uuid4().hex}"
    documents.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    links = documents.select(row, F.inline("pairs"))

    counts = links.groupBy("pair").agg(F.sum("n").alias("total"))
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = counts.groupBy(b.alias("b")).agg(F.max("total").alias("best"))  # at most one row for each id of b
    counts.join(F.broadcast(best), b == F.col("b")).select(
        "pair", "total", (F.col("total") == F.col("best")).alias("best")).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")

    least, rarer = 1, False  # pairs with at least so many links are sent to every task
    sizes = counts.groupBy(F.floor(F.log2("total")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    for at, size in enumerate(sizes):
        if sum(s["count"] for s in sizes[:at + 1]) > FREQUENT_PAIRS:
            least, rarer = 2 << size["power"], True
            break
    sums = [F.sum(F.col("n") * F.col("total")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best")]
    frequent = F.broadcast(counts.where(F.col("total") >= least))
    found = links.join(frequent, "pair").groupBy(row).agg(*sums)
    if rarer:
        rest = links.join(frequent, "pair", "left_anti").join(counts.where(F.col("total") < least), "pair").groupBy(row).agg(*sums)
        found = found.unionByName(rest).groupBy(row).agg(*(F.sum(name).alias(name) for name in ("count_sum", "n_best")))
    return documents.drop("pairs", "count_sum", "n_best").join(found, row, "left").fillna(0, ["count_sum", "n_best"]).drop(row)
