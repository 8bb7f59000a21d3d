"""Byte-level BPE as a finite-state transducer, and its streaming inverse.

Merge rules say how a finished piece of text is tokenised, but not what to do
byte by byte. The transducer does: its state holds, for every position at which
a later token may still begin, the bytes read since then and the tokens that
lead there. Two facts make this finite and exact. The tokens of a prefix that
ends at a token boundary are a prefix of the piece's tokens, and a sequence is
the one the merges give if each neighbouring pair is. So one byte extends the
open positions, exactly one of them yields the tokens up to the new position,
and whatever all open positions agree on is emitted. No position stays open for
longer than the longest token, which bounds the look-ahead.

States and their transitions are built when a text first needs them and are
then dictionary look-ups. Once there is a fixed number of states, which are by
then the common ones, the rest of a piece that needs another one is run through
its open positions without building any.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from contrail.llm.rows import map_column, with_fields

#: How this vocabulary family cuts a text into the pieces that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

_split = regex.compile(SPLIT_PATTERN).findall
# The same split for texts in common Latin letters, where the faster module's
# classes agree with the pattern's.
_UNCOMMON = re.compile("[^\t-\r -\x7e\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")
_split_common = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall

_ITEMS, _TAIL = -1, -2  # keys of a state beside its byte transitions
_NO_TOKEN = -1
_NEVER = 1 << 60
_BYTES = [bytes((i,)) for i in range(256)]


def read_ranks(path: str | None = None) -> bytes:
    """The lines of a rank file (base64 token, rank), given its path or its folder.

    Without a path the folder named by TOKENIZER_DIR is used. The bytes travel to
    the tasks with the function that needs them, so only this process reads the file.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, RANKS_FILE) if os.path.isdir(path) else path, "rb") as lines:
        return lines.read()


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def transducer(lines: bytes) -> Transducer:
    """One per process, so that a worker's later tasks find the states it has built."""
    return Transducer(parse_ranks(lines))


@lru_cache(maxsize=1)
def decoder(lines: bytes) -> Decoder:
    return Decoder(parse_ranks(lines))


class _Pieces(dict):
    """Packed ids of recent pieces; a new piece runs through the transducer.

    When half of the ``most`` entries are new, they become the older half, and
    those that were it leave. A piece found there counts as new again.
    """

    def __init__(self, encode_piece: Callable[[bytes], list[int]], most: int) -> None:
        self.encode_piece, self.half, self.older = encode_piece, most // 2, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.encode_piece(piece.encode())
            packed = _pack(len(ids))(*ids)
        if len(piece) <= 64:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=256)
def _pack(count: int) -> Callable[..., bytes]:
    return struct.Struct(f"<{count}I").pack


class Transducer:
    """Encodes text with the given ranks; gives what applying the merges gives.

    Ranks must be in the order in which the merges were learned, so that a token
    ranks after its parts.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 50_000, max_pieces: int = 300_000,
                 max_neighbours: int = 800_000) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.open_prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.max_states, self.max_neighbours = max_states, max_neighbours
        self.edges: dict[int, tuple[list, list]] = {}
        self.pieces = _Pieces(self.encode_piece, max_pieces)
        self.states: dict[tuple, dict] = {}
        self.neighbours: dict[int, bool] = {}
        self.start = self._state(((b"", (_NO_TOKEN,)),))

    def _state(self, items: tuple) -> dict:
        """The state with these open positions: (bytes since, tokens up to there).

        The first token of each path is the last one emitted; the position
        reached last comes last.
        """
        state = self.states.get(items)
        if state is None:
            state = {_ITEMS: items, _TAIL: items[-1][1][1:]}
            if len(self.states) < self.max_states:
                self.states[items] = state
        return state

    def _edges(self, token: int) -> tuple[list, list]:
        """What stands at the left and at the right edge of a token while merges
        build it: (part, rank of the merge that swallows it), the whole last.
        """
        known = self.edges.get(token)
        if known is None:
            word = self.tokens[token]
            parts, left, right = [word[i:i + 1] for i in range(len(word))], [], []
            while len(parts) > 1:
                ranked = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                best = min(ranked)
                if best == _NEVER:
                    break
                i = ranked.index(best)
                if i == 0:
                    left.append((parts[0], best))
                if i == len(parts) - 2:
                    right.append((parts[-1], best))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            left.append((parts[0], _NEVER))
            right.append((parts[-1], _NEVER))
            known = self.edges[token] = left, right
        return known

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merges leave these two tokens side by side.

        They do unless, at some rank, the parts then at their common border
        merge with each other. At equal rank the merge further left goes first.
        """
        known = self.neighbours.get(before << 32 | token)
        if known is None:
            left, known = self._edges(token)[0], True
            if before == _NO_TOKEN:
                known = left[-1][0] == self.tokens[token]
            else:
                for a, a_ends in self._edges(before)[1]:
                    for b, b_ends in left:
                        rank = self.ranks.get(a + b, _NEVER)
                        if rank < a_ends and rank <= b_ends and rank != _NEVER:
                            known = False
            if len(self.neighbours) < self.max_neighbours:
                self.neighbours[before << 32 | token] = known
        return known

    def _step(self, state: dict, byte: int) -> tuple[dict, tuple[int, ...]]:
        """Build the transition: the next state and the tokens now certain."""
        items, reached, added = [], None, _BYTES[byte]
        ranks, neighbours, open_prefixes = self.ranks, self.neighbours, self.open_prefixes
        for since, path in state[_ITEMS]:
            since += added
            if reached is None:
                token = ranks.get(since)
                if token is not None:
                    before = path[-1]
                    fits = neighbours.get(before << 32 | token)
                    if self._may_follow(before, token) if fits is None else fits:
                        reached = (*path, token)
            if since in open_prefixes:
                items.append((since, path))
        agreed = len(reached) - 1
        for _, path in items:
            if agreed == 0:
                break
            if path[:agreed + 1] != reached[:agreed + 1]:
                same, most = 0, min(agreed, len(path) - 1)
                while same < most and path[same + 1] == reached[same + 1]:
                    same += 1
                agreed = same
        items.append((b"", reached))
        if agreed:
            items = [(since, path[agreed:]) for since, path in items]
        step = state[byte] = self._state(tuple(items)), reached[1:agreed + 1]
        return step

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        state, out = self.start, []
        for at, byte in enumerate(piece):
            step = state.get(byte)
            if step is None:
                if len(self.states) >= self.max_states:
                    return out + self._run_on(state, piece, at)
                step = self._step(state, byte)
            state, emitted = step
            if emitted:
                out += emitted
        out += state[_TAIL]
        return out

    def _run_on(self, state: dict, piece: bytes, at: int) -> list[int]:
        """The tokens still to come, from this state on, for the rest of a piece.

        This follows the open positions as the transitions would, but keeps only
        the token that ends at each later position and where it begins, as a
        state that isn't stored serves no other piece.
        """
        ranks, open_prefixes, neighbours = self.ranks, self.open_prefixes, self.neighbours
        paths = {at - len(since): path for since, path in state[_ITEMS]}
        last, begins = {position: path[-1] for position, path in paths.items()}, {}
        for i in (*paths, *range(at + 1, len(piece))):
            before = last[i]
            for j in range(max(i, at) + 1, len(piece) + 1):
                part = piece[i:j]
                if j not in last:
                    token = ranks.get(part)
                    if token is not None:
                        fits = neighbours.get(before << 32 | token)
                        if self._may_follow(before, token) if fits is None else fits:
                            last[j], begins[j] = token, i
                if part not in open_prefixes:
                    break
        tokens, position = [], len(piece)
        while position not in paths:
            tokens.append(last[position])
            position = begins[position]
        return [*paths[position][1:], *reversed(tokens)]

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        split = _split if _UNCOMMON.search(text) else _split_common
        return b"".join(map(self.pieces.__getitem__, split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()


class Utf8Stream:
    """Turns bytes that arrive in any cuts into text without splitting a character.

    The state is the unfinished character at the end of what has arrived: its
    bytes so far, and from its first byte how many it needs.
    """

    def __init__(self) -> None:
        self.pending = b""

    def feed(self, data: bytes) -> str:
        data = self.pending + data
        cut = len(data)
        for back in range(1, min(4, len(data) + 1)):
            byte = data[-back]
            if byte & 0xC0 != 0x80:  # a first byte: does its character end here?
                needs = 1 if byte < 0xC0 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                cut -= back if needs > back else 0
                break
        self.pending = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.pending = self.pending, b""
        return rest.decode("utf-8", "replace")


class Decoder:
    """Ids back to bytes, or to text as they arrive."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def to_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def stream(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of each block of ids as it arrives; a character cut by the
        end of a block comes with the next one.
        """
        utf8 = Utf8Stream()
        for ids in blocks:
            yield utf8.feed(self.to_bytes(ids))
        yield utf8.close()

    def decode_packed(self, packed: bytes, block: int = 4096) -> str:
        ids = np.frombuffer(packed, "<u4")
        return "".join(self.stream(ids[i:i + block].tolist() for i in range(0, len(ids), block)))


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``: each text's token ids, packed as little-endian unsigned
    32-bit integers.

    A null or empty text has no tokens. Special tokens have no meaning here:
    their strings are ordinary text. An input column named ``into`` is replaced;
    rows, repeated ones too, and all other columns stay as they are.
    """
    return map_column(docs, text, into, "binary", lambda: _or_empty(transducer(ranks).encode_packed, b""))


def decode_documents(docs: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the text that packed token ids stand for (null: empty)."""
    return map_column(docs, ids, into, "string", lambda: _or_empty(decoder(ranks).decode_packed, ""))


def round_trip(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, as ``encode_documents`` and
    ``decode_documents`` do one after the other, with one Python process a task.
    """
    def make() -> Callable:
        encode, decode = _or_empty(transducer(ranks).encode_packed, b""), _or_empty(decoder(ranks).decode_packed, "")

        def run(column: pa.Array) -> list:
            ids = [encode(value.as_py()) for value in column]
            return [pa.array(ids, pa.binary()), pa.array([decode(i) for i in ids], pa.string())]
        return run
    return with_fields(docs, text, "token_ids binary, decoded string", make, 300_000)


def _or_empty(convert: Callable, empty: bytes | str) -> Callable:
    return lambda value: convert(value) if value else empty
