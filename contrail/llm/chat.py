"""Chat conversations as prefix trees of tokens.

Conversations that begin with the same turns are merged into a tree, in which each
shared turn stands once. A tree is emitted depth first as one token sequence. Each
token keeps the position it has in its own conversation, and each turn lists the
intervals of its ancestors, which with the turn itself are all that its tokens may
attend to. So one pass over a tree trains what separate passes over its conversations
would.

Sorting conversations by their turns brings shared beginnings together. A beginning
that very many share is cut into several trees, each with its own copy of it, so no
task holds more than its part of the sorted table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bpe import decoder, transducer

START, END = "<|im_start|>", "<|im_end|>"
#: Turns of this role are learned.
LEARNED = "assistant"
#: A tree takes no further conversation once it has so many tokens.
TREE_TOKENS = 16_384

_NODE = "struct<start:int,end:int,ancestors:array<struct<start:int,end:int>>>"
TREE = (f"token_ids array<int>, position_ids array<int>, learned array<struct<start:int,end:int>>, turns array<{_NODE}>, "
        "conversations array<struct<conv_id:{kind},turn:int>>")


def escape(text: str) -> str:
    """Text in which no control string can be read; ``unescape`` restores it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> str:
    """The template: what the tokens of a conversation spell."""
    return "".join(f"{START}{escape(role)}\n{escape(text)}{END}\n" for role, text in turns)


class _Tree:
    def __init__(self, encode: Callable[[str], list[int]], marks: tuple[int, int]) -> None:
        self.encode, self.marks = encode, marks
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.learned: list[tuple[int, int]] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # the last conversation's turns and their numbers

    def add(self, conv_id: Any, turns: list[tuple[str, str]]) -> None:
        same = 0
        while same < min(len(turns), len(self.path)) and turns[same] == self.path[same][0]:
            same += 1
        del self.path[same:]
        for role, text in turns[same:]:
            above = [self.turns[i] for _, i in self.path]
            start, position = len(self.tokens), sum(t["end"] - t["start"] for t in above)
            self.tokens += [self.marks[0], *self.encode(escape(role) + "\n")]
            body = len(self.tokens)
            self.tokens += self.encode(escape(text))
            if role == LEARNED:
                self.learned.append((body, len(self.tokens)))
            self.tokens += [self.marks[1], *self.encode("\n")]
            self.positions += range(position, position + len(self.tokens) - start)
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": len(self.tokens), "ancestors": [{"start": t["start"], "end": t["end"]} for t in above]})
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"token_ids": self.tokens, "position_ids": self.positions, "learned": [{"start": a, "end": b} for a, b in self.learned],
                "turns": self.turns, "conversations": self.conversations}


def _marks(ranks: bytes) -> tuple[int, int]:
    """Ids of the control strings: the first two that the vocabulary leaves free."""
    most = max(transducer(ranks).tokens)
    return most + 1, most + 2


def prefix_trees(messages: DataFrame, ranks: bytes, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per tree: ``token_ids`` and ``position_ids``; ``learned``, the token
    ranges that count for the loss; ``turns`` with their ranges and those of their
    ancestors; ``conversations`` with the last turn of each.

    Turns follow ``turn``, equal ones ``role`` and ``text``; repeated rows are repeated
    turns. A null role or text counts as empty. Rows without a conversation id form
    one conversation without an id.
    """
    said = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))))
    rows = (messages.groupBy(F.col(conv_id).alias("conv_id")).agg(said.alias("said"))
            .withColumn("path", F.transform("said", lambda t: F.xxhash64(t["role"], t["text"]))))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        tree = None
        for batch in batches:
            schema = schema or _schema(batch.schema.field("conv_id").type)
            for start in range(0, batch.num_rows, 200):
                done = []
                for row in batch.slice(start, 200).to_pylist():
                    turns = [(t["role"], t["text"]) for t in row["said"]]
                    if tree is None or len(tree.tokens) >= TREE_TOKENS or not tree.path or turns[0] != tree.path[0][0]:
                        if tree is not None:
                            done.append(tree.row())
                        tree = _Tree(transducer(ranks).encode, _marks(ranks))
                    tree.add(row["conv_id"], turns)
                yield pa.RecordBatch.from_pylist(done, schema)
        if tree is not None:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return (rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "said")
            .mapInArrow(build, TREE.format(kind=kind)))


def _schema(kind: pa.DataType) -> pa.Schema:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.schema([("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("learned", span),
                      ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ancestors", span)]))),
                      ("conversations", pa.list_(pa.struct([("conv_id", kind), ("turn", pa.int32())])))])


def conversations(trees: DataFrame, ranks: bytes) -> DataFrame:
    """(conv_id, turns, learned, formatted) read back from the trees' tokens.

    ``turns`` lists (role, text), ``learned`` is all text that counts for the loss
    and ``formatted`` what the conversation's tokens spell.
    """
    kind = trees.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell, (begin, finish) = decoder(ranks).to_bytes, _marks(ranks)
        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conversations").type.value_type.field("conv_id").type),
                                ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string()), ("formatted", pa.string())])
            for i in range(batch.num_rows):
                tree = batch.slice(i, 1).to_pylist()[0]
                tokens = np.array(tree["token_ids"], np.int64)
                mask = np.zeros(len(tokens), bool)
                for span in tree["learned"]:
                    mask[span["start"]:span["end"]] = True
                out, known = [], {}
                for conversation in tree["conversations"]:
                    last = tree["turns"][conversation["turn"]] if conversation["turn"] >= 0 else None
                    turns, learned, formatted = [], [], []
                    for span in [*last["ancestors"], last] if last else []:
                        at = span["start"]
                        if at not in known:
                            ids, counts = tokens[at:span["end"]], mask[at:span["end"]]
                            close = int(np.flatnonzero(ids == finish)[-1])
                            assert ids[0] == begin
                            inner = spell(ids[1:close].tolist()).decode()
                            role, _, text = inner.partition("\n")
                            known[at] = ({"role": unescape(role), "text": unescape(text)}, unescape(spell(ids[counts].tolist()).decode()),
                                         START + inner + END + spell(ids[close + 1:].tolist()).decode())
                        turn, counted, spelled = known[at]
                        turns.append(turn)
                        learned.append(counted)
                        formatted.append(spelled)
                    out.append({"conv_id": conversation["conv_id"], "turns": turns, "learned": "".join(learned), "formatted": "".join(formatted)})
                    if len(out) == 500:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                yield pa.RecordBatch.from_pylist(out, schema)

    return trees.mapInArrow(read, f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned string, formatted string")
