"""Language spans of mixed-language text.

Letters tell the script, and the script leaves only the languages that use it.
Among those each word gets a score per language from its runs of three bytes. The
labels of a text's words are the path with the best total score, where each
change of language costs a penalty (Viterbi), so a borrowed word does not break a
span and a real change of language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import pieces, with_fields
from contrail.llm.sampling import labelled_sample
from contrail.llm.words import text_bytes, words

UNKNOWN = "und"
#: Log-likelihood that a change of language has to win back.
SWITCH_PENALTY = 12.0
#: Part of a language's words from which a script counts as one of its own.
LEAST_SCRIPT_SHARE = 0.005

_CELLS = 1 << 16
_RARE = -1e6

#: First bytes of UTF-8 characters, by script: all others belong to the Latin one.
_SCRIPTS = {
    "Greek": (0xCD, 0xCF), "Cyrillic": (0xD0, 0xD4), "Armenian and Hebrew": (0xD5, 0xD7), "Arabic": (0xD8, 0xDF),
    "Indic and South-East Asian": (0xE0, 0xE1), "Kana and symbols": (0xE3, 0xE3), "Han": (0xE4, 0xE9), "Hangul": (0xEA, 0xED),
}
_SCRIPT = np.zeros(256, np.uint8)
for _number, (_first, _last) in enumerate(_SCRIPTS.values(), 1):
    _SCRIPT[_first:_last + 1] = _number

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[c for c in range(33, 127) if not chr(c).isalpha()]] = 32  # digits and punctuation say nothing
_FOLD[9:14] = 32


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray   # log probability by cell of three bytes and language
    scripts: np.ndarray  # whether a language uses a script


def _cells(data: np.ndarray) -> np.ndarray:
    """The cell of the three bytes around each byte."""
    folded = np.full(len(data) + 2, 32, np.uint32)
    folded[1:-1] = _FOLD[data]
    return ((folded[:-2] * np.uint32(40503) ^ folded[1:-1] * np.uint32(2654435761) ^ folded[2:] * np.uint32(2246822519))
            * np.uint32(3266489917)) >> np.uint32(16)


def fit(texts: Iterator[tuple[pa.Array, np.ndarray]]) -> Model:
    """Fit to (texts, their languages) in one process."""
    counts: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for column, languages in texts:
        data, borders = text_bytes(column)
        cells, found = _cells(data), words(column)
        by_word = np.maximum.reduceat(_SCRIPT[data], found.start) if len(found.start) else np.zeros(0, np.uint8)
        for language in np.unique(languages.astype(str)):
            own = languages == language
            count = np.bincount(cells[np.repeat(own, np.diff(borders))], minlength=_CELLS)
            counts[language] = counts.get(language, 0) + count
            scripts[language] = scripts.get(language, 0) + np.bincount(by_word[own[found.text]], minlength=len(_SCRIPTS) + 1)
    names = sorted(counts)
    if not names:
        return Model([], np.zeros((_CELLS, 0), np.float32), np.zeros((len(_SCRIPTS) + 1, 0), bool))
    table = np.stack([counts[n] for n in names], axis=1) + 0.5
    used = np.stack([scripts[n] for n in names], axis=1)
    return Model(names, np.log(table / table.sum(axis=0)).astype(np.float32), used >= np.maximum(LEAST_SCRIPT_SHARE * used.sum(axis=0), 1))


def best_path(scores: np.ndarray, first: np.ndarray, length: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The label of each word; text i has ``length[i]`` words from ``first[i]`` on.

    All texts take a step together, the longest first, so that those still
    running are always the leading ones.
    """
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    total = np.zeros((len(first), scores.shape[1]), np.float32)
    came = np.full(scores.shape, -1, np.int16)  # label before a change, else -1
    for step, n in enumerate(running):
        at, now = first[:n] + step, total[:n]
        if step:
            best = now.argmax(axis=1)
            changed = now[np.arange(n), best][:, None] - np.float32(penalty)
            came[at] = np.where(now < changed, best[:, None], -1)
            now = np.maximum(now, changed)
            now -= now.max(axis=1, keepdims=True)
        total[:n] = now + scores[at]
    labels = np.zeros(len(scores), np.int64)
    label = total.argmax(axis=1) if len(first) else np.zeros(0, np.int64)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = first[:n] + step
        labels[at] = label[:n]
        before = came[at, label[:n]]
        label[:n] = np.where(before >= 0, before, label[:n])
    return labels


def label_words(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(label, text, first byte, last border) of every word, bytes counted over all texts."""
    data, _ = text_bytes(column)
    found = words(column)
    if not len(found.start):
        return found.start, found.text, found.start, found.end
    scores = np.add.reduceat(model.scores[_cells(data)], np.stack([found.start, found.end], axis=1).ravel()[:-1] if found.end[-1] == len(data)
                             else np.stack([found.start, found.end], axis=1).ravel(), axis=0)[::2]
    script = np.maximum.reduceat(_SCRIPT[data], found.start)
    allowed = model.scripts[script]
    allowed[~allowed.any(axis=1)] = True  # a script that no language uses decides nothing
    scores = np.where(allowed, scores - scores.max(axis=1, keepdims=True), np.float32(_RARE))
    texts, first, length = np.unique(found.text, return_index=True, return_counts=True)
    return best_path(scores, first, length), found.text, found.start, found.end


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 4_000) -> Model:
    """Fit on about ``per_language`` rows at most of each language (documented bound; one task holds them)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit((b.column(0), b.column(1).to_numpy(zero_copy_only=False)) for b in pieces(batches, 0))
        yield pa.RecordBatch.from_arrays([pa.array([model.languages], pa.list_(pa.string())), pa.array([model.scores.tobytes()]),
                                          pa.array([model.scripts.tobytes()])], ["languages", "scores", "scripts"])

    ids = labelled_sample(labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")), "key", "lang", per_language)
    row = ids.select("text", "lang").repartition(1).mapInArrow(run, "languages array<string>, scores binary, scripts binary").first()
    if row is None:
        return fit(iter(()))
    n = len(row.languages)
    return Model(list(row.languages), np.frombuffer(row.scores, np.float32).reshape(-1, n), np.frombuffer(row.scripts, bool).reshape(-1, n))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` for each text.

    ``lang_spans`` lists (start, end, lang) in bytes of the UTF-8 text, from a
    span's first word to its last. ``lang_pred`` has the largest part of the
    text's words, by length, and ``lang_score`` is that part. A null text or one
    without a letter is ``und`` with score 0 and no spans. Input columns of these
    names are replaced; all rows and other columns stay.
    """
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def make():
        def run(column: pa.Array) -> list:
            data, borders = text_bytes(column)
            n, languages = len(column), len(model.languages)
            letters = np.add.reduceat(np.append((data >= 128) | (data >= 65) & (data <= 90) | (data >= 97) & (data <= 122), False).astype(np.int64),
                                      borders[:-1]) * (np.diff(borders) > 0)
            plain = np.add.reduceat(np.append((data >= 65) & (data <= 90) | (data >= 97) & (data <= 122), False).astype(np.int64), borders[:-1]) * (np.diff(borders) > 0)
            known = (letters > 0) & (languages > 0)
            for i in np.flatnonzero(known & (plain == 0)):
                known[i] = any(c.isalpha() for c in column[i].as_py())
            label, text, start, end = label_words(column, model) if languages else (np.zeros(0, np.int64),) * 4
            part = np.bincount(text * max(languages, 1) + label, end - start, n * max(languages, 1)).reshape(n, -1)
            best, total = part.argmax(axis=1), np.maximum(part.sum(axis=1), 1)
            score = np.where(known, part.max(axis=1) / total, 0.0)
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (label[1:] != label[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(text))[:len(first)] - 1
            kept = known[text[first]]
            first, last = first[kept], last[kept]
            owner = text[first]
            names = np.array([*model.languages, UNKNOWN], object)
            spans = pa.StructArray.from_arrays([pa.array((start[first] - borders[owner]).astype(np.int32)), pa.array((end[last] - borders[owner]).astype(np.int32)),
                                                pa.array(names[label[first]], pa.string())], fields=list(kind))
            edges = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
            return [pa.array(names[np.where(known, best, languages)], pa.string()), pa.array(score), pa.ListArray.from_arrays(edges, spans)]
        return run
    return with_fields(docs, text, "lang_pred string, lang_score double, lang_spans array<struct<start:int,end:int,lang:string>>", make)
