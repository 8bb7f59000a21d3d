"""Toxic documents by multiple-instance learning.

Labels say which documents are toxic, not where. A document is a bag of
sentences, and it is toxic if any of them is: 1 - (1 - leak) * product of
(1 - p(sentence)), a noisy-or. Fitting this to document labels teaches the
sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import fields_of, pieces, with_fields
from contrail.llm.sampling import labelled_sample
from contrail.llm.words import Words, mix, prefix_hashes, span_hashes, text_bytes, words

#: A word is evidence if it stands in so many different sentences of toxic documents ...
LEAST_SENTENCES = 8
#: ... and so many times more often there than in other documents.
LEAST_RATIO = 8.0
#: Words whose first characters are alike count as one, whatever their endings.
STEM_CHARACTERS = 6

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
#: Bytes of a character by its first one.
_LENGTH = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True


#: First and last characters of the scripts that are written without spaces: Thai and Lao, Burmese, Khmer, kana, ideographs.
_UNSPACED = [("\u0e00", "\u0eff"), ("\u1000", "\u109f"), ("\u1780", "\u17ff"), ("\u3040", "\u30ff"), ("\u3400", "\u9fff"), ("\uf900", "\ufaff"), ("\U00020000", "\U0003ffff")]
#: Full stop, exclamation and question mark of East Asian texts.
_WIDE_STOPS = "\u3002\uff01\uff1f"


class Model(NamedTuple):
    words: np.ndarray    # hashes, ascending
    weights: np.ndarray  # one for each word
    bias: float          # of a sentence that holds any of them
    leak: float          # probability of a text without any such sentence


class Sentences(NamedTuple):
    word: np.ndarray      # hash of each word's beginning, without punctuation around it
    sentence: np.ndarray  # its sentence, counted over all texts
    text: np.ndarray      # the text of each sentence
    start: np.ndarray     # first and last border in bytes, over all texts
    end: np.ndarray


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """The first three bytes of each character as a number, which orders characters as their code points do."""
    code = np.zeros(len(lead), np.int32)
    for i in range(3):
        code = code << 8 | data[np.minimum(lead + i, len(data) - 1)]
    return code


def _as_number(character: str) -> int:
    return int.from_bytes(character.encode()[:3], "big")


def _units(data: np.ndarray, found: Words, wide: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of each word; where a script has no spaces, of each pair of neighbouring characters."""
    alone = np.zeros(len(wide), bool)
    for first, last in _UNSPACED:
        alone |= (code >= _as_number(first)) & (code <= _as_number(last))
    if not alone.any():
        return found.start, found.end, found.text
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    unspaced = np.zeros(len(lead), bool)
    unspaced[np.searchsorted(lead, wide[alone])] = True
    word = np.searchsorted(found.start, lead, side="right") - 1
    split = np.zeros(len(found.start), bool)
    split[word[unspaced]] = True
    inside = np.flatnonzero((word >= 0) & split[word] & (lead < found.end[word]))
    start, end, word, unspaced = lead[inside], np.append(lead[1:], len(data))[inside], word[inside], unspaced[inside]
    same = (word[1:] == word[:-1]) & (unspaced[1:] == unspaced[:-1])  # as the next character
    first, last = np.flatnonzero(np.append(True, ~same)), np.flatnonzero(np.append(~same, True))
    runs = ~unspaced[first] | (first == last)
    pairs = np.flatnonzero(same & unspaced[1:])
    starts = np.concatenate([found.start[~split], start[first[runs]], start[pairs]])
    ends = np.concatenate([found.end[~split], end[last[runs]], end[pairs + 1]])
    texts = np.concatenate([found.text[~split], found.text[word[first[runs]]], found.text[word[pairs]]])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], texts[order]


def sentences(column: pa.Array) -> Sentences:
    """Words by sentence; one ends with a full stop, question or exclamation mark or with the line."""
    data, _ = text_bytes(column)
    found = words(column)
    if not len(found.start):
        none = np.zeros(0, np.int64)
        return Sentences(found.hashes, none, none, none, none)
    wide = np.flatnonzero(data >= 0xE0)  # characters of three bytes or more
    code = _code_points(data, wide)
    whole_start, whole_end, text = _units(data, found, wide, code)
    start, end = whole_start.copy(), whole_end.copy()
    for _ in range(3):
        end -= (end - start > 1) & _PUNCTUATION[data[end - 1]]
        start += (end - start > 1) & _PUNCTUATION[data[start]]
    breaks = data == 10
    breaks[wide[np.isin(code, [_as_number(c) for c in _WIDE_STOPS])]] = True
    lines = np.cumsum(breaks)
    new = np.ones(len(start), bool)
    new[1:] = (text[1:] != text[:-1]) | _STOP[data[whole_end[:-1] - 1]] | (lines[whole_start[1:]] != lines[whole_start[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    cut = start
    for _ in range(STEM_CHARACTERS):
        cut = np.minimum(cut + _LENGTH[data[np.minimum(cut, len(data) - 1)]], len(data))
    end = np.minimum(end, cut)
    return Sentences(span_hashes(prefix_hashes(data), start, end), np.cumsum(new) - 1, text[first], whole_start[first], whole_end[last])


def fit(texts: Iterator[tuple[pa.Array, np.ndarray]]) -> Model:
    """Fit to (texts, labels 0 or 1) in one process.

    Copied sentences count once when words are chosen, so that a group of copied
    documents can't turn its own words into evidence.
    """
    found, documents, labels = [], 0, []
    for column, toxic in texts:
        s = sentences(column)
        content = np.zeros(len(s.text), np.uint64)
        np.add.at(content, s.sentence, mix(s.word))
        found.append(np.unique(np.rec.fromarrays(
            [s.word, content[s.sentence], (s.text[s.sentence] + documents).astype(np.int32)], names="word,sentence,text")))
        documents += len(column)
        labels.append(toxic)
    y = np.concatenate(labels) if labels else np.zeros(0)
    if not len(y) or not y.any() or y.all():
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0, float(y.mean()) if len(y) else 0.0)
    table = np.concatenate(found)
    toxic = y[table["text"]] == 1
    both = []
    for side in (toxic, ~toxic):
        # one (word, sentence) pair however many documents repeat it
        pair = np.unique(mix(table["sentence"][side] ^ mix(table["word"][side])), return_index=True)[1]
        both.append((np.unique(table["word"][side][pair], return_counts=True), len(np.unique(table["sentence"][side]))))
    (names, inside), n_inside = both[0]
    (others, counts), n_outside = both[1]
    at = np.minimum(np.searchsorted(others, names), max(len(others) - 1, 0))
    outside = np.where(others[at] == names, counts[at], 0) if len(others) else np.zeros(len(names))
    ratio = (inside + 0.5) / (n_inside + 1) / ((outside + 0.5) / (n_outside + 1))
    chosen = np.flatnonzero((inside >= LEAST_SENTENCES) & (ratio >= LEAST_RATIO))
    return _fit_weights(table, names[chosen], np.log(ratio[chosen]), y)


def _fit_weights(table: np.ndarray, names: np.ndarray, start: np.ndarray, y: np.ndarray) -> Model:
    """Gradient ascent on the likelihood of the document labels."""
    kept = table[np.isin(table["word"], names)]
    word = np.searchsorted(names, kept["word"])
    _, bag = np.unique(mix(kept["sentence"]) + kept["text"].astype(np.uint64), return_inverse=True)
    text = np.zeros(bag.max(initial=-1) + 1, np.int64)
    text[bag] = kept["text"]
    theta = np.append(start, [-1.0, -3.0])  # weights, bias, leak as a logit
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, 401):
        p = _sigmoid(np.bincount(bag, theta[word], len(text)) + theta[-2])
        leak = _sigmoid(theta[-1])
        clean = np.log1p(-leak) + np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-9)), len(y))
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        pull = np.where(y == 1, np.exp(clean) / toxic, -1.0)  # d likelihood / d -log(1 - p of a sentence)
        by_sentence = pull[text] * p
        slope = np.concatenate([np.bincount(word, by_sentence[bag], len(names)) - 0.1 * theta[:-2],
                                [by_sentence.sum() - 0.1 * theta[-2], (pull * leak).sum()]]) / len(y)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + 0.05 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-9)
        theta[:-2] = np.maximum(theta[:-2], 0)  # words are evidence for, never against
    return Model(names, theta[:-2], float(theta[-2]), float(_sigmoid(theta[-1])))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", per_label: int = 4_000) -> Model:
    """Fit on about ``per_label`` labelled texts at most of each label (documented bound; one task holds them).

    ``labels`` has the key of a text and 0 or 1; other labels are ignored. Only the
    chosen keys, whose number is bounded, meet the texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit((b.column(0), b.column(1).to_numpy()) for b in pieces(batches, 0))
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
            (model.words.view(np.int64), pa.list_(pa.int64())), (model.weights, pa.list_(pa.float64())), (model.bias, pa.float64()),
            (model.leak, pa.float64()))], ["words", "weights", "bias", "leak"])

    keys = labelled_sample(labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)"), "key", "toxic", per_label)
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(keys), "key").select("text", "toxic")
    row = chosen.repartition(1).mapInArrow(run, "words array<long>, weights array<double>, bias double, leak double").first()
    return Model(np.array(row.words, np.int64).view(np.uint64), np.array(row.weights, float), row.bias, row.leak) if row \
        else Model(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` (those that are likelier toxic than not).

    Input columns of these names are replaced; all rows and other columns stay.
    A null or empty text gets the score of a text without evidence.
    """
    def make():
        def run(column: pa.Array) -> list:
            p, s, by_sentence = score_texts(column, model)
            data, _ = text_bytes(column)
            worst = np.flatnonzero(by_sentence >= 0.5)
            borders = np.searchsorted(s.text[worst], np.arange(len(column) + 1)).astype(np.int32)
            found = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(s.start[worst], s.end[worst])]
            return [pa.array(p), pa.ListArray.from_arrays(pa.array(borders), pa.array(found, pa.string()))]
        return run
    return with_fields(docs, text, "toxicity double, toxic_sentences array<string>", make)


def without_toxic(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows that are not likelier toxic than clean, as they are."""
    made = fields_of(text, "toxicity double", lambda: lambda column: [pa.array(score_texts(column, model)[0])])
    return docs.where(made["toxicity"] < 0.5)


def score_texts(column: pa.Array, model: Model) -> tuple[np.ndarray, Sentences, np.ndarray]:
    """Probability of each text, the sentences, and the probability of each of them."""
    s = sentences(column)
    by_sentence = np.zeros(len(s.text))
    if len(model.words):
        at = np.minimum(np.searchsorted(model.words, s.word), len(model.words) - 1)
        hit = np.flatnonzero(model.words[at] == s.word)
        one = np.unique(np.stack([s.sentence[hit], at[hit]]), axis=1)  # a word counts once in a sentence
        sums = np.bincount(one[0], model.weights[one[1]], len(by_sentence))
        held = np.bincount(one[0], minlength=len(by_sentence)) > 0
        by_sentence[held] = _sigmoid(sums[held] + model.bias)
    clean = np.log1p(-model.leak) + np.bincount(s.text, np.log1p(-np.minimum(by_sentence, 1 - 1e-12)), len(column))
    return -np.expm1(clean), s, by_sentence
