"""Removal of repeated strings against counting every string."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from contrail.llm import suffixes


def expected(texts, size=suffixes.LENGTH):
    count = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if count[t[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))))
    return out


def test_like_counting_every_string(spark):
    rng = random.Random(2)

    def some(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [some(n) for n in (399, 400, 401, 650, 1500)]
    texts = [some(rng.randrange(0, 500)) + rng.choice(passages)[rng.randrange(0, 40):] + some(rng.randrange(0, 300)) for _ in range(60)]
    texts += ["", None, "x" * 399, "x" * 1200, "ab" * 700, passages[0], passages[1], some(3000), some(300) + passages[4] + some(50) + passages[4]]
    texts.append(texts[0])
    docs = spark.createDataFrame([(i % 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans long")  # ids repeat
    got = {r.doc.spans: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffixes.without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected([(t or "").encode() for t in texts])
    assert suffixes.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [48, 250, 256, 270, 542])
def test_other_lengths_like_counting_every_string(spark, size):
    rng = random.Random(size)

    def some(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [some(n) for n in (size - 1, size, size + 1, 2 * size)]
    texts = [some(rng.randrange(0, 300)) + rng.choice(passages)[rng.randrange(0, 20):] + some(rng.randrange(0, 300)) for _ in range(30)] + ["ab" * size]
    got = {r.doc.n: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffixes.without_repeats(spark.createDataFrame([*enumerate(texts)], "n long, text string"), length=size).collect()}
    assert [got[i] for i in range(len(texts))] == expected([t.encode() for t in texts], size)


def test_a_repeated_passage_is_one_span(spark):
    rng = random.Random(4)
    passage = rng.randbytes(5000)
    rows = [(0, passage), (1, b"one" + passage), (2, passage[:3000] + b"two")]
    got = {r.row: r.spans for r in suffixes.repeated_spans(spark.createDataFrame(rows, "row long, bytes binary")).collect()}
    assert got == {0: [4601], 1: [(3 << 32) + 4601], 2: [2601]}


def test_pipeline_removes_passages_of_51_words(spark):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.choice([3, 4, 5, 6]))) for _ in range(n))
    passage = prose(51)
    docs = spark.createDataFrame([(i, f"{prose(80)}\n{passage}\n{prose(80)}", 0) for i in range(2)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.unrepeated(spark, docs, "").collect()
    assert len(passage) < suffixes.LENGTH and len(got) == 2
    assert all(passage not in r.text and r.n_chars == len(r.text) > 700 for r in got)
