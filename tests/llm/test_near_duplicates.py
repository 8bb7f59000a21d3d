"""Near-duplicate documents and vectors against comparing all pairs."""

import random

import numpy as np

from contrail.llm import embeddings, minhash

WORDS = [f"w{i}" for i in range(3000)]


def groups(nodes, linked):
    part = {n: n for n in nodes}

    def find(n):
        while part[n] != n:
            n = part[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                part[high] = low
    return {n: find(n) for n in nodes}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_documents_like_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.choices(WORDS, k=120) for _ in range(6)]
    passage = rng.choices(WORDS, k=60)
    texts = {}
    for i in range(150):
        words = list(rng.choice(base)) if i % 3 else [*passage, *rng.choices(WORDS, k=rng.randrange(10, 60))]  # many share a passage only
        for _ in range(rng.randrange(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[i] = " ".join(words)
    # odd texts: null, empty, blank, too short for a shingle, other case and spaces
    texts |= {200: None, 201: "", 202: " \n\t", 203: "One two", 204: "one  TWO", 205: "one two three", 206: texts[0].upper(), 207: "É x", 208: "é x"}
    sets = {i: shingles(t) if i != 207 else {("É", "x")} for i, t in texts.items()}
    rows = [(i, t, "other") for i, t in texts.items()] + [(0, texts[0], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    expected = groups(list(texts), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    out = minhash.near_duplicate_groups(docs).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in out} == {i: (g, len(sets[i]), g == i) for i, g in expected.items()}
    kept = minhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_no_documents_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert [(r.component_id, r.kept) for r in minhash.near_duplicate_groups(docs).collect()] == [(None, True)] * 2
    assert minhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (3, 40, 2000):  # small sets fill every bin too
        both, own = rng.integers(1, 1 << 62, size * 3, np.uint64), [rng.integers(1, 1 << 62, size, np.uint64) for _ in range(2)]
        a, b = minhash.sketches([np.concatenate([both, x]) for x in own], 1000)
        assert abs((a == b).mean() - 0.6) < 0.08


def test_vectors_like_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 20))
    vectors = {i: (centres[i % 8] + rng.normal(size=20) * rng.choice([0.05, 0.3, 2])) * rng.choice([1e-3, 1, 1e3]) for i in range(300)}
    odd = [(400, None), (401, [0.0] * 20), (402, [None] + [1.0] * 19), (403, [float("nan")] * 20), (404, [float("inf")] * 20), (405, []), (None, [1.0] * 20)]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + odd + [(0, vectors[0].tolist())]
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    near = {(a, b): unit[a] @ unit[b] >= 0.9 for a in unit for b in unit if a != b}
    expected = groups(list(unit), lambda a, b: near[a, b]) | {i: i for i, _ in odd}
    out = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id for r in out} == expected and len(out) == len(expected)
    assert {r.vec_id: r.n_links for r in out if r.vec_id in unit} == {a: sum(near[a, b] for b in unit if b != a) for a in unit}
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(empty).count() == 0


def test_vectors_are_not_shuffled_for_each_block_they_meet(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 100)
    x = np.random.default_rng(5).normal(size=(3000, 64))
    x[2000:] = x[:1000]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")

    def written():
        return spark.sparkContext._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
    before = written()
    out = embeddings.near_duplicate_vectors(vectors).collect()
    assert {r.vec_id: (r.component_id, r.n_links) for r in out} == {i: (i % 2000, int(i % 2000 < 1000)) for i in range(3000)}
    assert written() - before < 10 * x.nbytes
