"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from contrail.llm import negatives


def expected(ids, labels, codes, anchors):
    out = []
    for i in anchors:
        scores = codes @ codes[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            window = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(window[:3], 1)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("leaf, block", [(8192, 16384), (20, 50)])
def test_like_scoring_every_pair(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 6)) * 0.1
    vectors[:200] = vectors[0]  # a third are copies
    vectors[300] = 0
    labels = rng.integers(0, 4, 600)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(700, None, 1), (701, [float("nan")] * 6, 1), (702, [1.0] * 5 + [None], 1), (703, [float("inf")] * 6, 2), (704, [1.0] * 6, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    coded = negatives.coded(table, "vec_id", "embedding", "label")
    got = negatives.hard_negatives(coded, coded.where("id % 25 = 0"))
    ids = np.arange(600)
    assert sorted(map(tuple, got.collect())) == expected(ids, labels, np.floor(256 * vectors).astype(np.int64), ids[::25])
    assert negatives.hard_negatives(coded.limit(0), coded.limit(0)).count() == 0


def test_tree_leaves_out_only_what_cannot_match():
    rng = np.random.default_rng(5)
    rows = np.vstack([rng.normal(size=(200, 3)) * 0.1 + centre for centre in rng.normal(size=(10, 3)) * 10])
    longest = (rows ** 2).sum(1).max()
    lifted = np.hstack([rows, np.sqrt(longest - (rows ** 2).sum(1))[:, None]])
    tree = negatives.Tree(lifted, 100_000)
    leaf, seen = tree.place(lifted)
    for node, low, high in seen:
        tree.nodes[node].nearest, tree.nodes[node].farthest = low, high
    visited = 0
    for vector in lifted[::100]:
        gaps = np.sqrt(((lifted - vector) ** 2).sum(1))
        near, far = np.sort(gaps)[[5, 30]]
        leaves = set(tree.visits(vector, near, far))
        assert leaves >= set(leaf[(gaps >= near) & (gaps <= far)])
        visited += len(leaves)
    assert visited < 0.5 * tree.leaves * len(lifted[::100])
