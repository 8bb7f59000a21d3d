"""Benchmark items in documents against comparing all shingles."""

import random

from contrail.llm import decontamination

WORDS = [f"w{i}" for i in range(5000)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_like_comparing_all(spark):
    rng = random.Random(4)
    items = {i: rng.choices(WORDS, k=rng.choice([3, 5, 12, 30, 90, 300])) for i in range(40)}
    docs = {}
    for i in range(120):
        item = list(rng.choice(list(items.values())))
        part = item[:max(1, int(len(item) * rng.choice([0.4, 0.9, 1.0])))]
        docs[i] = " ".join(rng.choices(WORDS, k=rng.choice([0, 5, 4000])) + part + rng.choices(WORDS, k=rng.choice([0, 700])))
    docs |= {200: None, 201: "", 202: " ".join(items[0]).upper()}
    items = {i: " ".join(t) for i, t in items.items()} | {100: None, 101: " "}
    sets, wanted = {i: shingles(t) for i, t in docs.items()}, {i: shingles(t) for i, t in items.items()}
    expected = {(d, i) for d, x in sets.items() for i, y in wanted.items() if y and len(x & y) >= 0.75 * len(y)}
    table = spark.createDataFrame([*docs.items(), (0, docs[0]), (None, docs[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    found = decontamination.contained_items(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 20
    clean = {r.doc_id for r in decontamination.without_benchmark(table, benchmark).collect()}
    assert clean == ({*docs} - {d for d, _ in expected}) | {None}
    assert decontamination.without_benchmark(table, benchmark.limit(0)).count() == len(docs) + 2
    assert decontamination.contained_items(table.limit(0), benchmark).count() == 0


def test_every_short_item_is_found_in_long_documents(spark):
    rng = random.Random(5)
    items = [rng.choices(WORDS, k=5 + i % 8) for i in range(600)]
    docs = [" ".join(rng.choices(WORDS, k=rng.randrange(40)) + item[:len(item) - (len(item) > 7)] + rng.choices(WORDS, k=60)) for item in items]
    found = decontamination.contained_items(spark.createDataFrame(enumerate(docs), "doc_id long, text string"),
                                            spark.createDataFrame(enumerate(map(" ".join, items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(600)}
