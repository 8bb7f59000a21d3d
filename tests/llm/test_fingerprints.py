"""Fingerprints tell equal texts from different ones, and trees lead to edits."""

import hashlib

from pyspark.sql import functions as F

from contrail.llm import fingerprints

TEXTS = ["", None, "a", "word", "one. two! three?\n\n\nfour\nfive " * 30, "x" * 5000, "。！ ?a\n" * 100, "é🙂 " * 200, "a\n\nb", "a\n\n\nb"]


def test_pieces_are_the_text_and_roots_tell_texts_apart(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS + TEXTS)], "tree int, text string")  # every text twice, a clashing column
    joined = F.array_join(F.flatten(F.flatten(fingerprints.pieces(F.coalesce("text", F.lit(""))))), "")
    rows = fingerprints.with_fingerprint(docs).withColumn("joined", joined).withColumn(
        "n_chars", fingerprints.n_chars("fingerprint")).collect()
    assert len(rows) == len(docs.columns) * len(TEXTS)
    assert all(r.joined == (r.text or "") for r in rows)
    assert all(r.n_chars == len(r.text or "") for r in rows)
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text or "", set()).add(r.fingerprint)
    assert all(len(found) == 1 for found in by_text.values())
    assert len(set.union(*by_text.values())) == len(by_text)
    assert fingerprints.with_fingerprint(docs.limit(0)).count() == 0


def test_tree_digests(spark):
    tree = fingerprints.with_tree(spark.createDataFrame([("b" * 128 + "One. Two.\nThree\n\nFour",)], "text string")).first().tree

    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()
    assert tree.pieces[1] == [[digest("One. "), digest("Two.\n")], [digest("Three\n"), ], [digest("\n")]]
    assert tree.paragraphs[1][0] == digest(*tree.pieces[1][0])
    assert tree.sections[1] == digest(*tree.paragraphs[1]) and tree.root == digest(*tree.sections)
    assert tree.sizes == [1, 1, 2, 4, 8, 16, 32, 64, 5, 5, 6, 1, 4]


def test_likeness(spark):
    text = "".join(f"Sentence number {i} stands here. " for i in range(100))
    pairs = [("same", text, text), ("empty", "", None), ("none", text, ""), ("other", text, text.upper()),
             ("tail", text, text[:len(text) * 2 // 3] + "q" * (len(text) // 3)), ("word", "hello", "helpp")]
    table = spark.createDataFrame(pairs, "name string, a string, b string")
    table = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "a", "fa"), "b", "fb")
    near = {r.name: r.likeness for r in fingerprints.with_likeness(table, "fa", "fb").collect()}
    assert near["same"] == near["empty"] == 1 and near["none"] == 0 and near["other"] < 0.05
    assert 0.6 < near["tail"] < 0.8  # the new third repeats one piece
    assert 0 < near["word"] < 1


def test_edits_are_located(spark):
    start = "s" * 128
    table = spark.createDataFrame([
        (1, start + "one\ntwo\n\nthree\nfour\n\nfive", start + "one\ntwo\n\nthree\nFOUR\n\nfive\nsix"),
        (2, "same", "same"), (3, start + "one\ntwo\n", start + "one\n"), (4, None, "new")], "id int, old string, new string")
    edits = {r.id: [(e.section, e.paragraph, e.text) for e in r.edits] for r in fingerprints.edited_paragraphs(table, "old", "new").collect()}
    assert edits == {1: [(2, 1, "FOUR\n"), (3, 0, "five\n"), (3, 1, "six")], 2: [], 3: [], 4: [(0, 0, "new")]}


def test_runs_in_the_jvm(spark):
    plan = fingerprints.with_fingerprint(spark.createDataFrame([("a",)], "text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
