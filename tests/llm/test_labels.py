"""Toxicity and language on held-out texts that the test makes up."""

import random

import numpy as np
import pyarrow as pa

from contrail.llm import language, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "lu"], "bb": ["sch", "ung", "er", "ich", "tz"], "ee": ["жа", "ло", "ми", "ре", "ту"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) + (". " if rng.random() < 0.1 else "") for _ in range(n))


def test_toxic_sentences_are_found(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(600):
        words, toxic = prose(rng, "aa", 80).split(" "), i % 4 == 0
        if toxic:  # made-up insults
            words[rng.randrange(80)] = rng.choice(["Grumbok", "grumbok!", "snarfle,"])
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([x for x in labels if x[0] < 400] + [(7, None), (None, 1)], "doc_id long, toxic int"))
    odd = spark.createDataFrame([(1000, None, "a"), (1001, "", "b"), (1002, "ka to. " * 20_000, "c"), (1003, "ka. You GRUMBOK. To mi.", "d")],
                                "doc_id long, text string, toxicity string")
    got = {r.doc_id: r for r in toxicity.score(docs.where("doc_id >= 400"), model).collect()}
    assert all((got[i].toxicity >= 0.5) == bool(t) for i, t in labels if i >= 400)
    rows = {r.doc_id: (r.toxicity >= 0.5, r.toxic_sentences) for r in toxicity.score(odd, model).collect()}
    assert rows == {1000: (False, []), 1001: (False, []), 1002: (False, []), 1003: (True, ["You GRUMBOK."])}
    assert toxicity.without_toxic(odd, model).columns == odd.columns and toxicity.without_toxic(odd, model).count() == 3
    nothing = toxicity.train(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity for r in toxicity.score(odd, nothing).collect()} == {0.0}


def test_languages_and_spans(spark):
    rng = random.Random(2)
    spoken = rng.choices(list(SYLLABLES), k=300)
    rows = [(i, prose(rng, lang, rng.randrange(3, 60)), lang if i % 7 else None) for i, lang in enumerate(spoken)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    assert model.languages == sorted(SYLLABLES)
    tests = docs.where("doc_id >= 200 and lang is not null")
    assert all(r.lang == r.lang_pred for r in language.identify(tests, model).collect())
    a, b = prose(rng, "aa", 30).strip(), prose(rng, "bb", 20).strip()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 34 = — 「」"), (4, f"{a} {b}"), (5, a + " " + "ka to " * 50_000), (6, "жало 12")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [(got[i].lang_pred, got[i].lang_score, got[i].lang_spans) for i in (1, 2, 3)] == [("und", 0.0, [])] * 3
    assert [(s.start, s.end, s.lang) for s in got[4].lang_spans] == [(0, len(a), "aa"), (len(a) + 1, len(a) + 1 + len(b), "bb")]
    assert (got[5].lang_pred, got[6].lang_pred) == ("aa", "ee")
    none = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(odd, none).collect()} == {"und"}


def test_best_path_like_trying_all():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(12, 2)).astype(np.float32) * 3
    first, length = np.array([0, 5, 6]), np.array([5, 1, 6])
    labels = language.best_path(scores, first, length, 2.0)
    for start, n in zip(first, length):
        def total(path):
            return scores[range(start, start + n), path].sum() - 2.0 * (np.diff(path) != 0).sum()
        best = max((np.array([m >> k & 1 for k in range(n)]) for m in range(2 ** n)), key=total)
        assert abs(total(best) - total(labels[start:start + n])) < 1e-4


def test_sentences_end_at_stops_and_lines():
    s = toxicity.sentences(pa.array(["One two. Three\nfour", "Five"]))
    assert np.bincount(s.sentence).tolist() == [2, 1, 1, 1] and s.text.tolist() == [0, 0, 0, 1]


def test_toxic_texts_without_spaces():
    rng = random.Random(7)
    letters = [chr(0x4e00 + i) for i in range(300)]
    texts = ["".join(rng.choices(letters, k=30)) + "。" + "".join(rng.choices(letters, k=30)) for _ in range(400)]
    texts = [t[:40] + "鬼龍" + t[40:] if i % 2 else t for i, t in enumerate(texts)]  # a made-up insult
    labels = np.arange(400) % 2
    model = toxicity.fit(iter([(pa.array(texts[:300]), labels[:300])]))
    scores, s, by_sentence = toxicity.score_texts(pa.array(texts[300:]), model)
    assert ((scores >= 0.5) == labels[300:]).all() and len(by_sentence) == 200
    s = toxicity.sentences(pa.array(["abc天地人x。 мирмирмир мирмирное", "地"]))
    assert s.text.tolist() == [0, 0, 1] and np.bincount(s.sentence).tolist() == [4, 2, 1] and s.word[4] == s.word[5]
