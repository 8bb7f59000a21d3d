"""Stages that leave documents out keep columns of any name."""

from contrail.llm import decontamination, minhash


def test_columns_named_like_helpers(spark):
    text = "one two three four five six seven eight nine ten"
    # Made up: two copies and another text, with columns that once clashed.
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, text, "c", "d"), (3, "eleven twelve thirteen fourteen fifteen sixteen", "e", "f")],
                                 "doc_id long, text string, _kept string, _held string")
    assert sorted(r.doc_id for r in minhash.without_near_duplicates(docs).collect()) == [1, 3]
    items = spark.createDataFrame([(7, text)], "item_id long, text string")
    left = decontamination.without_benchmark(docs, items)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [3]
