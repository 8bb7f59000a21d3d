"""JSON feeds with malformed records, in batch and as a stream."""

import json
import os

import pytest

from contrail import streaming
from contrail.sources import json_feeds

SCHEMA = "id STRING, tags ARRAY<STRING>, price STRUCT<total: DOUBLE>"
#: Made up for the tests: an intact record with everything that could mislead a bracket count.
TRICKY = {"id": 'a]}"\\ é\n', "tags": ["[", "{", ""], "price": {"total": 1.5}}


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def outcome(records, malformed, texts=True):
    bad = {}
    for r in malformed.orderBy("file_path", "place").collect():
        bad.setdefault(os.path.basename(r.file_path), []).append(r.malformed)
    good = sorted((os.path.basename(r.file_path), str(r.id), str(r.tags), str(r.price and r.price.total)) for r in records.collect())
    return good, bad


def test_a_malformed_line_is_set_aside_alone(spark, scratch):
    good = [json.dumps(TRICKY, ensure_ascii=False), '{"id": ""}', "{}", '{"id": "x", "unknown": 1}']
    bad = ['{"id": "1"', '{"id": "1"} x', '{"id": "1"}{"id": "2"}', '{"id": "1"}, {"id": "2"}', '{"id": "1"}}', "null", "[]",
           '{"id": "1", "price": {"total": "much"}}', "plain text"]
    write(f"{scratch}/in/a.jsonl", "\n".join(good[:2] + bad[:5] + ["", "  "]))
    write(f"{scratch}/in/b/b.jsonl", "\n".join(bad[5:] + good[2:] + good[:1]) + "\n")
    found = outcome(*json_feeds.load_feed(spark, f"{scratch}/in", SCHEMA, f"{scratch}/out"))
    assert found[1] == {"a.jsonl": bad[:5], "b.jsonl": bad[5:]}
    assert len(found[0]) == 5 and ("a.jsonl", TRICKY["id"], str(TRICKY["tags"]), "1.5") in found[0]
    streamed = streaming.load_feed_stream(spark, f"{scratch}/in", SCHEMA, f"{scratch}/streamed", f"{scratch}/checkpoint")
    assert outcome(*streamed) == found


def test_a_malformed_array_is_set_aside_as_a_whole(spark, scratch):
    docs = [TRICKY, {"id": "2"}, {"id": None, "tags": []}]
    intact = {"one_line": json.dumps(docs), "indented": json.dumps(docs, indent=2), "empty": "[]", "spread": "[\n]\n", "leading": '[{"id": "1"}\n,\n{"id": "2"}\n, {"id": "3"}]',
              "two_a_line": '[{"id": "1"}, {"id": "2"},\n{"id": "3"}]'}
    broken = {"open": json.dumps(docs)[:-1], "open_lines": json.dumps(docs, indent=1)[:-1].strip(), "no_comma": '[{"id": "1"}\n{"id": "2"}]', "more": '[{"id": "1"}]\n]',
              "trailing": '[{"id": "1"},\n]', "object": '{"id": "1"}', "type": '[{"id": "1"},\n{"price": {"total": "x"}}]', "two": '[{"id": "1"}]\n[{"id": "2"}]'}
    for name, text in (intact | broken).items():
        write(f"{scratch}/in/{name}", text)
    found = outcome(*json_feeds.load_feed(spark, f"{scratch}/in", SCHEMA, f"{scratch}/out", arrays=True))
    assert {name: "\n".join(texts) for name, texts in found[1].items()} == broken
    counts = {name: sum(file == name for file, *_ in found[0]) for name in intact}
    assert counts == {"one_line": 3, "indented": 3, "empty": 0, "spread": 0, "leading": 3, "two_a_line": 3}
    streamed = streaming.load_feed_stream(spark, f"{scratch}/in", SCHEMA, f"{scratch}/streamed", f"{scratch}/checkpoint", arrays=True)
    assert outcome(*streamed) == found


@pytest.mark.parametrize("indent", [None, 1])
def test_a_large_array_is_read_by_several_tasks(spark, scratch, indent):
    docs = [TRICKY | {"price": {"total": float(i)}} for i in range(3000)]
    text = json.dumps(docs, indent=indent) if indent else "[" + ",\n".join(map(json.dumps, docs)) + "]"
    write(f"{scratch}/in/large.json", text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert json_feeds.feed_lines(spark, f"{scratch}/in").rdd.getNumPartitions() > 3
        records, malformed = json_feeds.load_feed(spark, f"{scratch}/in", SCHEMA, f"{scratch}/out", arrays=True)
        assert malformed.count() == 0
        assert sorted(r.price.total for r in records.collect()) == [float(i) for i in range(3000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_the_next_load_takes_files_that_came_since(spark, scratch):
    args = (spark, f"{scratch}/in", SCHEMA, f"{scratch}/streamed", f"{scratch}/checkpoint")
    write(f"{scratch}/in/a", '{"id": "1"}\n{"id"\n')
    streaming.load_feed_stream(*args)
    write(f"{scratch}/in/b", '{"id": "2"}\n')
    records, malformed = streaming.load_feed_stream(*args)
    assert sorted(r.id for r in records.collect()) == ["1", "2"] and malformed.count() == 1
    assert json_feeds.load_feed(spark, f"{scratch}/in", SCHEMA, f"{scratch}/out")[0].count() == 2
