"""Streaming ingestion on files written by the test: only new files are loaded,
and a second run after more files arrive adds exactly those rows."""

import json
import os

from contrail import schemas, streaming
from contrail.operators import revenue as r


def write_lines(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(x) for x in rows) + "\n")


def test_ingest_new_files_resumes(spark, scratch):
    src, target, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"
    # Made-up renewal events, one file per arrival day.
    write_lines(f"{src}/dt=2025-07-01/a.jsonl", [{"eventId": "e1", "success": "true", "amount": "10"},
                                                 {"eventId": "e2", "success": "false", "amount": "5.5"}])
    out = streaming.ingest_new_files(spark, src, "json", schemas.RENEWAL_EVENT, target, checkpoint,
                                     r.stage_subscription_events)
    assert sorted(x.event_id for x in out.collect()) == ["e1", "e2"]
    write_lines(f"{src}/dt=2025-07-02/b.jsonl", [{"eventId": "e3", "success": "TRUE", "amount": "1"},
                                                 {"eventId": "e1", "success": "true", "amount": "10"}])
    out = streaming.ingest_new_files(spark, src, "json", schemas.RENEWAL_EVENT, target, checkpoint,
                                     r.stage_subscription_events)
    assert sorted(x.event_id for x in out.collect()) == ["e1", "e1", "e2", "e3"]
    again = streaming.ingest_new_files(spark, src, "json", schemas.RENEWAL_EVENT, target, checkpoint,
                                       r.stage_subscription_events)
    assert again.count() == 4


def test_catalog_stream_appends_only_unseen_content(spark, scratch):
    src = f"{scratch}/catalog"
    doc = {"type": "T", "items": [{"name": "A"}]}
    for name, ts, body in [("a.json", "2025-01-01T00:00:00Z", json.dumps(doc)),
                           ("b.json", "2025-01-02T00:00:00Z", json.dumps(doc, indent=2)),
                           ("c.json", "2025-01-03T00:00:00Z", json.dumps({"type": "T", "items": []}))]:
        path = f"{src}/effective_date=2025-01-01/ts={ts}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
    uploads = streaming.catalog_file_stream(spark, src, relative_to=src)
    history = streaming.ingest_catalog_stream(uploads, f"{scratch}/history", f"{scratch}/cp")
    assert sorted(x.file_path.rsplit("/", 1)[-1] for x in history.collect()) == ["a.json", "c.json"]


def test_a_batch_that_broke_off_is_written_again_in_full(spark, scratch):
    rows = spark.range(100)
    # what an attempt leaves behind that stops before it is recorded
    rows.limit(10).write.parquet(f"{scratch}/rows/attempt=broken")
    streaming.write_batch(rows, scratch, 0)
    streaming.write_batch(rows, scratch, 0)  # replayed after it was recorded
    streaming.write_batch(rows.limit(5), scratch, 1)
    got = streaming.read_batches(spark, scratch, "id BIGINT").groupBy("batch_id").count().collect()
    assert {(x.batch_id, x["count"]) for x in got} == {(0, 100), (1, 5)}
