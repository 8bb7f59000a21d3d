"""Readers and writers on real files written by the tests."""

import json
import os

import pytest

from contrail import schemas, sources
from contrail.operators import bookings as b
from contrail.operators import catalog as c


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_delimited_whole_lines(spark, scratch):
    root = f"{scratch}/amadeus"
    # Made-up booking lines: one quoted, one unquoted, each file with a header.
    write(f"{root}/2025-01-01/a.csv", 'line\n"X1,2025-01-01 10:00:00,A,DOE/J MR,MAD,CDG,IB1,2025-02-01,HK,Y,0123"\n')
    write(f"{root}/2025-01-02/b.csv", "line\nX2,2025-01-02 10:00:00,C,ROE/K MS,MAD,CDG,IB2,2025-02-02,OK,Y,\n")
    lines = sources.read_delimited(spark, root, relative_to=root)
    got = {r.c1: r.file_name for r in lines.collect()}
    assert got == {
        "X1,2025-01-01 10:00:00,A,DOE/J MR,MAD,CDG,IB1,2025-02-01,HK,Y,0123": "amadeus/2025-01-01/a.csv",
        "X2,2025-01-02 10:00:00,C,ROE/K MS,MAD,CDG,IB2,2025-02-02,OK,Y,": "amadeus/2025-01-02/b.csv",
    }
    flat = {r.record_locator: r for r in b.parse_amadeus(lines).collect()}
    assert flat["X1"].tkt_number == "0123" and flat["X2"].tkt_number == ""
    # plain CSV mode keeps only the first field
    plain = sources.read_delimited(spark, root, whole_line=False)
    assert sorted(r.c1 for r in plain.collect()) == ["X1,2025-01-01 10:00:00,A,DOE/J MR,MAD,CDG,IB1,2025-02-01,HK,Y,0123",
                                                    "X2"]


def test_read_json_lines_and_failfast(spark, scratch):
    root = f"{scratch}/events"
    rows = [{"eventId": "e1", "success": "true", "amount": "10.5"}, {"eventId": "e2", "amount": "3"}]
    write(f"{root}/dt=2025-07-01/r.jsonl", "\n".join(json.dumps(r) for r in rows) + "\n")
    df = sources.read_json_lines(spark, root, schemas.RENEWAL_EVENT, relative_to=root)
    got = {r.eventId: (r.success, r.amount, r.file_name) for r in df.collect()}
    assert got == {"e1": ("true", "10.5", "events/dt=2025-07-01/r.jsonl"), "e2": (None, "3", "events/dt=2025-07-01/r.jsonl")}
    write(f"{scratch}/broken/r.jsonl", '{"eventId": "e1",\n "amount": "1"}\n')
    with pytest.raises(Exception):
        sources.read_json_lines(spark, f"{scratch}/broken", schemas.RENEWAL_EVENT).collect()


def test_read_json_documents(spark, scratch):
    root = f"{scratch}/vueling"
    docs = [{"booking_reference": "B1", "created_at": "2025-01-10T10:00:00Z",
             "passengers": [{"name": "Ana", "seat": "1A", "type": "adult"}],
             "flights": [{"departure_date": "2025-02-01", "origin": "BCN", "destination": "SVQ",
                          "flight_number": "VY1"}],
             "price": {"currency": "EUR", "total": 10.0}},
            {"booking_reference": "B2", "passengers": [], "flights": None}]
    write(f"{root}/2025-01-10/bookings.json", json.dumps(docs, indent=2))
    df = sources.read_json_documents(spark, root, schemas.VUELING_BOOKING, relative_to=root)
    assert sorted(r.booking_reference for r in df.collect()) == ["B1", "B2"]
    flat = b.flatten_vueling(df).collect()
    assert len(flat) == 1 and flat[0].dep_stn == "BCN"


def test_read_snapshots_with_colon_folders(spark, scratch):
    root = f"{scratch}/catalog"
    doc = {"type": "T", "effectiveDate": "2025-03-01T00:00:00.000Z", "items": []}
    write(f"{root}/effective_date=2025-03-01/ts=2025-03-31T10:39:37Z/c1.json", json.dumps(doc))
    write(f"{root}/effective_date=2025-03-01/c2.json", json.dumps(doc, indent=4))
    docs = sources.read_snapshots(spark, root, relative_to=root)
    versions = {r.filename: r for r in c.catalog_versions(docs).collect()}
    assert set(versions) == {"catalog/effective_date=2025-03-01/ts=2025-03-31T10:39:37Z/c1.json",
                             "catalog/effective_date=2025-03-01/c2.json"}
    a, bb = versions.values()
    assert a.catalog_hash == bb.catalog_hash
    assert {str(v.detected_ts) for v in versions.values()} == {"2025-03-31 10:39:37", "None"}


def test_register_source_refreshes(spark, scratch):
    root = f"{scratch}/clients"
    write(f"{root}/a.jsonl", json.dumps({"clientCode": "AA00"}) + "\n")
    df = sources.register_source(spark, "test_clients", root, "json", schemas.CLIENT_SETTINGS)
    assert df.count() == 1
    write(f"{root}/b.jsonl", json.dumps({"clientCode": "BB11"}) + "\n")
    df = sources.register_source(spark, "test_clients", root, "json", schemas.CLIENT_SETTINGS)
    assert spark.table("test_clients").count() == 2
    assert df.columns == schemas.column_names(schemas.CLIENT_SETTINGS)


def test_table_store_publishes_only_complete_builds(spark, scratch):
    store = sources.TableStore(spark, f"{scratch}/warehouse")
    store.write("t", spark.range(3))
    store.publish()
    assert store.read("t").count() == 3
    failed = sources.TableStore(spark, f"{scratch}/warehouse")
    failed.write("t", spark.range(10))
    # the second build never publishes (as if it failed): readers still see the first
    assert sources.TableStore(spark, f"{scratch}/warehouse").read("t").count() == 3


def test_preview_never_repeats_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(3)], "i INT")
    assert sorted(r.i for r in sources.preview(df, 5).collect()) == [0, 1, 2]


def test_record_new_snapshots_is_idempotent(spark, data_dir, scratch):
    from contrail.plans import catalog

    docs = catalog.catalog_files(spark, f"{data_dir}/sf0.1")
    history = f"{scratch}/history"
    first = catalog.record_new_snapshots(spark, docs, history).count()
    assert first == catalog.new_catalog_snapshots(spark, f"{data_dir}/sf0.1").count()
    assert catalog.record_new_snapshots(spark, docs, history).count() == 0
    assert spark.read.parquet(history).count() == first


def test_quarantine_table(spark, data_dir, scratch):
    from contrail.plans import bookings

    root = f"{data_dir}/odd"
    stored = bookings.quarantine_feed_lines(spark, root, f"{scratch}/quarantine")
    assert stored.count() == bookings.untyped_feed_lines(spark, root).count() > 0


def test_plain_csv_mode_types_named_fields(spark, scratch):
    root = f"{scratch}/plain"
    # Made-up lines as ordinary CSV: the quoted name keeps its comma.
    write(f"{root}/d/a.csv", 'h\nX1,2025-01-01 10:00:00,A,"DOE, J MR",MAD,CDG,IB1,2025-02-01,HK,Y,0123\n')
    names = [n for n, _ in b.AMADEUS_LAYOUT]
    flat = b.type_fields(sources.read_delimited_columns(spark, root, names), b.AMADEUS_LAYOUT).first()
    assert flat.pax_name == "DOE, J MR" and flat.dep_stn == "MAD" and flat.tkt_number == "0123"
    assert str(flat.dep_date) == "2025-02-01"


def test_snapshots_against_previous_upload(spark):
    from contrail.operators import catalog as cat

    # Made-up uploads A, B, A in detection order: a revert is new against the previous upload only.
    docs = spark.createDataFrame([
        ("catalog/effective_date=2025-01-01/ts=2025-01-01T00:00:00Z/a.json", '{"v": 1}'),
        ("catalog/effective_date=2025-01-01/ts=2025-01-02T00:00:00Z/b.json", '{"v": 2}'),
        ("catalog/effective_date=2025-01-01/ts=2025-01-03T00:00:00Z/c.json", '{ "v" : 1 }'),
    ], "file_path STRING, content STRING")
    assert sorted(r.file_path[-6:] for r in cat.new_snapshots(docs).collect()) == ["a.json", "b.json"]
    assert sorted(r.file_path[-6:] for r in cat.new_snapshots(docs, against="previous").collect()) == [
        "a.json", "b.json", "c.json"]


def test_write_table_adds_versions_without_deleting(spark, scratch):
    path = f"{scratch}/table"
    first = sources.write_table(spark.range(3), path)
    second = sources.write_table(spark.range(5), path)
    assert first != second
    assert sources.read_stored(spark, path).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_replayed_batch_is_not_written_twice(spark, scratch):
    from contrail import streaming

    target = f"{scratch}/batches"
    streaming.write_batch(spark.range(4), target, 7)
    streaming.write_batch(spark.range(4), target, 7)
    streaming.write_batch(spark.range(2), target, 8)
    batches = streaming.read_batches(spark, target, "id BIGINT").groupBy("batch_id").count().orderBy("batch_id")
    assert batches.collect() == [(7, 4), (8, 2)]


def test_read_json_lines_file_pattern(spark, scratch):
    root = f"{scratch}/mixed"
    # Made-up delivery folder holding event files next to an unrelated file.
    write(f"{root}/dt=2025-07-01/r.jsonl", json.dumps({"eventId": "e1"}) + "\n")
    write(f"{root}/dt=2025-07-01/notes.txt", "not an event\n")
    df = sources.read_json_lines(spark, root, schemas.RENEWAL_EVENT, glob="*.jsonl")
    assert [r.eventId for r in df.collect()] == ["e1"]
