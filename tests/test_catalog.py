"""Catalog jobs checked against a brute-force reading of the documents in Python."""

import hashlib
import json
import os
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from contrail.operators import catalog as ops
from contrail.plans import catalog as jobs
from contrail.sources import TableStore

SCALES = ["sf0.001", "sf0.01", "odd", "sf0.1"]


def canonical(text):
    return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def ts_of(path):
    for part in path.split("/"):
        if part.startswith("ts="):
            try:
                return datetime.fromisoformat(part[3:].replace("Z", ""))
            except ValueError:
                return None
    return None


def order_key(path):
    ts = ts_of(path)
    return (ts is None, ts or datetime.min, path)


def load(data_dir, scale):
    return pd.read_parquet(f"{data_dir}/{scale}/catalog_files.parquet")


def brute_prices(files):
    rows = []
    for text in files.content:
        doc = json.loads(text)
        for item in doc.get("items") or []:
            for phase in item.get("phases") or []:
                for price in ((phase.get("recurringPrice") or {}).get("prices")) or []:
                    parts = price.split(" ")
                    cur = parts[0].strip()
                    amt = parts[1].strip() if len(parts) > 1 else ""
                    try:
                        value = Decimal(amt).quantize(Decimal("0.01")) if amt else None
                    except InvalidOperation:
                        value = None
                    rows.append((canonical(text), item.get("name"), phase.get("billingPeriod"), cur, value))
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_versions_hash_classes(spark, data_dir, scale):
    files = load(data_dir, scale)
    got = {r.filename: r for r in jobs.catalog_versions(spark, f"{data_dir}/{scale}").collect()}
    assert set(got) == set(files.file_path)
    by_path = dict(zip(files.file_path, files.content))
    for a in by_path:
        assert len(got[a].catalog_hash) == 32
        assert got[a].detected_ts == ts_of(a)
        for b in by_path:
            same = canonical(by_path[a]) == canonical(by_path[b])
            assert (got[a].catalog_hash == got[b].catalog_hash) == same


@pytest.mark.parametrize("scale", SCALES)
def test_prices_and_current(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    files = load(data_dir, scale)
    versions = {r.filename: r for r in jobs.catalog_versions(spark, root).collect()}
    hash_of = {canonical(c): versions[p].catalog_hash for p, c in zip(files.file_path, files.content)}
    expected = Counter((hash_of[c], n, b, cur, a) for c, n, b, cur, a in brute_prices(files))
    got = Counter(tuple(r) for r in jobs.catalog_prices(spark, root).collect())
    assert got == expected

    def newest(v):
        return (v.effective_date is not None, v.effective_date or datetime.min,
                v.detected_ts is not None, v.detected_ts or datetime.min)

    ranked = sorted(versions.values(), key=newest, reverse=True)
    current = jobs.current_catalog(spark, root).collect()
    assert len(current) == 1 and current[0].rn == 1
    assert newest(current[0]) == newest(ranked[0])
    top2 = jobs.latest_two_versions(spark, root).orderBy("rn").collect()
    assert [r.rn for r in top2] == [1, 2][: len(ranked)]
    assert newest(top2[1]) == newest(ranked[1])

    # price diff from the two newest versions, by brute force
    cur = [r for r in expected.elements() if r[0] == top2[0].catalog_hash]
    prev = [r for r in expected.elements() if r[0] == top2[1].catalog_hash]
    diff = Counter()
    matched_prev = Counter()
    for c in cur:
        partners = [p for p in prev if None not in (c[1], c[2], c[3], p[1], p[2], p[3])
                    and (c[1], c[2], c[3]) == (p[1], p[2], p[3])]
        if not partners:
            diff[(c[1], None, c[4], "REMOVED" if c[4] is None else "ADDED")] += 1
        for p in partners:
            matched_prev[p] += 1
            kind = ("REMOVED" if c[4] is None else "ADDED" if p[4] is None
                    else "CHANGED" if c[4] != p[4] else "UNCHANGED")
            diff[(c[1], p[4], c[4], kind)] += 1
    for p in prev:
        if matched_prev[p] == 0:
            diff[(p[1], p[4], None, "REMOVED")] += 1
    got_diff = Counter(tuple(r) for r in jobs.catalog_price_diff(spark, root).collect())
    assert got_diff == diff


@pytest.mark.parametrize("scale", SCALES)
def test_new_snapshots_and_reverts(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    files = load(data_dir, scale)
    ordered = sorted(zip(files.file_path, files.content), key=lambda pc: order_key(pc[0]))
    first = {}
    for path, text in ordered:
        first.setdefault(canonical(text), path)
    got = {r.file_path: r.content_sha256 for r in jobs.new_catalog_snapshots(spark, root).collect()}
    assert set(got) == set(first.values())
    for c, path in first.items():
        assert got[path] == hashlib.sha256(c.encode()).hexdigest()

    dated = [(p, c) for p, c in ordered if ts_of(p) is not None]
    reverts, seen, prev = set(), {}, None
    for path, text in dated:
        c = canonical(text)
        if c in seen and c != prev:
            reverts.add((path, seen[c]))
        seen.setdefault(c, path)
        prev = c
    got_reverts = {(r.filename, r.first_seen_filename) for r in jobs.catalog_reverts(spark, root).collect()}
    assert got_reverts == reverts


def key_paths(text):
    """All key paths of a JSON document, by walking through it."""
    found = set()

    def walk(value, prefix):
        for key, child in value.items() if isinstance(value, dict) else ():
            found.add(prefix + key)
            walk(child, f"{prefix}{key}.")
        for child in value if isinstance(value, list) else ():
            walk(child, re.sub(r"\.$", "", prefix) + "[].")

    try:
        walk(json.loads(text or ""), "")
    except ValueError:
        return set()
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_schema_drift(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    files = load(data_dir, scale)
    ordered = sorted(zip(files.file_path, files.content), key=lambda pc: order_key(pc[0]))
    first = {}
    for path, text in ordered:
        for p in key_paths(text):
            first.setdefault(p, path)
    expected = {(p, f) for p, f in first.items() if f != ordered[0][0]}
    got = {(r.path, r.first_file) for r in jobs.catalog_schema_drift(spark, root).collect()}
    assert got == expected


def test_paths_of_deep_and_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(ops, "LEVELS", 2)  # so that several passes are needed
    texts = ['{"a": 1}', '{"a": {"b": 1}, "b": {"c": [1, {"d": null}], "e": []}, "f": [[{"g": 2}]], "A": {"": {"x.y": {}}}}', "not json", None, "[{}]", '{"f": [[[[[{"z": 1}]]]]]}']
    docs = spark.createDataFrame([(f"ts=2024-01-0{i + 1}/x", t) for i, t in enumerate(texts)], "file_path STRING, content STRING")
    first = {}
    for row in docs.collect():
        for path in key_paths(row.content):
            first.setdefault(path, row.file_path)
    assert {(r.path, r.file_path) for r in ops.first_uploads_of_paths(docs).collect()} == set(first.items()) and len(first) == 12
    assert "Python" not in ops.schema_drift(docs)._jdf.queryExecution().executedPlan().toString()


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_build_takes_new_files_and_quarantines_broken_ones(spark, scratch):
    document = {"type": "T", "effectiveDate": "2024-01-01", "items": [{"name": "A", "phases": [{"billingPeriod": "M", "recurringPrice": {"prices": ["EUR 1.00", "XXX 2.00"]}}]}]}
    broken = ['{"a": 1} x', '{"a": 1}, {"a": 1}', '[{"a": 1}]', '{"a": {"b": 1, "b": 2}}', " ", '{"a": 1']  # made up to fail
    write_file(f"{scratch}/in/ts=2024-01-01/one two+3.json", json.dumps(document) + "\n")
    write_file(f"{scratch}/in/ts=2024-01-01/%5Fhidden%25.json", json.dumps(document, indent=1))
    for i, text in enumerate(broken):
        write_file(f"{scratch}/in/broken/{i}.json", text)
    codes = spark.createDataFrame([("EUR",)], "code STRING")
    rows = {r.model: (r.kind, r.rows, r.failures) for r in jobs.build_catalog(spark, f"{scratch}/in", f"{scratch}/out", codes).collect()}
    assert rows == {"catalog_quarantine": ("table", 6, 0), "catalog_versions": ("table", 2, 0), "catalog_items": ("table", 2, 1), "catalog_prices": ("table", 4, 2),
                    "current_catalog": ("view", 1, 0), "catalog_price_diff": ("view", 8, 0)}
    store = TableStore(spark, f"{scratch}/out")
    assert {r.filename for r in store.read("catalog_versions").collect()} == {"ts=2024-01-01/one two+3.json", "ts=2024-01-01/_hidden%.json"}
    assert {(r.file_path, r.content) for r in store.read("catalog_quarantine").collect()} == {(f"broken/{i}.json", t) for i, t in enumerate(broken)}
    assert spark.table("current_catalog").first().filename == "ts=2024-01-01/one two+3.json"
    write_file(f"{scratch}/in/new.json", json.dumps(document | {"effectiveDate": "2024-02-01"}))
    rows = {r.model: r.rows for r in jobs.build_catalog(spark, f"{scratch}/in", f"{scratch}/out", codes).collect()}
    assert rows["catalog_versions"] == 3 and spark.table("current_catalog").first().filename == "new.json"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_and_history(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    files = load(data_dir, scale)
    codes = set(pd.read_parquet(f"{data_dir}/{scale}/currency_codes.parquet").code)
    items = [(canonical(t), it.get("name")) for t in files.content for it in json.loads(t).get("items") or []]
    pairs = Counter(i for i in items if None not in i)
    prices = brute_prices(files)
    expected = {
        "not_null": sum(1 for i in items if None in i),
        "unique": sum(1 for n in pairs.values() if n > 1),
        "accepted_currency": sum(1 for p in prices if p[3] is not None and p[3] not in codes),
    }
    got = {r.check_name: r.failures for r in jobs.catalog_checks(spark, root).collect()}
    assert got == expected

    history = jobs.catalog_item_price_history(spark, root).collect()
    distinct = {(c, n, b, cur, a) for c, n, b, cur, a in prices if n is not None}
    assert len(history) == len(distinct)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_catalog_changes(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    top = {r.rn: r.catalog_hash for r in jobs.latest_two_versions(spark, root).collect()}
    diff = Counter((r.item_name, r.previous_amount, r.current_amount, r.change_type)
                   for r in jobs.catalog_price_diff(spark, root).collect() if r.change_type != "UNCHANGED")
    changes = jobs.catalog_changes(spark, root).collect()
    price = Counter((r.item_name, r.previous_amount, r.current_amount, r.change_type)
                    for r in changes if r.kind == "price")
    assert price == diff
    assert all(r.previous_quota is None and r.current_quota is None for r in changes if r.kind == "price")

    files = load(data_dir, scale)
    versions = {r.filename: r.catalog_hash for r in jobs.catalog_versions(spark, root).collect()}

    def first_quota(h):
        out = {}
        for path in sorted(p for p in files.file_path if versions[p] == h):
            doc = json.loads(files.set_index("file_path").content[path])
            for item in doc.get("items") or []:
                if item.get("name") is not None and item["name"] not in out:
                    out[item["name"]] = (item.get("quota") or {}).get("limit")
        return out

    cur, prev = first_quota(top.get(1)), first_quota(top.get(2))
    expected = {(n, prev[n], cur[n]) for n in cur.keys() & prev.keys() if cur[n] != prev[n]}
    got = {(r.item_name, r.previous_quota, r.current_quota) for r in changes if r.kind == "quota"}
    assert got == expected
    assert all(r.currency is None and r.change_type is None for r in changes if r.kind == "quota")


def test_schema_drift_skips_known_paths(spark, data_dir):
    docs = jobs.catalog_files(spark, f"{data_dir}/odd")
    drift = ops.schema_drift(docs)
    known = drift.select("path").limit(1)
    assert ops.schema_drift(docs, known).count() == max(drift.count() - 1, 0)


def test_documents_are_hashed_before_their_items_become_rows(spark):
    docs = spark.createDataFrame([("p", "{}")], "file_path STRING, content STRING")
    plan = ops.catalog_items(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" not in plan.lower().split("generate")[0] and "parse" not in plan.lower().split("generate")[0]
