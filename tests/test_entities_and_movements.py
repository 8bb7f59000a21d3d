"""Booking entities, revenue by currency, MRR movements, plan periods and billed prices against plain Python."""

import json
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from contrail.operators import bookings as booking_ops
from contrail.operators import catalog
from contrail.plans import bookings, revenue, stored


def test_booking_entities(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    people, legs, pairs = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in bookings.stage_bookings(spark, root).collect():
        key, leg = (r.source_system, r.booking_id), (r.origin, r.destination, r.departure_date, r.flight_number)
        people[key].add(r.passenger_name)
        legs[key].add(leg)
        pairs[key].add((r.passenger_name, leg))
    expected = {(*k, len(people[k]), len(legs[k]), len(people[k]) * len(legs[k]) - len(pairs[k])) for k in people}
    got = [tuple(r) for r in stored.booking_entities(spark, root).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_entity_ids_are_not_shuffled_to_find_repeated_rows(spark):
    n = 5000
    staged = spark.range(n).selectExpr("'one' source_system", "string(id) booking_id", "string(id % 90) passenger_name", "'AAA' origin", "'BBB' destination",
                                       "date'2025-01-01' departure_date", "string(id % 70) flight_number").cache()
    staged.count()

    def written():
        return spark.sparkContext._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
    before = written()
    for table in booking_ops.booking_entities(staged).values():
        assert len(table.collect()) == n
    shuffled = written() - before
    staged.unpersist()
    assert shuffled < n * 200  # an id alone has 64 bytes, and the four tables hold eight


def test_revenue_by_currency_counts_each_booking_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    latest = {}
    for r in bookings.vueling_docs(spark, root).collect():
        total, currency = (r.price.total, r.price.currency) if r.price else (None, None)
        version = [(v is not None, v or "") for v in (r.created_at, r.file_name)] + [(total is not None, total or 0.0), (currency is not None, currency or "")]
        latest[r.booking_reference] = max(latest.get(r.booking_reference, []), version)
    expected = defaultdict(lambda: [0, 0.0])
    for created, _, total, currency in latest.values():
        group = expected[created[1][:7] if created[0] else None, currency[1] if currency[0] else None]
        group[0] += 1
        group[1] += total[1]
    got = {(r.created_month and str(r.created_month)[:7], r.currency): [r.bookings, round(r.revenue or 0, 4)] for r in bookings.booking_revenue_by_currency_eur(spark, root).collect()}
    assert got == {k: [n, round(total, 4)] for k, (n, total) in expected.items()}


def test_movements_explain_every_change(spark, data_dir):
    rows = revenue.mrr_movements_monthly(spark, f"{data_dir}/sf0.01").collect()
    closing = {(r.currency_native, r.month): r.closing_mrr for r in rows}
    for r in rows:
        assert r.opening_mrr + r.new_mrr + r.reactivated_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr == r.closing_mrr
        before = date(r.month.year - (r.month.month == 1), (r.month.month - 2) % 12 + 1, 1)
        assert r.opening_mrr == closing.get((r.currency_native, before), 0)


def upload(day, name, *items):
    document = {"type": "T", "effectiveDate": f"{day}T00:00:00Z", "products": [{"name": "P", "category": "C"}],
                "items": [{"name": n, "product": "P", "visible": v, "phases": [{"billingPeriod": "MONTHLY", "recurringPrice": {"prices": [p]}}]} for n, v, p in items]}
    return f"catalog/effective_date={day}/ts={day}T00:00:00Z/{name}.json", json.dumps(document)


def test_plan_periods_and_billed_prices(spark):
    # Made-up catalogs: plan A changes in March, is gone in April and returns in May.
    docs = spark.createDataFrame([
        upload("2024-01-01", "a", ("A", True, "EUR 10.00"), ("B", True, "EUR 20.00")), upload("2024-02-01", "b", ("A", True, "EUR 11.00"), ("A", False, "EUR 1.00")),
        upload("2024-03-01", "c", ("A", False, "EUR 12.00")), upload("2024-04-01", "d", ("B", True, "EUR 20.00")), upload("2024-05-01", "e", ("A", False, "EUR 13.00")),
    ], "file_path STRING, content STRING")
    got = {(r.item_name, r.valid_from.month, r.valid_to and r.valid_to.month, r.visible, r.product_category) for r in catalog.plan_dimension(docs).collect()}
    assert got == {("A", 1, 3, True, "C"), ("A", 3, 4, False, "C"), ("A", 5, None, False, "C"), ("B", 1, 2, True, "C"), ("B", 4, 5, True, "C")}
    paid = [("e1", "P", "10.00", date(2024, 1, 31)), ("e2", "P", "10.00", date(2024, 2, 1)), ("e3", "P", "9.00", date(2023, 12, 31)), ("e4", "X", "9.00", date(2024, 9, 1)),
            ("e5", "P", "1.00", date(2024, 2, 9)), ("e6", "P", None, None)]
    renewals = spark.createDataFrame([(e, "c", p, "MONTHLY", "EUR", a and Decimal(a), d) for e, p, a, d in paid],
                                     "event_id STRING, client_code STRING, base_product STRING, billing_period STRING, currency_native STRING, "
                                     "amount_native DECIMAL(18,2), recognition_date DATE")
    got = {r.event_id: (r.status, r.catalog_effective_date) for r in catalog.billed_price_check(renewals, docs).collect()}
    assert got == {"e1": ("listed", datetime(2024, 1, 1)), "e2": ("off_price", datetime(2024, 2, 1)), "e3": ("no_catalog", None),
                   "e4": ("not_listed", datetime(2024, 5, 1)), "e5": ("listed", datetime(2024, 2, 1)), "e6": ("no_catalog", None)}
