"""The clean booking table, client exports and retention on small rows that the tests make up."""

from datetime import date
from decimal import Decimal

from compare import diff

from contrail.operators import cleaning, client_reports, revenue
from contrail.plans import reference_sql, stored
from contrail.schemas import VUELING_BOOKING


def test_clean_bookings_like_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert diff(stored.clean_bookings(spark, root), reference_sql("contrail.plans.stored", "clean_bookings"), root) is None


def test_lines_are_mended_and_values_harmonised(spark):
    first = ["AB12,2024-01-02 03:04:05,ADT,LUBEL, JR, III/ANNA MS,eye,paz,QA1,2024-02-01,OK,BOW,08", "AB12,2024-01-02 03:04:05,a,LUBEL, JR, III/ANNA MS , EYE,PAZ,QA1,2024-02-01,OK,BOW,08",
             "AB13,2024-01-02 03:04:05,A,A", None]
    second = ["CD34,2024-01-02 03:04:05,PEUR/HAL,,EYE,BDM,QA2,31/12/2024,OK,W,09", "CD35,x,NULL,,EYE,BDM,QA2,31/02/2024,OK,W,09"]
    flight = [("EYE", "BDM", "QA3", "2024-03-01")]
    third = [("R", "2024-01-01T00:00:00Z", (1.0, "eur"), [("Old", "I")], flight), ("R", "2024-01-02T00:00:00Z", (2.0, "eur"), [("New", "I"), ("New", "infant")], flight)]
    docs = spark.createDataFrame([], VUELING_BOOKING).select("booking_reference", "created_at", "price", "passengers", "flights")
    price, people, legs = (docs.schema[c].dataType for c in ("price", "passengers", "flights"))
    made = [(r, c, dict(zip(("total", "currency"), p)), [dict(zip(("name", "type"), x)) for x in n], [dict(zip(("origin", "destination", "flight_number", "departure_date"), x)) for x in f])
            for r, c, p, n, f in third]
    nested = spark.createDataFrame(made, f"booking_reference STRING, created_at STRING, price {price.simpleString()}, passengers {people.simpleString()}, flights {legs.simpleString()}")
    rows = cleaning.clean_bookings(*(spark.createDataFrame([(x,) for x in lines], "c1 STRING") for lines in (first, second)), nested.selectExpr("*", "'f' file_name")).collect()
    kept = {(r.booking_id, r.passenger_name, r.passenger_type, r.origin, r.departure_date, r.currency) for r in rows if not r.missing}
    assert kept == {("AB12", "LUBEL, JR, III/ANNA MS", "adult", "EYE", date(2024, 2, 1), None), ("CD34", "PEUR/HAL", None, "EYE", date(2024, 12, 31), None),
                    ("R", "New", "infant", "EYE", date(2024, 3, 1), "EUR")}
    assert {(r.booking_id, tuple(r.missing)) for r in rows if r.missing} == {
        ("AB13", cleaning.REQUIRED[2:]), (None, cleaning.REQUIRED), ("CD35", ("passenger_name", "departure_date"))} and len(rows) == 6


def test_exports_hold_one_client_each(spark, scratch):
    codes = ["air", "AIR", "", "a/b c", "none"]
    clients = spark.createDataFrame([(c,) for c in codes + ["air"]], "client_code STRING")
    rows = [(c, "EUR", date(2024, m, 1), Decimal(1)) for c in ["air", "air", "AIR", "", "a/b c", "stranger", None] for m in (1, 2)]
    fact = spark.createDataFrame(rows, "client_code STRING, reporting_currency STRING, recognition_month DATE, mrr_reporting_currency DECIMAL(28,6)")
    fact = fact.selectExpr(*(c if c in fact.columns else f"'secret' {c}" if c in client_reports.INTERNAL else f"CAST(NULL AS STRING) {c}" for c in revenue.FACT_COLUMNS))
    for wanted in (fact, fact.where("client_code = 'air'")):  # the second run holds nothing of the first
        path = client_reports.write_exports(clients, wanted, f"{scratch}/exports")
        got = {tuple(r) for r in client_reports.exported_rows(spark, path).collect()}
        many = {r.client_code: r["count"] for r in wanted.groupBy("client_code").count().collect()}
        assert got == {(c, many.get(c, 0), min(many.get(c, 0), 2)) for c in codes}
    folders = spark.read.text(path).groupBy("client").agg({"value": "collect_list"}).collect()
    assert len(folders) == len(codes) and not any("secret" in str(f) or "stranger" in str(f) for f in folders)


def test_retention_counts_returning_subscriptions(spark):
    paid = [("s1", 1, "MONTHLY"), ("s1", 2, "MONTHLY"), ("s1", 2, "MONTHLY"), ("s1", 5, "MONTHLY"), ("s2", 1, "QUARTERLY"), ("s3", 4, "ANNUAL"), (None, 6, "MONTHLY")]
    rows = [(s, "EUR", date(2024, m, 1), p, Decimal(3), None) for s, m, p in paid]
    payments = spark.createDataFrame(rows, "subscription_id STRING, currency_native STRING, recognition_month DATE, billing_period STRING, mrr_native DECIMAL(18,6), quota_to_date DATE")
    got = [tuple(r)[2:] for r in revenue.subscription_retention(payments).orderBy("cohort_month", "month").collect()]
    assert got == [(0, 2, 2, 1.0), (1, 2, 2, 1.0), (2, 2, 1, 0.5), (3, 2, 0, 0.0), (4, 2, 1, 0.5), (0, 1, 1, 1.0), (1, 1, 1, 1.0)]
