"""Small made-up deliveries whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import bookings as b
from contrail.operators import revenue as r


def line(*fields):
    return ",".join(fields), "delivery"


def booking_inputs(spark):
    # Made up for the test: travellers, locators and flights do not exist.
    amadeus = spark.createDataFrame([
        line("QQAA01", "2023-03-04 06:07:08", "A", "OAK/TESS", "OSL", "TRD", "ZZ11", "2023-04-01", "HK", "F1", "0001"),
        line("QQAA01", "2023-03-04 06:07:08", "C", "OAK/FINN", "OSL", "TRD", "ZZ11", "2023-04-01", "HK", "F1", "0002"),
        line("QQAA02", "2023-03-05 10:00:00", "A", "ELM/ROSA", "OSL", "TRD", "ZZ13", "2023-04-02", "XX", "F2", ""),
    ], schemas.AMADEUS_FEED)
    sabre = spark.createDataFrame([
        line("QQSS01", "2023-05-01 00:00:00", "PINE/OTTO", "", "HEL", "RIX", "ZY7", "2023-06-01", "OK", "CABIN", ""),
        line("QQSS02", "2023-05-02 12:30:00", "PINE/OTTO", "", "RIX", "HEL", "ZY8", "2023-06-09", "OK", "", "77"),
    ], schemas.SABRE_FEED)

    def trip(*stops):
        return [{"departure_date": f"2023-08-0{i}", "origin": x, "destination": y, "flight_number": f"ZX{i}"}
                for i, (x, y) in enumerate(zip(stops, stops[1:]), 1)]

    def people(*names):
        return [{"name": n, "seat": None, "type": "adult"} for n in names]

    nested = spark.createDataFrame([
        ("QQVV01", "2023-07-01T01:02:03Z", people("Birch Ada", "Birch Åke", "Birch Eva"), trip("TLL", "VNO", "TLL"),
         {"currency": "SEK", "total": 1234.5}, "delivery"),
        ("QQVV02", "2023-07-02T00:00:00Z", people("Larch Ivo"), trip("VNO", "TLL"), None, "delivery"),
        ("QQVV03", "2023-07-03T00:00:00Z", [], trip("VNO", "TLL"), None, "delivery"),
    ], schemas.VUELING_FEED)
    return amadeus, sabre, nested


def test_bookings_golden(spark):
    staged = b.stage_bookings(*booking_inputs(spark))
    assert staged.count() == 3 + 2 + (3 * 2 + 1)  # passengers times legs
    summary = {(x.origin, x.destination): (x.segments, x.bookings, x.passengers) for x in b.route_summary(staged).collect()}
    assert summary == {("OSL", "TRD"): (3, 2, 3), ("HEL", "RIX"): (1, 1, 1), ("RIX", "HEL"): (1, 1, 1),
                       ("TLL", "VNO"): (3, 1, 3), ("VNO", "TLL"): (4, 2, 4)}
    # the booking's one price stands on each of its rows
    prices = {(x.booking_id, x.price_total) for x in staged.where("booking_id LIKE 'QQV%'").collect()}
    assert prices == {("QQVV01", 1234.5), ("QQVV02", None)}
    # an empty ticket number stays empty text
    assert [x.ticket_number for x in staged.where("booking_id IN ('QQAA02', 'QQSS01')").collect()] == ["", ""]


def revenue_inputs(spark):
    # Made up for the test: three clients with round rates, so that results can be read off.
    clients = spark.createDataFrame([("TT01", "One", "Asia/Tokyo", "JPY"), ("TT02", "Two", "UTC", "CHF"), ("TT03", "Three", "UTC", "EUR")],
                                    schemas.CLIENT_SETTINGS)

    def event(n, client, currency, amount, start, end, success="true"):
        return (f"e{n}", "SubscriptionRenewedEvent", success, client, f"s{n}", f"i{n}", currency, amount, f"1{n}/Feb/2024:12:00:00 +0000",
                None, None, start, end, None, None, None, None, "delivery")

    events = spark.createDataFrame([
        event(1, "TT01", "JPY", "8000", "2024-02-01", "2024-03-01"),
        event(2, "TT02", "CHF", "1200.00", "2024-02-01", "2025-01-31"),
        event(3, "TT03", "CHF", "100.00", "2024-02-01", "2024-05-01"),
        event(4, "TT03", "EUR", "7.00", "2024-02-01", "2024-03-01", success="false"),
    ], schemas.RENEWAL_EVENTS)
    rates = spark.createDataFrame([("2024-02-29", "JPY", "0.00625"), ("2024-02-29", "CHF", "1.05"), ("2024-02-28", "CHF", "9.00"),
                                   ("2024-02-29", "EUR", "1"), (None, "JPY", "3")], schemas.FX_QUOTES)
    return r.stage_subscription_events(events), r.stage_clients(clients), r.stage_fx_rates(rates)


def test_mrr_golden(spark):
    events, clients, rates = revenue_inputs(spark)
    monthly = r.monthly_fx_rates(rates)
    fact = r.mrr_fact(events, clients, monthly)
    got = {x.client_code: (x.billing_period, x.recognition_month, x.mrr_native, x.mrr_eur, x.mrr_reporting_currency) for x in fact.collect()}
    month = dt.date(2024, 2, 1)
    assert got == {
        "TT01": ("MONTHLY", month, Decimal("8000"), Decimal("50"), Decimal("8000")),      # 8000 x 0.00625
        "TT02": ("ANNUAL", month, Decimal("100"), Decimal("105"), Decimal("100")),        # 1200 / 12 x 1.05
        "TT03": ("QUARTERLY", month, Decimal("33.333333"), Decimal("35"), Decimal("35")),  # 100 / 3 x 1.05
    }
    assert [tuple(x) for x in r.consolidated_mrr_monthly_eur(fact).collect()] == [(month, Decimal("190"))]
    at_risk = r.at_risk_mrr_monthly_eur(r.mrr_fact(events, clients, monthly, success=False)).first()
    assert (at_risk.failed_events, at_risk.mrr_eur_at_risk) == (1, Decimal("7"))


def test_monthly_rate_is_latest_day_then_highest(spark):
    rates = spark.createDataFrame([
        ("2025-07-30", "USD", "0.90"), ("2025-07-31", "USD", "0.93"), ("2025-07-31", "USD", "0.95"),
        ("2025-07-31", "USD", "oops"), ("2025-08-01", "USD", "1.00"), ("2025-07-31", "usd", "0.50"),
        ("bad", "USD", "9.00"),
    ], schemas.FX_QUOTES)
    got = {(x.currency, x.fx_month): x.eur_per_unit for x in r.monthly_fx_rates(r.stage_fx_rates(rates)).collect()}
    assert got == {("USD", dt.date(2025, 7, 1)): Decimal("0.950000"), ("USD", dt.date(2025, 8, 1)): Decimal("1.000000"),
                   ("usd", dt.date(2025, 7, 1)): Decimal("0.500000")}


def test_billing_period_edges(spark):
    spans = [79, 80, 100, 101, 182, 359, 360, 370, 371]
    rows = [(f"e{s}", "", dt.date(2025, 1, 1), dt.date(2025, 1, 1) + dt.timedelta(days=s)) for s in spans]
    rows += [("hint", "QUARTERLY", None, None), ("space", " ANNUAL", None, None), ("semi", "SEMIANNUAL", None, None),
             ("none", "", None, None)]
    df = spark.createDataFrame(rows, "event_id STRING, billing_period_hint STRING, quota_from_date DATE, "
                                     "quota_to_date DATE")
    got = {x.event_id: x.billing_period for x in r.with_billing_period(df).collect()}
    assert got == {"e79": "MONTHLY", "e80": "QUARTERLY", "e100": "QUARTERLY", "e101": "MONTHLY", "e182": "MONTHLY",
                   "e359": "MONTHLY", "e360": "ANNUAL", "e370": "ANNUAL", "e371": "MONTHLY", "hint": "QUARTERLY",
                   "space": "MONTHLY", "semi": "MONTHLY", "none": "MONTHLY"}


def test_reporting_rate_zero_or_missing(spark):
    df = spark.createDataFrame([
        (Decimal("10.000000"), Decimal("2.000000"), Decimal("0.000000")),
        (Decimal("10.000000"), Decimal("2.000000"), None),
        (Decimal("1.000000"), Decimal("0.370369"), Decimal("3.000000")),
        (Decimal("1.000000"), None, Decimal("3.000000")),
    ], "mrr_native DECIMAL(18,6), eur_per_unit_native DECIMAL(18,6), eur_per_unit_reporting DECIMAL(18,6)")
    got = [(x.mrr_eur, x.mrr_reporting_currency) for x in r.with_converted_amounts(df).collect()]
    assert got[0] == (Decimal("20.000000"), None)
    assert got[1] == (Decimal("20.000000"), None)
    # 0.370369 / 3 = 0.1234563333...: rounded once, half up
    assert got[2] == (Decimal("0.370369"), Decimal("0.123456"))
    assert got[3] == (None, None)


def test_recognition_fallbacks(spark):
    df = spark.createDataFrame([
        (dt.date(2025, 7, 3), dt.date(2025, 6, 1), None, dt.datetime(2025, 5, 1), "UTC"),
        (None, dt.date(2025, 6, 2), dt.date(2025, 5, 1), dt.datetime(2025, 5, 1), "UTC"),
        (None, None, dt.date(2025, 5, 1), dt.datetime(2025, 4, 1), "UTC"),
        (None, None, None, dt.datetime(2025, 7, 1, 5, 0), "America/Mexico_City"),
        (None, None, None, dt.datetime(2025, 7, 1, 5, 0), None),
    ], "quota_from_date DATE, paid_from_date DATE, invoice_date DATE, event_ts_utc TIMESTAMP_NTZ, "
       "reporting_timezone STRING")
    got = [x.recognition_month for x in r.with_recognition(df).collect()]
    assert got == [dt.date(2025, 7, 1), dt.date(2025, 6, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1), None]


def test_flatten_skips_empty_lists(spark):
    _, _, vueling = booking_inputs(spark)
    flat = b.flatten_vueling(vueling)
    assert flat.where(F.col("booking_reference") == "QQVV03").count() == 0
    assert flat.where(F.col("booking_reference") == "QQVV01").count() == 6


def test_delimited_edge_lines(spark):
    lines = spark.createDataFrame([
        ("X1,2025-01-01 10:00:00,A,DOE, JOHN MR,MAD,CDG,IB1,2025-02-01,HK,Y,0123", "f"),  # comma inside a name
        ("X2,2025-01-01 10:00:00,A", "f"),  # cut short
        ("X3,2025-13-01 10:00:00,A,DOE/J,MAD,CDG,IB1,2025-02-01,HK,Y,", "f"),  # impossible month
        ("X4,2025-01-01 10:00:00,A,DOE/J,MAD,CDG,IB1,31/12/2024,HK,Y,", "f"),
        ("X5,2025-01-01 10:00:00,A,DOE/J,mad,CDG,IB1,2025-02-01,HK,Y,0099", "f"),
    ], schemas.AMADEUS_FEED)
    flat = {x.record_locator: x for x in b.parse_amadeus(lines).collect()}
    assert flat["X1"].dep_stn == " JOHN MR" and flat["X1"].tkt_number == "Y" and flat["X1"].dep_date is None
    assert flat["X2"].pax_type == "A" and flat["X2"].pax_name == "" and flat["X2"].dep_date is None
    assert flat["X3"].creation_date is None
    assert flat["X4"].dep_date is None
    assert flat["X5"].dep_stn == "mad" and flat["X5"].tkt_number == "0099"
    bad = {x.c1.split(",")[0]: (x.reason, x.fields) for x in b.untyped_lines(lines, "amadeus").collect()}
    assert bad == {"X1": ("field_count", 12), "X2": ("field_count", 3), "X3": ("bad_timestamp", 11),
                   "X4": ("bad_date", 11)}


def test_staging_options(spark):
    # A made-up event with a +0300 offset and a fractional amount.
    raw = spark.createDataFrame([("e1", "SubscriptionRenewedEvent", "TRUE", "AA00", "s", "i", "EUR", "49.50",
                                  "01/Jan/2023:02:00:00 +0300", None, None, None, None, None, None, None, None, "f")],
                                schemas.RENEWAL_EVENTS)
    default = r.stage_subscription_events(raw).first()
    assert default.event_ts_utc == dt.datetime(2022, 12, 31, 23, 0) and default.amount_native == Decimal("49.50")
    literal = r.stage_subscription_events(raw, amount_scale=0, keep_wall_clock=True).first()
    assert literal.event_ts_utc == dt.datetime(2023, 1, 1, 2, 0) and literal.amount_native == Decimal("50.00")
    assert default.is_success is True and default.billing_period_hint == ""
