"""Property tests: the parsers agree with Python's own date arithmetic and
string splitting on generated inputs (one Spark job per generated batch)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail import functions as fn
from contrail.operators import bookings as b
from contrail.operators import revenue as r

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

moments = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31)).map(
    lambda d: d.replace(microsecond=0))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: m - m % 15)


def render(moment, offset_minutes):
    sign = "-" if offset_minutes < 0 else "+"
    hh, mm = divmod(abs(offset_minutes), 60)
    return f"{moment.day:02d}/{MONTHS[moment.month - 1]}/{moment.year:04d}:{moment:%H:%M:%S} {sign}{hh:02d}{mm:02d}"


@SETTINGS
@given(st.lists(st.tuples(moments, offsets), min_size=1, max_size=40))
def test_offset_time_matches_python(spark, pairs):
    texts = [render(m, o) for m, o in pairs]
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [x.u for x in df.select(fn.offset_time_to_utc("s").alias("u")).collect()]
    expected = [m - dt.timedelta(minutes=o) for m, o in pairs]
    assert got == expected


field_text = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), max_size=8)


@SETTINGS
@given(st.lists(st.lists(field_text, min_size=1, max_size=14), min_size=1, max_size=30))
def test_positional_fields_match_python_split(spark, rows):
    lines = [",".join(fields) for fields in rows]
    df = spark.createDataFrame([(line, "f") for line in lines], "c1 STRING, file_name STRING")
    parsed = b.parse_amadeus(df).collect()
    text_fields = [(i, name) for i, (name, kind) in enumerate(b.AMADEUS_LAYOUT) if kind == "text"]
    for line, row in zip(lines, parsed):
        parts = line.split(",")
        for i, name in text_fields:
            assert row[name] == (parts[i] if i < len(parts) else "")
    counts = [x.n for x in df.select(fn.field_count("c1").alias("n")).collect()]
    assert counts == [len(line.split(",")) for line in lines]


amounts = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=2, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(amounts, st.sampled_from(["MONTHLY", "QUARTERLY", "ANNUAL"])), min_size=1, max_size=40))
def test_monthly_amount_rounds_half_up_once(spark, rows):
    df = spark.createDataFrame(rows, "amount_native DECIMAL(18,2), billing_period STRING")
    got = [x.mrr_native for x in r.with_monthly_amount(df).collect()]
    months = {"MONTHLY": 1, "QUARTERLY": 3, "ANNUAL": 12}

    def half_up(a, m):
        q = (a / m) if a >= 0 else -(-a / m)
        return (abs(a) / m).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP).copy_sign(q) if a else Decimal(0)

    from decimal import localcontext
    with localcontext() as ctx:
        ctx.prec = 50
        assert got == [half_up(a, months[p]) for a, p in rows]


price_texts = st.tuples(
    st.sampled_from(["", " ", "  "]), st.sampled_from(["EUR", "USD", "ZAR", "eur", ""]),
    st.sampled_from([" ", "  "]),
    st.one_of(st.decimals(min_value=0, max_value=99999, places=2, allow_nan=False).map(str),
              st.sampled_from(["4,000.00", "abc", "", "12.345", "-3.5"])),
    st.sampled_from(["", " ", " x"]),
).map(lambda t: "".join(t))


@SETTINGS
@given(st.lists(price_texts, min_size=1, max_size=40))
def test_price_split_matches_python(spark, texts):
    from decimal import InvalidOperation

    from contrail.operators.catalog import split_price

    currency, amount = split_price("p")
    df = spark.createDataFrame([(t,) for t in texts], "p STRING")
    got = [(x.c, x.a) for x in df.select(currency.alias("c"), amount.alias("a")).collect()]

    def expected(text):
        parts = text.split(" ")
        cur = parts[0].strip()
        raw = parts[1].strip() if len(parts) > 1 else ""
        try:
            value = Decimal(raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if raw else None
        except InvalidOperation:
            value = None
        return cur, value

    assert got == [expected(t) for t in texts]


quotes = st.tuples(
    st.dates(min_value=dt.date(2025, 1, 1), max_value=dt.date(2025, 3, 31)),
    st.sampled_from(["EUR", "USD", "usd"]),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=5, places=6, allow_nan=False)),
)


@SETTINGS
@given(st.lists(quotes, min_size=1, max_size=60))
def test_monthly_rate_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "rate_date DATE, currency STRING, eur_per_unit DECIMAL(18,6)")
    got = {(x.currency, x.fx_month): x.eur_per_unit for x in r.monthly_fx_rates(df).collect()}
    expected = {}
    for day, cur, rate in rows:
        key = (cur, day.replace(day=1))
        best = expected.get(key)
        rank = (day, rate is not None, rate if rate is not None else Decimal(0))
        if best is None or rank > best[0]:
            expected[key] = (rank, rate)
    assert got == {k: v[1] for k, v in expected.items()}


summaries = st.lists(st.tuples(st.sampled_from(["Amadeus", "Sabre"]), st.integers(0, 30), st.integers(1, 6)),
                     min_size=1, max_size=50, unique_by=lambda t: (t[0], t[1]))


@SETTINGS
@given(summaries)
def test_top_routes_keep_every_tie(spark, rows):
    data = [(s, f"O{o}", "DST", seg, 1) for s, o, seg in rows]
    df = spark.createDataFrame(data, "source_system STRING, origin STRING, destination STRING, segments BIGINT, "
                                     "bookings BIGINT")
    got = {(x.source_system, x.origin): x.route_rank for x in b.top_routes_per_source(df, n=3).collect()}
    expected = {}
    for source, origin, _, segments, _ in data:
        rank = 1 + sum(1 for other in data if other[0] == source and other[3] > segments)
        if rank <= 3:
            expected[(source, origin)] = rank
    assert got == expected
