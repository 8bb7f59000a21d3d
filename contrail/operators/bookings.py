"""Booking feeds: parse, flatten, unify, and summarise.

Two feeds deliver one comma-separated line per passenger and flight; the third
delivers nested booking documents. All three are conformed to one canonical
passenger-by-flight table (``stage_bookings``) from which the booking
dimension and the route summaries are computed. Values are not harmonised:
each feed keeps its own codes, and a locator used by two feeds is two bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import (
    date_strict,
    field,
    field_count,
    iso_timestamp_ntz,
    null_token,
    surrogate_key,
    timestamp_ntz_strict,
)
from contrail.operators.core import approx_distinct, conform, flatten, latest_per_key, top_n_per_group

# Positional layouts of the delimited feeds: (column, kind) for fields 1..11.
AMADEUS_LAYOUT = [
    ("record_locator", "text"), ("creation_date", "timestamp"), ("pax_type", "text"),
    ("pax_name", "text"), ("dep_stn", "text"), ("arr_stn", "text"), ("flight_num", "text"),
    ("dep_date", "date"), ("booking_sts", "text"), ("fare_basis", "text"), ("tkt_number", "text"),
]
SABRE_LAYOUT = [
    ("pnr", "text"), ("create_date_utc", "timestamp"), ("passenger_name", "text"),
    ("frequent_flyer_number", "text"), ("origin", "text"), ("destination", "text"),
    ("flight_number", "text"), ("departuredate", "date"), ("status", "text"), ("class", "text"),
    ("ticketnumber", "text"),
]
FIELDS_PER_LINE = 11
TIMESTAMP_FIELD = 2
DATE_FIELD = 8

SOURCE_AMADEUS = "Amadeus"
SOURCE_SABRE = "Sabre"
SOURCE_VUELING = "Vueling"


def parse_delimited(lines: DataFrame, layout: list[tuple[str, str]], line_col: str = "c1") -> DataFrame:
    """Split each line into the layout's typed fields.

    Text fields are kept exactly ('' stays ''); time and date fields that are
    empty or invalid become NULL. Fields past the layout are ignored.
    """
    cols = []
    for i, (name, kind) in enumerate(layout, start=1):
        raw = field(line_col, i)
        if kind == "timestamp":
            raw = timestamp_ntz_strict(raw)
        elif kind == "date":
            raw = date_strict(raw)
        cols.append(raw.alias(name))
    return lines.select(*cols)


def type_fields(fields: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Type a frame that already holds the layout's fields as named text columns
    (as read by :func:`contrail.sources.read_delimited_columns`)."""
    cols = []
    for name, kind in layout:
        c = F.col(name)
        if kind == "timestamp":
            c = timestamp_ntz_strict(c)
        elif kind == "date":
            c = date_strict(c)
        cols.append(c.alias(name))
    return fields.select(*cols)


def parse_amadeus(lines: DataFrame) -> DataFrame:
    return parse_delimited(lines, AMADEUS_LAYOUT)


def parse_sabre(lines: DataFrame) -> DataFrame:
    return parse_delimited(lines, SABRE_LAYOUT)


def line_problem(line: Column | str = "c1") -> Column:
    """Why a line does not fit the eleven-field layout, or NULL when it does.

    The first failing of 'field_count', 'bad_timestamp', 'bad_date'.
    """
    return (
        F.when(field_count(line) != FIELDS_PER_LINE, F.lit("field_count"))
        .when(timestamp_ntz_strict(field(line, TIMESTAMP_FIELD)).isNull(), F.lit("bad_timestamp"))
        .when(date_strict(field(line, DATE_FIELD)).isNull(), F.lit("bad_date"))
    )


def untyped_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines to quarantine, with the reason and their field count."""
    return (
        lines.select(F.lit(feed).alias("feed"), "file_name", "c1",
                     field_count("c1").alias("fields"), line_problem("c1").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def unparsed_line_counts(lines: DataFrame) -> DataFrame:
    """Count lines per reason they fail the layout (for load monitoring)."""
    return lines.select(line_problem("c1").alias("reason")).where("reason IS NOT NULL").groupBy("reason").count()


def flatten_vueling(bookings: DataFrame) -> DataFrame:
    """One row per booking x passenger x flight of the nested feed.

    An empty or NULL passenger or flight list gives no rows. The booking's
    price repeats on every row, so it must never be summed at this grain.
    """
    legs = flatten(flatten(bookings.select("booking_reference", "created_at", "price", "passengers", "flights"),
                           "passengers", "p"), "flights", "f")
    return (
        legs.select(
            "booking_reference",
            iso_timestamp_ntz("created_at").alias("creation_date"),
            F.col("p.name").alias("pax_name"),
            F.col("p.type").alias("pax_type"),
            F.col("f.origin").alias("dep_stn"),
            F.col("f.destination").alias("arr_stn"),
            F.col("f.flight_number").alias("flight_num"),
            date_strict("f.departure_date").alias("dep_date"),
            F.col("price.currency").alias("currency"),
            F.col("price.total").cast("double").alias("price_total"),
        )
    )


def null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace the text 'null' (any letter case, untrimmed) by NULL in string columns."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields
                                                         if f.dataType.simpleString() == "string"}
    return df.select(*[null_token(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def conform_amadeus(flat: DataFrame, loaded_at: Column) -> DataFrame:
    return conform(flat, {
        "booking_id": "record_locator", "booking_created_at": "creation_date", "passenger_name": "pax_name",
        "passenger_type": "pax_type", "origin": "dep_stn", "destination": "arr_stn",
        "flight_number": "flight_num", "departure_date": "dep_date", "status": "booking_sts",
        "fare_basis": "fare_basis", "ticket_number": "tkt_number",
        "source_system": F.lit(SOURCE_AMADEUS), "loaded_at": loaded_at,
    }, schemas.STAGED_BOOKING)


def conform_sabre(flat: DataFrame, loaded_at: Column) -> DataFrame:
    return conform(flat, {
        "booking_id": "pnr", "booking_created_at": "create_date_utc", "passenger_name": "passenger_name",
        "origin": "origin", "destination": "destination", "flight_number": "flight_number",
        "departure_date": "departuredate", "status": "status", "ticket_number": "ticketnumber",
        "class": "class", "source_system": F.lit(SOURCE_SABRE), "loaded_at": loaded_at,
    }, schemas.STAGED_BOOKING)


def conform_vueling(flat: DataFrame, loaded_at: Column) -> DataFrame:
    return conform(flat, {
        "booking_id": "booking_reference", "booking_created_at": "creation_date", "passenger_name": "pax_name",
        "passenger_type": "pax_type", "origin": "dep_stn", "destination": "arr_stn",
        "flight_number": "flight_num", "departure_date": "dep_date", "currency": "currency",
        "price_total": "price_total", "source_system": F.lit(SOURCE_VUELING), "loaded_at": loaded_at,
    }, schemas.STAGED_BOOKING)


def unify_bookings(*conformed: DataFrame) -> DataFrame:
    """Bag union of conformed feeds by column name; duplicates stay."""
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df)
    return out


def stage_bookings(amadeus_lines: DataFrame, sabre_lines: DataFrame, vueling_docs: DataFrame,
                   loaded_at: Column | None = None) -> DataFrame:
    """Parse, conform and unite the three feeds; nothing removed or merged.

    ``loaded_at`` defaults to the query's start time, equal on every row.
    """
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    return unify_bookings(
        conform_amadeus(parse_amadeus(amadeus_lines), loaded_at),
        conform_sabre(parse_sabre(sabre_lines), loaded_at),
        conform_vueling(flatten_vueling(vueling_docs), loaded_at),
    )


def booking_dimension(bookings: DataFrame) -> DataFrame:
    """One row per (booking_id, source_system) with a surrogate key.

    The sample route is the origin and destination of the group's earliest leg
    (smallest departure date, then origin, then destination): repeatable and a
    real leg of the booking.
    """
    return (
        bookings.groupBy("booking_id", "source_system")
        .agg(F.min("booking_created_at").alias("booking_created_at"),
             F.min(F.struct("departure_date", "origin", "destination")).alias("_leg"))
        .select("booking_id", "source_system",
                surrogate_key("source_system", "booking_id").alias("booking_sk"),
                "booking_created_at",
                F.col("_leg.origin").alias("any_origin"),
                F.col("_leg.destination").alias("any_destination"))
    )


def route_summary(bookings: DataFrame) -> DataFrame:
    """Segments, distinct bookings and distinct passenger names per source and route.

    The distinct counts are planned by Spark as an aggregate on (route, value)
    first, so a busy route is spread over many tasks before its final count.
    """
    return bookings.groupBy("source_system", "origin", "destination").agg(
        F.count(F.lit(1)).alias("segments"),
        F.countDistinct("booking_id").alias("bookings"),
        F.countDistinct("passenger_name").alias("passengers"),
    )


def route_summary_all_sources(bookings: DataFrame) -> DataFrame:
    """Route totals over all feeds; a locator in two feeds counts as two bookings."""
    return bookings.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("segments"),
        F.countDistinct("source_system", "booking_id").alias("bookings"),
        F.countDistinct("passenger_name").alias("passengers"),
        F.countDistinct("source_system").alias("sources"),
    )


def top_routes_per_source(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes of each source by segments; ties share a rank."""
    ranked = top_n_per_group(
        summary.where(F.col("origin").isNotNull() & F.col("destination").isNotNull()),
        ["source_system"], [F.col("segments").desc()], n, rank_col="route_rank",
    )
    return ranked.select("source_system", "origin", "destination", "segments", "bookings",
                         F.col("route_rank").cast("int"))


def cross_feed_booking_ids(bookings: DataFrame) -> DataFrame:
    """Locators used by more than one feed, with the feeds and their row count."""
    return (
        bookings.where(F.col("booking_id").isNotNull() & (F.col("booking_id") != ""))
        .groupBy("booking_id")
        .agg(F.countDistinct("source_system").alias("sources"),
             F.array_sort(F.collect_set("source_system")).alias("source_list"),
             F.count(F.lit(1)).alias("rows"))
        .where(F.col("sources") >= 2)
    )


BUSINESS_COLUMNS = [c for c in schemas.column_names(schemas.STAGED_BOOKING) if c != "loaded_at"]


def duplicate_booking_rows(bookings: DataFrame) -> DataFrame:
    """Staged rows delivered more than once, identical in every business column."""
    return (
        bookings.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("booking_id", "source_system", "passenger_name", "flight_number", "departure_date", "copies")
    )


def daily_bookings_created(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("source_system", F.to_date("booking_created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.countDistinct("booking_id").alias("bookings"),
        F.countDistinct("passenger_name").alias("passengers"),
    )


def passenger_type_mix(bookings: DataFrame) -> DataFrame:
    """Segments per source and raw passenger type, with the type's share of the source."""
    from pyspark.sql.window import Window
    counts = bookings.groupBy("source_system", "passenger_type").agg(F.count(F.lit(1)).alias("segments"))
    total = F.sum("segments").over(Window.partitionBy("source_system"))
    return counts.withColumn("share", (F.col("segments") / total).cast("double"))


def approx_route_summary(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("source_system", "origin", "destination").agg(
        F.count(F.lit(1)).alias("segments"),
        approx_distinct("booking_id").alias("bookings_approx"),
        approx_distinct("passenger_name").alias("passengers_approx"),
    )


# Rank accuracy of the approximate percentiles: relative rank error 1/10000.
PERCENTILE_ACCURACY = 10_000


def booking_lead_time_quantiles(bookings: DataFrame) -> DataFrame:
    lead = F.datediff(F.col("departure_date"), F.to_date("booking_created_at"))
    q = F.percentile_approx(lead, [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        bookings.where(F.col("booking_created_at").isNotNull() & F.col("departure_date").isNotNull()
                       & F.col("origin").isNotNull())
        .groupBy("source_system", "origin")
        .agg(F.count(F.lit(1)).alias("segments"), q.alias("_q"))
        .select("source_system", "origin", "segments",
                F.col("_q")[0].cast("int").alias("p50_lead_days"),
                F.col("_q")[1].cast("int").alias("p90_lead_days"))
    )


def route_revenue_monthly(vueling_docs: DataFrame) -> DataFrame:
    """Booking revenue of the nested feed per creation month, route and currency.

    The booking price repeats on every passenger-and-leg row of the staged
    table, so revenue is taken from the documents instead. Exact repeats of a
    document count once; a locator re-sent with a later creation time counts
    only in its latest version (different bookings that share a locator and a
    creation time each count). Each booking's price goes to the route of its
    first leg (earliest departure date, then origin, then destination).
    Bookings without flights or price are left out.
    """
    docs = vueling_docs.where(F.col("booking_reference").isNotNull()).select(
        "booking_reference", iso_timestamp_ntz("created_at").alias("created"), "flights",
        F.col("price.currency").alias("currency"), F.col("price.total").cast("decimal(18,2)").alias("amount"),
    ).distinct()
    newest = docs.groupBy("booking_reference").agg(F.max("created").alias("_newest"))
    latest = docs.join(newest, "booking_reference").where(F.col("created").eqNullSafe(F.col("_newest")))
    leg_key = F.array_min(F.transform("flights", lambda f: F.struct(
        f["departure_date"].isNull().alias("no_date"), f["departure_date"].alias("date"),
        f["origin"].isNotNull().alias("has_origin"), f["origin"].alias("origin"),
        f["destination"].isNotNull().alias("has_destination"), f["destination"].alias("destination"))))
    return (
        latest.where(F.col("amount").isNotNull())
        .select(F.trunc(F.to_date("created"), "month").alias("created_month"), leg_key.alias("leg"), "currency",
                "amount")
        .where(F.col("leg").isNotNull())
        .groupBy("created_month", F.col("leg.origin").alias("origin"), F.col("leg.destination").alias("destination"),
                 "currency")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    )


def booking_revenue_by_currency(vueling_docs: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """Booking revenue of the nested feed per creation month and currency, also in EUR.

    A re-sent booking counts in its latest version, and its price once, however
    many passengers and flights it has. A month without a rate has no EUR value.
    """
    docs = vueling_docs.select("booking_reference", iso_timestamp_ntz("created_at").alias("created"), "file_name",
                               F.col("price.total").alias("total"), F.col("price.currency").alias("currency"))
    latest = latest_per_key(docs, ["booking_reference"], [F.col(c) for c in ("created", "file_name", "total", "currency")],
                            payload=["created", "total", "currency"])
    sums = latest.groupBy(F.trunc(F.to_date("created"), "month").alias("created_month"), "currency").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total").alias("revenue"))
    rates = fx_monthly.select("currency", F.col("fx_month").alias("created_month"), "eur_per_unit")
    return sums.join(rates, ["currency", "created_month"], "left").select(
        "created_month", "currency", "bookings", "revenue", "eur_per_unit",
        (F.col("revenue") * F.col("eur_per_unit").cast("double")).alias("revenue_eur"))


def booking_entities(staged: DataFrame) -> dict[str, DataFrame]:
    """The tables ``booking``, ``passenger`` and ``segment``, and ``pair``: who is on which segment.

    Ids are hashes of what identifies a row, so they are the same on every run;
    NULL and empty text give different ids.
    """
    def entity_id(*columns: str) -> Column:
        return F.sha2(F.to_json(F.struct(*columns)), 256)

    booking = ("source_system", "booking_id")
    segment = ("origin", "destination", "departure_date", "flight_number")
    keys = {"booking_key": booking, "passenger_key": (*booking, "passenger_name"), "segment_key": (*booking, *segment)}

    def entity(columns: tuple[str, ...], ids: tuple[str, ...], kept: tuple[str, ...]) -> DataFrame:
        # ids are longer than what they stand for, so they are made once repeated rows are gone
        return staged.select(*columns).distinct().select(*(entity_id(*keys[name]).alias(name) for name in ids), *kept)

    return {"booking": entity(booking, ("booking_key",), booking),
            "passenger": entity((*booking, "passenger_name"), ("passenger_key", "booking_key"), ("passenger_name",)),
            "segment": entity((*booking, *segment), ("segment_key", "booking_key"), segment),
            "pair": entity((*booking, "passenger_name", *segment), ("booking_key", "passenger_key", "segment_key"), ())}


def booking_completeness(entities: dict[str, DataFrame]) -> DataFrame:
    """Passengers and segments per booking, and how many pairs of them have no row."""
    def counted(name: str, column: str) -> DataFrame:
        return entities[name].groupBy("booking_key").agg(F.count(F.lit(1)).alias(column))

    return (entities["booking"].join(counted("passenger", "passengers"), "booking_key").join(counted("segment", "segments"), "booking_key")
            .join(counted("pair", "pairs"), "booking_key")
            .select("source_system", "booking_id", "passengers", "segments", (F.col("passengers") * F.col("segments") - F.col("pairs")).alias("missing_pairs")))
