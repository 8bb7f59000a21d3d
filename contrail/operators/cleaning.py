"""One clean booking table from the three feeds.

Staged bookings keep what the feeds deliver. Here broken lines are mended,
values are harmonised, and repeats and superseded versions go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import date_strict, iso_timestamp_ntz, null_token, timestamp_ntz_strict
from contrail.operators import bookings
from contrail.operators.core import latest_per_key

#: Names by which the feeds call the kinds of passengers, in lower case.
PASSENGER_TYPES = {"adult": ("a", "adt", "adult"), "child": ("c", "child"), "infant": ("i", "infant")}
#: A row without one of these is no use to anybody.
REQUIRED = ("booking_id", "passenger_name", "origin", "destination", "flight_number", "departure_date")
_CAPITALS = ("origin", "destination", "currency")


def departure_date(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy`` as a date; else NULL."""
    return F.coalesce(date_strict(text), date_strict(F.when(
        text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)))))


def parse_mended(lines: DataFrame, layout: list[tuple[str, str]], name: str) -> DataFrame:
    """Split lines into the layout's fields; surplus commas belong to the field ``name``."""
    parts, at = F.split("c1", ","), [column for column, _ in layout].index(name)
    surplus = F.greatest(F.size("parts") - len(layout), F.lit(0))
    read = {"text": lambda c: c, "timestamp": timestamp_ntz_strict, "date": departure_date}
    columns = []
    for i, (column, kind) in enumerate(layout):
        if i == at:
            value = F.array_join(F.slice("parts", i + 1, surplus + 1), ",")
        else:
            value = F.get("parts", F.lit(i) if i < at else surplus + i)
        columns.append(read[kind](value).alias(column))
    return lines.select(parts.alias("parts")).select(*columns)


def latest_documents(docs: DataFrame) -> DataFrame:
    """The version of each nested booking that was created last."""
    order = [iso_timestamp_ntz("created_at"), F.col("file_name"), F.col("price.total"), F.col("price.currency")]
    return latest_per_key(docs, ["booking_reference"], order, payload=["created_at", "price", "passengers", "flights"])


def harmonised(staged: DataFrame) -> DataFrame:
    """Trimmed texts without empty ones, airports and currencies in capitals, and one name for each passenger type."""
    columns = {}
    for field in staged.schema.fields:
        value = F.col(field.name)
        if field.dataType.simpleString() == "string":
            value = null_token(F.nullif(F.trim(value), F.lit("")))
            if field.name in _CAPITALS:
                value = F.upper(value)
        columns[field.name] = value
    kind = columns["passenger_type"]
    named = F.coalesce(*[F.when(F.lower(kind).isin(*names), F.lit(name)) for name, names in PASSENGER_TYPES.items()], kind)
    return staged.select(*(value.alias(name) for name, value in (columns | {"passenger_type": named}).items()))


def clean_bookings(amadeus_lines: DataFrame, sabre_lines: DataFrame, vueling_docs: DataFrame) -> DataFrame:
    """All distinct bookings by passenger and flight, with ``missing``: which required columns a row lacks.

    Rows that lack none are the clean table; the others are to be rejected.
    """
    loaded_at = F.current_timestamp()
    nested = latest_documents(vueling_docs)
    flat = (
        nested.select("booking_reference", "created_at", "price", F.explode("passengers").alias("p"), "flights")
        .select("booking_reference", "created_at", "price", "p", F.explode("flights").alias("f"))
        .select("booking_reference", iso_timestamp_ntz("created_at").alias("creation_date"), F.col("p.name").alias("pax_name"), F.col("p.type").alias("pax_type"),
                F.col("f.origin").alias("dep_stn"), F.col("f.destination").alias("arr_stn"), F.col("f.flight_number").alias("flight_num"),
                departure_date(F.col("f.departure_date")).alias("dep_date"), F.col("price.currency").alias("currency"),
                F.col("price.total").cast("double").alias("price_total")))
    staged = bookings.unify_bookings(
        bookings.conform_amadeus(parse_mended(amadeus_lines, bookings.AMADEUS_LAYOUT, "pax_name"), loaded_at),
        bookings.conform_sabre(parse_mended(sabre_lines, bookings.SABRE_LAYOUT, "passenger_name"), loaded_at),
        bookings.conform_vueling(flat, loaded_at)).drop("loaded_at")
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    return harmonised(staged).distinct().withColumn("missing", missing)
