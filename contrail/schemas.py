"""Declared schemas of the raw inputs and of the staged tables.

Raw data is schema-on-read: every job declares the schema it reads and never
infers one, so a new or renamed field in a delivery cannot silently change a
column's type.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw inputs, exactly as the files deliver them: every scalar arrives as text.
AMADEUS_FEED = "c1 STRING, file_name STRING"
SABRE_FEED = "c1 STRING, file_name STRING"
VUELING_BOOKING = (
    "booking_reference STRING, created_at STRING, "
    "passengers ARRAY<STRUCT<name: STRING, seat: STRING, type: STRING>>, "
    "flights ARRAY<STRUCT<departure_date: STRING, destination: STRING, "
    "flight_number: STRING, origin: STRING>>, "
    "price STRUCT<currency: STRING, total: DOUBLE>"
)
VUELING_FEED = VUELING_BOOKING + ", file_name STRING"
RENEWAL_EVENT = (
    "eventId STRING, event STRING, success STRING, clientCode STRING, "
    "subscriptionId STRING, invoiceId STRING, currency STRING, amount STRING, "
    "eventDateTime STRING, invoiceDate STRING, paidFromDate STRING, "
    "quotaFromDate STRING, quotaToDate STRING, billingPeriod STRING, "
    "baseProduct STRING, phase STRING, hub STRING"
)
RENEWAL_EVENTS = RENEWAL_EVENT + ", file_name STRING"
CLIENT_SETTINGS = (
    "clientCode STRING, client_name STRING, reporting_timezone STRING, "
    "reporting_currency STRING"
)
FX_QUOTES = "date STRING, currency STRING, eur_per_unit STRING"
CATALOG_FILES = "file_path STRING, content STRING"
CURRENCY_CODES = "code STRING, minor_units INT"

RAW_TABLES: dict[str, str] = {
    "amadeus_feed": AMADEUS_FEED,
    "sabre_feed": SABRE_FEED,
    "vueling_feed": VUELING_FEED,
    "renewal_events": RENEWAL_EVENTS,
    "client_settings": CLIENT_SETTINGS,
    "fx_quotes": FX_QUOTES,
    "catalog_files": CATALOG_FILES,
    "currency_codes": CURRENCY_CODES,
}

# The known shape of a catalog document. Unknown fields are ignored when typed
# columns are extracted; the content hash still covers them.
CATALOG_PHASE = (
    "STRUCT<type: STRING, billingPeriod: STRING, "
    "recurringPrice: STRUCT<prices: ARRAY<STRING>>>"
)
CATALOG_DOCUMENT = (
    "type STRING, effectiveDate STRING, "
    "items ARRAY<STRUCT<name: STRING, prettyName: STRING, visible: BOOLEAN, "
    "product: STRING, priceList: STRING, phases: ARRAY<" + CATALOG_PHASE + ">, "
    "quota: STRUCT<limit: BIGINT, installments: BIGINT, installmentsFrequency: STRING>>>, "
    "products ARRAY<STRUCT<name: STRING, prettyName: STRING, category: STRING, "
    "type: STRING, network: STRING, tripType: STRING>>, "
    "currencies ARRAY<STRING>"
)

# Canonical staged booking table, in output order.
STAGED_BOOKING = (
    "booking_id STRING, booking_created_at TIMESTAMP_NTZ, passenger_name STRING, "
    "passenger_type STRING, origin STRING, destination STRING, flight_number STRING, "
    "departure_date DATE, status STRING, fare_basis STRING, ticket_number STRING, "
    "class STRING, currency STRING, price_total DOUBLE, source_system STRING, "
    "loaded_at TIMESTAMP"
)

STAGED_EVENT = (
    "event_id STRING, event_name STRING, is_success BOOLEAN, client_code STRING, "
    "subscription_id STRING, invoice_id STRING, currency_native STRING, "
    "amount_native DECIMAL(18,2), event_ts_utc TIMESTAMP_NTZ, invoice_date DATE, "
    "paid_from_date DATE, quota_from_date DATE, quota_to_date DATE, "
    "billing_period_hint STRING, base_product STRING, phase STRING, hub STRING"
)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL column list, in order."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names


def as_fields(ddl: str) -> str:
    """A DDL column list as the field list of a struct type."""
    return ", ".join(f"`{field.name}`: {field.dataType.simpleString()}" for field in StructType.fromDDL(ddl))
