"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
# dd/MMM/yyyy:HH:mm:ss +hhmm, as written by web-server style event logs.
_OFFSET_TIME_TEXT = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$"
# English month abbreviations in calendar order, as used by the event log format.
_MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(line: Column | str, n: int, sep: str = ",") -> Column:
    """Field ``n`` (1-based) of a delimited line; ``''`` when the line is shorter.

    Quotes are not interpreted: a separator inside a value shifts later fields.
    """
    return F.split_part(_col(line), F.lit(sep), F.lit(n))


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields of a line (separators + 1)."""
    c = _col(line)
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + F.lit(1)).cast("int")


def timestamp_ntz_strict(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp; NULL when empty or invalid."""
    c = _col(text)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def date_strict(text: Column | str) -> Column:
    """``yyyy-MM-dd`` as a date; NULL when empty or invalid (``31/12/2024`` too)."""
    c = _col(text)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def iso_timestamp_ntz(text: Column | str) -> Column:
    """An ISO-8601 timestamp as a zone-less timestamp: a trailing ``Z`` or offset
    is dropped and the wall clock kept; NULL when invalid."""
    return _col(text).try_cast("timestamp_ntz")


def offset_time_to_utc(text: Column | str) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss +hhmm`` converted to a UTC wall clock.

    Once the fixed-width layout is matched, fields are cut at fixed positions
    (no per-row regex split). The offset is subtracted from the zone-less
    wall clock, so the result does not depend on the session time zone. NULL
    when absent or invalid (an impossible date included).
    """
    c = _col(text)
    month = F.array_position(F.array(*[F.lit(m) for m in _MONTH_ABBREVIATIONS]), F.lower(F.substring(c, 4, 3)))
    wall = F.concat(F.substring(c, 8, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
                    F.substring(c, 1, 2), F.lit(" "), F.substring(c, 13, 8)).try_cast("timestamp_ntz")
    sign = F.when(F.substring(c, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(c, 23, 2).cast("int") * 60 + F.substring(c, 25, 2).cast("int"))
    return F.when(c.rlike(_OFFSET_TIME_TEXT) & (month > 0), F.timestamp_add("MINUTE", -minutes, wall))


def null_token(text: Column | str) -> Column:
    """NULL when the text equals ``null`` in any letter case (no trimming)."""
    c = _col(text)
    return F.when(F.lower(c) != F.lit("null"), c)


def surrogate_key(*parts: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; NULL when any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.md5(F.concat(*cols))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(day)), "month")


def local_date(ts_utc: Column | str, zone: Column | str) -> Column:
    """Calendar date of a UTC wall clock in a per-row IANA zone (NULL zone gives NULL)."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), _col(zone), _col(ts_utc)))


def canonical_json(text: Column | str) -> Column:
    """JSON text with keys sorted at every depth and no white space; NULL if unparsable."""
    return F.to_json(F.try_parse_json(_col(text)))


def path_value(path: Column | str, key: str) -> Column:
    """Text after ``key=`` in a path, up to the next ``/``; ``''`` when absent."""
    return F.regexp_extract(_col(path), "(?:^|/)" + key + "=([^/]*)", 1)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true."""
    return F.count_if(condition)


def decimal_sum(values: Column | str, precision: int = 38, scale: int = 6) -> Column:
    """Exact sum of the non-NULL values; NULL when all are NULL."""
    return F.sum(_col(values)).cast(f"decimal({precision},{scale})")
