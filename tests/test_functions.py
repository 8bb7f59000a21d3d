"""Column functions on small hand-made rows, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail import functions as fn


def one(spark, expr, value, ddl="s STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first().x


def test_field_and_field_count(spark):
    assert one(spark, fn.field("s", 3), "a,b,c,d") == "c"
    assert one(spark, fn.field("s", 11), "a,b") == ""
    assert one(spark, fn.field("s", 2), "a,,c") == ""
    assert one(spark, fn.field_count("s"), "a,b,,") == 4
    assert one(spark, fn.field_count("s"), "") == 1


@pytest.mark.parametrize("text,expected", [
    ("2025-01-21 13:33:57", dt.datetime(2025, 1, 21, 13, 33, 57)),
    ("2024-02-30 25:61:00", None),
    ("2025-01-21", None),
    ("2025-01-21T13:33:57", None),
    (" 2025-01-21 13:33:57", None),
    ("", None),
    (None, None),
])
def test_timestamp_ntz_strict(spark, text, expected):
    assert one(spark, fn.timestamp_ntz_strict("s"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2025-03-01", dt.date(2025, 3, 1)),
    ("31/12/2024", None),
    ("2024-02-30", None),
    ("QA463", None),
    ("", None),
])
def test_date_strict(spark, text, expected):
    assert one(spark, fn.date_strict("s"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("01/Jul/2025:05:00:00 +0000", dt.datetime(2025, 7, 1, 5, 0, 0)),
    ("01/Jan/2023:02:00:00 +0300", dt.datetime(2022, 12, 31, 23, 0, 0)),
    ("31/Dec/2024:22:30:00 -0500", dt.datetime(2025, 1, 1, 3, 30, 0)),
    ("15/Mar/2024:10:00:00 +0530", dt.datetime(2024, 3, 15, 4, 30, 0)),
    ("15/mar/2024:10:00:00 +0000", dt.datetime(2024, 3, 15, 10, 0, 0)),
    ("30/Feb/2024:10:00:00 +0000", None),
    ("15/Foo/2024:10:00:00 +0000", None),
    ("2024-03-15 10:00:00", None),
    (None, None),
])
def test_offset_time_to_utc(spark, text, expected):
    assert one(spark, fn.offset_time_to_utc("s"), text) == expected


def test_offset_time_independent_of_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2024-11-03 01:30 is ambiguous in New York; the result must not care.
        assert one(spark, fn.offset_time_to_utc("s"), "03/Nov/2024:01:30:00 -0400") == dt.datetime(2024, 11, 3, 5, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_local_date_month_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 1, 5, 0), "America/Mexico_City"),
                                (dt.datetime(2025, 6, 30, 23, 0), "Asia/Riyadh"),
                                (dt.datetime(2025, 6, 30, 23, 0), None)],
                               "ts TIMESTAMP_NTZ, zone STRING")
    got = [r.d for r in df.select(fn.local_date("ts", "zone").alias("d")).collect()]
    assert got == [dt.date(2025, 6, 30), dt.date(2025, 7, 1), None]


def test_null_token(spark):
    df = spark.createDataFrame([("null",), ("NULL",), ("Null",), (" null",), ("",), ("x",), (None,)], "s STRING")
    assert [r.x for r in df.select(fn.null_token("s").alias("x")).collect()] == [
        None, None, None, " null", "", "x", None]


def test_surrogate_key(spark):
    df = spark.createDataFrame([("Sabre", "DEF456"), ("Amadeus", "DEF456"), ("Sabre", None)], "a STRING, b STRING")
    keys = [r.k for r in df.select(fn.surrogate_key("a", "b").alias("k")).collect()]
    import hashlib
    assert keys[0] == hashlib.md5(b"Sabre|DEF456").hexdigest()
    assert keys[0] != keys[1]
    assert keys[2] is None


def test_canonical_json_ignores_order_and_space(spark):
    df = spark.createDataFrame([('{"b": 1, "a": [ {"y": 2, "x": 1} ]}',), ('{"a":[{"x":1,"y":2}],"b":1}',),
                                ("not json",)], "s STRING")
    got = [r.c for r in df.select(fn.canonical_json("s").alias("c")).collect()]
    assert got[0] == got[1] == '{"a":[{"x":1,"y":2}],"b":1}'
    assert got[2] is None


def test_path_value(spark):
    p = "catalog/effective_date=2025-03-01/ts=2025-03-31T10:39:37Z/c.json"
    assert one(spark, fn.path_value("s", "ts"), p) == "2025-03-31T10:39:37Z"
    assert one(spark, fn.path_value("s", "ts"), "catalog/effective_date=2025-03-01/c.json") == ""


def test_month_start(spark):
    assert one(spark, fn.month_start(F.col("s")), dt.date(2025, 7, 19), "s DATE") == dt.date(2025, 7, 1)
