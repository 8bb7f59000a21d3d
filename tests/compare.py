"""Compare a Spark result with the reference SQL run by DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["amadeus_feed", "sabre_feed", "vueling_feed", "renewal_events", "client_settings", "fx_quotes",
              "catalog_files", "currency_codes"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    return ("s", str(v))


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_df, sql: str, root: str, drop: tuple[str, ...] = ()) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(sql, root)
    keep = [c for c in cols if c not in drop]
    if [c for c in spark_df.columns if c not in drop] != keep:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    idx = [cols.index(c) for c in keep]
    exp = multiset([tuple(r[i] for i in idx) for r in expected])
    got = multiset([tuple(r[c] for c in keep) for r in spark_df.collect()])
    if exp == got:
        return None
    missing = list((exp - got).items())[:3]
    extra = list((got - exp).items())[:3]
    return (f"rows differ: spark={sum(got.values())} sql={sum(exp.values())}\n"
            f"  only in sql: {missing}\n  only in spark: {extra}")
