"""Revenue reports that each client can be handed without seeing anybody else's.

An export has a folder for each client, holding its reports as JSON lines:
``renewals`` (its rows of the revenue fact), ``months`` (its monthly revenue) and
``client`` (who it is, so that a client without revenue has a folder as well).
Figures in EUR are internal and stay out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.core import bounded_broadcast
from contrail.operators.revenue import FACT_COLUMNS, client_mrr_monthly
from contrail.sources import write_table

INTERNAL = ("mrr_eur", "eur_per_unit_native", "eur_per_unit_reporting")


def client_folder(code: Column) -> Column:
    """A folder name for any code: its letters and digits for people, and a hash that tells similar codes apart."""
    return F.concat(F.substring(F.regexp_replace(F.lower(code), "[^a-z0-9]+", "-"), 1, 40), F.lit("-"), F.substring(F.sha2(code, 256), 1, 32))


def write_exports(clients: DataFrame, fact: DataFrame, path: str) -> str:
    """Export all clients' reports into a new version of ``path``, and return where it lies.

    A version holds nothing of earlier ones. Rows of codes that are not among the
    clients are left out. The rows of a large client are spread over several files.
    """
    codes = clients.select("client_code").where("client_code IS NOT NULL").distinct()

    def report(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("client_code", F.lit(name).alias("report"), F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("value"))

    known = bounded_broadcast(codes)
    reports = report(fact.select(*(c for c in FACT_COLUMNS if c not in INTERNAL)), "renewals").union(report(client_mrr_monthly(fact), "months"))
    rows = reports.join(known, "client_code", "left_semi").union(report(codes, "client"))
    return write_table(rows.select("value", client_folder(F.col("client_code")).alias("client"), "report").hint("rebalance", "client"),
                       path, ("client", "report"), "text")


def exported_rows(spark: SparkSession, exports: str) -> DataFrame:
    """(client_code, renewals, months): the rows of each client's two reports, read from its export."""
    rows = spark.read.schema("value STRING, client STRING, report STRING").text(exports)
    code = F.max(F.when(F.col("report") == "client", F.get_json_object("value", "$.client_code")))
    return rows.groupBy("client").agg(code.alias("client_code"), *(F.count_if(F.col("report") == r).alias(r) for r in ("renewals", "months"))).drop("client")
