"""Models that SQL users query by name, in this session and in later ones."""

import subprocess
import sys
from collections import Counter

import pytest

from contrail.plans import bookings, models, revenue
from contrail.sources import write_table

LATER = """
import sys
from contrail.plans import models
from contrail.session import local_session
spark = local_session(2, app="contrail-later-session")
print("models", models.open_models(spark, sys.argv[1]).count(), spark.sql("SELECT * FROM analytics.mrr_fact").count())
"""


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("models"))
    return target, models.publish_models(spark, f"{data_dir}/odd", target).collect()


def test_views_equal_the_jobs(spark, data_dir, published):
    root = f"{data_dir}/odd"
    expected = {
        "raw.amadeus_flat": bookings.amadeus_flat(spark, root), "raw.sabre_flat": bookings.sabre_flat(spark, root), "raw.vueling_flat": bookings.vueling_flat(spark, root),
        "analytics.route_summary": bookings.route_summary(spark, root), "analytics.client_dimension": revenue.stage_clients(spark, root),
        "analytics.mrr_fact": revenue.mrr_fact_frame(spark, root), "analytics.client_mrr_monthly": revenue.client_mrr_monthly(spark, root),
        "analytics.consolidated_mrr_monthly_eur": revenue.consolidated_mrr_monthly_eur(spark, root)}
    for name in models.VIEWS:
        got = spark.table(name)
        assert got.dtypes == expected[name].dtypes, name
        assert Counter(map(str, got.collect())) == Counter(map(str, expected[name].collect())), name


def test_fourteen_models_are_reported(spark, published):
    _, report = published
    assert len({(r.layer, r.model) for r in report}) == 14
    assert Counter(r.kind for r in report) == {"table": 6, "view": 8}
    assert all(spark.table(f"{r.layer}.{r.model}").count() == r.rows and len(spark.table(f"{r.layer}.{r.model}").columns) == r.columns for r in report)


def test_a_later_session_has_the_names(published):
    target, report = published
    out = subprocess.run([sys.executable, "-c", LATER, target], capture_output=True, text=True, timeout=300, check=True).stdout
    assert f"models 14 {next(r.rows for r in report if r.model == 'mrr_fact')}" in out


def test_views_follow_rebuilt_tables(spark, published):
    from contrail.sources import register_source

    clients = spark.table("staging.stage_clients").limit(1)
    path = write_table(clients, f"{published[0]}/staging.stage_clients")
    register_source(spark, "staging.stage_clients", path, "parquet", clients.schema.toDDL())
    assert spark.table("analytics.client_dimension").count() == 1
