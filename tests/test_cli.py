"""The command line lists jobs and runs one."""

from contrail.__main__ import jobs, main


def test_jobs_are_data_frame_jobs():
    found = jobs()
    assert {"route_summary", "mrr_fact", "catalog_price_diff", "quality_report", "nightly_build"} <= set(found)
    assert "checked_tables" not in found


def test_run_job_stores_a_version(spark, data_dir, scratch, capsys):
    assert main(["run", "consolidated_mrr_monthly_eur", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"]) == 0
    from contrail.sources import read_stored
    assert read_stored(spark, f"{scratch}/out").count() > 0
    assert main(["run", "no_such_job", f"{data_dir}/sf0.001"]) == 2
