"""End-to-end jobs: each reads the raw input tables under a root folder and
returns the result of one pipeline step as a lazy DataFrame.

Every job has the signature ``job(spark, root) -> DataFrame``. Jobs compose
the operators of ``contrail.operators`` into one logical plan, so Catalyst
prunes columns and pushes filters down to the Parquet scans. Reference SQL
for a job, where its result can be stated in SQL, sits beside the job as a
``.sql`` file and is used by the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """The reference SQL text ``name.sql`` stored beside the jobs of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def reference_sql_names(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
