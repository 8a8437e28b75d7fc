"""Reference SQL kept beside the jobs: each ``<name>.sql`` file states in plain SQL what the
job of that name returns, over the source tables registered as views under their names.
Tests run it on DuckDB and compare with the Spark job."""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
