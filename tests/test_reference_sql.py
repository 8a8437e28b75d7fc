"""Every job that has reference SQL beside it returns the same rows as that SQL on DuckDB."""

import importlib
import os

import pytest

from compare import assert_same, duck
from martforge.plans.star.load import MissingKeysError
from martforge.plans.sql import available, reference_sql

PACKAGES = ["martforge.plans.shop", "martforge.plans.hospital", "martforge.plans.lakehouse",
            "martforge.plans.star", "martforge.plans.quality"]
CASES = [(pkg, name) for pkg in PACKAGES for name in available(pkg)]
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("pkg,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, data_dir, connections, pkg, name, folder):
    jobs = importlib.import_module(f"{pkg}.jobs")
    try:
        df = getattr(jobs, name)(spark, os.path.join(data_dir, folder))
    except MissingKeysError as refused:  # the source tables hold sales of unknown customers
        assert name == "star_warehouse_load"
        df = refused.report
    assert_same(df, connections[folder], reference_sql(pkg, name))
