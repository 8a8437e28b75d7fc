"""Whole runs: a rerun with the same parameters leaves every published table unchanged."""

import os
from collections import Counter

import pytest

from martforge.plans.hospital.pipeline import hospital_daily_run
from martforge.plans.lakehouse.jobs import medallion_run


def _tables(spark, root):
    out = {}
    for layer, _, files in os.walk(root):
        if any(f.endswith(".parquet") for f in files) and "_rejects" not in layer and "snapshot" not in layer:
            out[os.path.relpath(layer, root)] = Counter(map(tuple, spark.read.parquet(layer).collect()))
    return out


@pytest.mark.parametrize("run", [hospital_daily_run])
def test_rerun_is_idempotent(spark, data_dir, scratch, run):
    root = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: r.row_count for r in run(spark, root, scratch).collect()}
    before = _tables(spark, scratch)
    second = {r.table_name: r.row_count for r in run(spark, root, scratch).collect()}
    assert first == second
    after = _tables(spark, scratch)
    layers = [k for k in before if not k.startswith(("bronze", "staging"))]
    assert layers and all(before[k] == after[k] for k in layers)


def test_medallion_rerun_gives_the_same_report(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    assert medallion_run(spark, root, lake=scratch).collect() == medallion_run(spark, root, lake=scratch).collect()
