"""The command line lists the domain jobs and runs one into a Parquet folder."""

import os

from martforge.cli import available_jobs, main


def test_lists_domain_jobs():
    jobs = available_jobs()
    for name in ("fact_orders", "mart_customer_ltv", "patient_snapshot_history", "scd2_client_history",
                 "revenue_by_city", "shop_source_tests", "shop_daily_run"):
        assert name in jobs
    assert "write_bronze" not in jobs


def test_runs_a_job(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    assert main(["run", "stock_alerts", "--source", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns[:3] == ["id", "nom_medicament", "quantite"]
