"""Physical plans: no Python in the hot path, filters and column pruning reach the Parquet scans,
and global orders are numbered per range rather than in one task."""

import contextlib
import datetime as dt
import importlib
import io
import os

import pytest

PURE_JOBS = {
    "martforge.plans.shop.jobs": ["fact_orders", "dim_customers", "dim_products", "mart_sales_overview",
                                  "sales_overview_approx", "customer_metrics", "product_metrics",
                                  "stg_orders_clean"],
    "martforge.plans.hospital.jobs": ["silver_admissions", "silver_patients", "silver_stocks", "stock_alerts",
                                      "service_occupancy", "hospital_counters", "hospital_rule_violations",
                                      "fact_hospitalisations"],
    "martforge.plans.lakehouse.jobs": ["silver_clients", "silver_ventes", "gold_daily_sales", "sales_summary",
                                       "top_sales_days", "scd2_load_summary", "vault_hubs", "vault_sale_link",
                                       "vault_client_satellite", "vault_sale_satellite"],
    "martforge.plans.star.jobs": ["star_fact_ventes", "order_header_totals", "revenue_by_city",
                                  "revenue_by_category", "revenue_by_month", "revenue_by_quarter_category",
                                  "top_products_by_quantity"],
    "martforge.plans.quality.jobs": ["table_row_counts", "duplicate_key_report", "orphan_foreign_keys",
                                     "required_value_violations", "shop_source_tests"],
}
CASES = [(m, n) for m, names in PURE_JOBS.items() for n in names]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_no_python_in_plan(spark, root, module, name):
    text = plan(getattr(importlib.import_module(module), name)(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_scans_read_only_needed_columns(spark, root):
    from martforge.plans.shop import jobs
    text = plan(jobs.product_metrics(spark, root))
    products = [line for line in text.splitlines() if "ReadSchema" in line and "merchant_id" in line]
    assert not products  # the product dimension's unused columns are pruned from the scan
    assert "ReadSchema: struct<id:bigint,name:string,category:string>" in text


def test_window_numbering_is_partitioned_by_range(spark, root):
    from martforge.plans.shop import jobs, marts
    metrics = jobs.product_metrics(spark, root)
    text = plan(marts.mart_product_performance(metrics))
    windows = [line for line in text.splitlines() if line.lstrip().startswith("Arguments") and "row_number" in line]
    assert windows and all("_range" in w for w in windows)


SKEW_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture()
def no_broadcast(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_lookup_is_split_across_tasks(no_broadcast):
    """A third of the fact on one key: with the dimension too large to broadcast, the lookup's
    sort-merge join is split by adaptive execution instead of sending the hot key to one task."""
    from pyspark.sql import functions as F

    from martforge.operators.dimensions import dimension_lookup

    spark = no_broadcast
    fact = spark.range(300000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("k"), "id")
    dim = spark.range(1000).select(F.col("id").alias("nk"), (F.col("id") * 10).alias("sk"))
    out = dimension_lookup(fact, dim, "k", "nk", "sk")
    rows = out.collect()
    assert len(rows) == 300000 and all(r.sk == r.k * 10 for r in rows[:1000])
    assert "SortMergeJoin(skew=true)" in plan(out)


def test_vault_loads_send_no_table_through_the_driver(spark):
    from pyspark.sql import functions as F

    from martforge.operators.vault import append_new_keys, satellite_advance

    rows = spark.range(9).select(F.col("id").cast("string").alias("k"), F.lit("a").alias("name"))
    latest = rows.select("k", F.lit(None).cast("timestamp_ntz").alias("load_date"), "name", F.lit(None).cast("timestamp_ntz").alias("load_end_date"),
                         F.lit("OLTP").alias("record_source"), F.lit("other").alias("hash_diff"))
    closed, current = satellite_advance(latest, rows, "k", F.lit("2024-01-01").cast("timestamp_ntz"), ["name"])
    assert closed.count() == current.count() == 9
    for df in closed, current, append_new_keys(latest, rows, "k"):
        assert "SortMergeJoin" in plan(df) and "Broadcast" not in plan(df)
    for df in closed, current:  # new versions are looked up once before, not again for each result
        assert plan(df).count("- SortMergeJoin") == 1
