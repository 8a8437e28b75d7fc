"""Shop jobs over a source folder: each takes (spark, root) and returns the model's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.params import DEFAULT_RUN, RunDates
from martforge.plans.shop import behaviour, core, lake, marts, pipeline, staging
from martforge.session import scratch_folder
from martforge.sources.lake import lake_publish
from martforge.sources.tables import SourceTables


def _fact(spark: SparkSession, root: str, run: RunDates) -> DataFrame:
    src = SourceTables(spark, root)
    return core.fact_orders(src.shop_orders, src.shop_order_items, run.start_date)


def fact_orders(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN, lake: str | None = None) -> DataFrame:
    """The order fact, published as the table ``core/fact_orders`` of the lake and read back."""
    return lake_publish(_fact(spark, root, run), lake or scratch_folder(spark, "shop-lake"), "core", "fact_orders")


def dim_customers(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return core.dim_customers(src.shop_users, src.shop_orders, run.as_of, run.load_ts)


def dim_products(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return core.dim_products(src.shop_products, src.shop_order_items, run.load_ts)


def _overview_inputs(spark, root, run):
    return (_fact(spark, root, run), dim_products(spark, root, run),
            dim_customers(spark, root, run))


def mart_sales_overview(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return marts.mart_sales_overview(*_overview_inputs(spark, root, run))


def sales_overview_approx(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return marts.sales_overview_approx(*_overview_inputs(spark, root, run))


def customer_metrics(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return marts.customer_metrics(_fact(spark, root, run), run.as_of)


def mart_customer_ltv(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return marts.mart_customer_ltv(customer_metrics(spark, root, run), dim_customers(spark, root, run))


def mart_customer_ltv_five_best(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return marts.mart_customer_ltv(customer_metrics(spark, root, run), dim_customers(spark, root, run),
                                   five_is_best=True)


def product_metrics(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return marts.product_metrics(_fact(spark, root, run), dim_products(spark, root, run))


def mart_product_performance(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return marts.mart_product_performance(product_metrics(spark, root, run))


def web_sessions(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return behaviour.web_sessions(SourceTables(spark, root).shop_events)


def cart_conversion(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return behaviour.cart_conversion(SourceTables(spark, root).shop_events, _fact(spark, root, run))


def products_bought_together(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return behaviour.products_bought_together(_fact(spark, root, run))


def customer_cohort_retention(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return behaviour.customer_cohort_retention(_fact(spark, root, run))


def stg_orders_clean(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return staging.stg_orders_clean(SourceTables(spark, root).shop_orders, run.load_ts)


def shop_snapshot_export(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN,
                         raw_root: str | None = None) -> DataFrame:
    """Dated CSV snapshots of the four shop tables; returns rows written per table."""
    src = SourceTables(spark, root)
    raw_root = raw_root or scratch_folder(spark, "shop-raw")
    return lake.export_snapshots(spark, {n: src.get(n) for n in lake.SNAPSHOT_TABLES}, raw_root, run.ds)


def events_json_export(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN,
                       raw_root: str | None = None) -> DataFrame:
    """The event log as JSON Lines for the run date, read back with the event schema."""
    raw_root = raw_root or scratch_folder(spark, "shop-raw")
    return lake.export_events(spark, SourceTables(spark, root).shop_events, raw_root, run.ds)


def shop_daily_run(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN,
                   lake_root: str | None = None) -> DataFrame:
    return pipeline.shop_daily_run(spark, root, lake_root or scratch_folder(spark, "shop-lake"), run)
