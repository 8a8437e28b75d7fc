"""Check jobs over a source folder: each takes (spark, root) and returns its DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.history import delete_with_references
from martforge.operators.quality import union_all
from martforge.plans.params import DEFAULT_RUN, RunDates
from martforge.plans.quality import checks
from martforge.session import scratch_folder
from martforge.sources.lake import lake_publish
from martforge.sources.manifest import stage_manifest
from martforge.sources.tables import SourceTables


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    src = SourceTables(spark, root)
    return {n: src.get(n) for n in names}


def table_row_counts(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return checks.table_row_counts(_tables(spark, root, checks.SOURCE_TABLES))


def duplicate_key_report(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return checks.duplicate_key_report(_tables(spark, root, checks.DECLARED_KEYS))


def orphan_foreign_keys(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return checks.orphan_foreign_keys(_tables(spark, root, checks.SOURCE_TABLES))


def required_value_violations(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return checks.required_value_violations(_tables(spark, root, checks.SOURCE_TABLES))


def shop_source_tests(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN, lake: str | None = None) -> DataFrame:
    """The declared source tests' report, written as the table ``quality/shop_source_tests`` and read back."""
    report = checks.source_tests(_tables(spark, root, ["shop_users", "shop_products", "shop_orders", "shop_order_items"]))
    return lake_publish(report, lake or scratch_folder(spark, "shop-lake"), "quality", "shop_source_tests")


def delete_users(spark: SparkSession, users: DataFrame, orders: DataFrame, items: DataFrame, doomed,
                 out: str, policy: str = "cascade") -> DataFrame:
    """Delete the users matching ``doomed`` with their orders and order lines (cascade), or refuse
    if any of them has an order (restrict).  The three remaining tables are written under
    ``out``; returns rows deleted and remaining per table."""
    result = delete_with_references([("shop_users", users, "id", None), ("shop_orders", orders, "id", "user_id"),
                                     ("shop_order_items", items, "id", "order_id")], doomed, policy)
    for name, (kept, _removed) in result.items():
        kept.write.mode("overwrite").parquet(f"{out}/{name}")
    originals = {"shop_users": users, "shop_orders": orders, "shop_order_items": items}
    counted = []
    for name, original in originals.items():
        counted.append(original.agg(F.count(F.lit(1)).alias("_before")).select(
            F.lit(name).alias("table_name"), "_before", F.lit(0).cast("long").alias("_after")))
        counted.append(spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("_after")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("_before"), "_after"))
    counts = union_all(counted).groupBy("table_name").agg(F.sum("_before").alias("_b"), F.sum("_after").alias("_a"))
    return counts.select("table_name", (F.col("_b") - F.col("_a")).cast("long").alias("rows_deleted"),
                         F.col("_a").cast("long").alias("rows_remaining"))


def cascade_delete_users(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Remove inactive users (is_active = false) with their orders and order lines."""
    src = SourceTables(spark, root)
    return delete_users(spark, src.shop_users, src.shop_orders, src.shop_order_items,
                        F.col("is_active") == F.lit(False), scratch_folder(spark, "user-delete"))


def landed_files_listing(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Files landed under ``root`` (Parquet extracts) with folder, size and time, for load checks."""
    return stage_manifest(spark, root, "*.parquet")
