"""Star jobs over a source folder: each takes (spark, root) and returns its DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.params import DEFAULT_RUN, RunDates
from martforge.plans.star import load, model, olap
from martforge.session import scratch_folder
from martforge.sources.tables import SourceTables


def star_dim_client(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return model.star_dim_client(SourceTables(spark, root).retail_customers)


def star_dim_produit(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return model.star_dim_produit(SourceTables(spark, root).retail_products)


def star_fact_ventes(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return model.star_fact_ventes(SourceTables(spark, root).retail_lines, star_dim_client(spark, root),
                                  star_dim_produit(spark, root), model.star_dim_date(spark))


def order_header_totals(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return model.order_header_totals(SourceTables(spark, root).retail_lines)


def revenue_by_city(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    clients = star_dim_client(spark, root)
    return olap.revenue_by_city(model.star_fact_ventes(SourceTables(spark, root).retail_lines, dim_client=clients), clients)


def revenue_by_category(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    produits = star_dim_produit(spark, root)
    return olap.revenue_by_category(model.star_fact_ventes(SourceTables(spark, root).retail_lines, dim_produit=produits), produits)


def revenue_by_month(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    dates = model.star_dim_date(spark)
    return olap.revenue_by_month(model.star_fact_ventes(SourceTables(spark, root).retail_lines, dim_date_df=dates), dates)


def revenue_by_quarter_category(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    produits, dates = star_dim_produit(spark, root), model.star_dim_date(spark)
    fact = model.star_fact_ventes(SourceTables(spark, root).retail_lines, dim_produit=produits, dim_date_df=dates)
    return olap.revenue_by_quarter_category(fact, dates, produits)


def top_products_by_quantity(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    produits = star_dim_produit(spark, root)
    return olap.top_products_by_quantity(model.star_fact_ventes(SourceTables(spark, root).retail_lines, dim_produit=produits), produits)


def star_warehouse_load(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN,
                        target: str | None = None) -> DataFrame:
    """Rebuild the star under ``target``; returns the fact's NULL-key report.

    When keys are missing, the load stops before it writes the fact and raises MissingKeysError,
    which carries the report.
    """
    src = SourceTables(spark, root)
    return load.load_star_warehouse(spark, src.retail_lines, src.retail_customers, src.retail_products,
                                    target or scratch_folder(spark, "star"))
