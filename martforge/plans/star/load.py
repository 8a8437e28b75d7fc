"""Guarded rebuild of the sales star: dimensions first, then the fact only if every key resolves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.star import model
from martforge.session import stage_table

FACT_KEYS = ["id_client_dim", "id_produit_dim", "id_date_dim"]


class MissingKeysError(RuntimeError):
    """The fact has rows whose dimension key did not resolve; the fact was not written."""

    def __init__(self, report: DataFrame, counts: dict[str, int]):
        super().__init__(f"fact rows without a dimension key: {counts}")
        self.report = report
        self.counts = counts


def _replace(df: DataFrame, target: str, name: str) -> str:
    path = f"{target.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def null_key_report(fact: DataFrame, keys=FACT_KEYS) -> DataFrame:
    """One row per key column with the number of fact rows where it is NULL."""
    counts = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    pairs = ", ".join(f"'{k}', `{k}`" for k in keys)
    return counts.selectExpr(f"stack({len(keys)}, {pairs}) AS (key_column, null_keys)")


def load_star_warehouse(spark: SparkSession, lines: DataFrame, customers: DataFrame, products: DataFrame,
                        target: str) -> DataFrame:
    """Replace the client, product and date dimensions under ``target``, then the fact.

    Each table is replaced whole (truncate and load).  The fact is computed once against the
    freshly written dimensions and staged once; if any key is NULL, MissingKeysError is
    raised with the report and the fact table keeps its previous content.
    """
    clients = spark.read.parquet(_replace(model.star_dim_client(customers), target, "star_dim_client"))
    produits = spark.read.parquet(_replace(model.star_dim_produit(products), target, "star_dim_produit"))
    dates = spark.read.parquet(_replace(model.star_dim_date(spark), target, "star_dim_date"))
    fact = stage_table(model.star_fact_ventes(lines, clients, produits, dates), "star-fact")
    report = null_key_report(fact)
    counts = {r["key_column"]: r["null_keys"] for r in report.collect()}
    if any(counts.values()):
        raise MissingKeysError(report, counts)
    _replace(fact, target, "star_fact_ventes")
    return report
