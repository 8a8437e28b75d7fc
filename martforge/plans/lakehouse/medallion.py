"""Bronze ingestion, silver cleaning, gold daily sales and the closing report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import ts_lit
from martforge.functions.text import capitalize_words, is_valid_email
from martforge.operators.dedup import latest_per_key

# Bronze table name -> (source table, source name recorded on each row).
BRONZE_TABLES = {
    "clients": ("retail_customers", "clients_source"),
    "produits": ("retail_products", "produits_source"),
    "ventes": ("retail_lines", "ventes_source"),
}
SOURCE_SYSTEM = "PostgreSQL"


def bronze_metadata(df: DataFrame, source_table: str, load_ts: dt.datetime) -> DataFrame:
    """Every source column unchanged, plus ingestion time, source system and source table."""
    return df.select("*", ts_lit(load_ts).alias("ingestion_timestamp"),
                     F.lit(SOURCE_SYSTEM).alias("source_system"), F.lit(source_table).alias("source_table"))


def silver_clients(clients: DataFrame) -> DataFrame:
    """Latest extract row of each customer, kept when its e-mail is valid; names normalised."""
    latest = latest_per_key(clients.select("client_id", "nom", "prenom", "email", "ville", "segment",
                                           "date_inscription", "created_at", "updated_at", "extract_date"),
                            ["client_id"], ["extract_date"])
    return latest.where(is_valid_email("email")).select(
        "client_id", F.upper("nom").alias("nom"), capitalize_words("prenom").alias("prenom"), "email", "ville",
        "segment", "date_inscription", "created_at", "updated_at")


LINE_COLUMNS = ["id_ligne", "id_commande", "client_id", "produit_id", "date_vente", "quantite",
                "prix_unitaire", "montant_total", "created_at"]


def latest_sale_lines(lines: DataFrame) -> DataFrame:
    """One row per ``id_ligne``: the copy with the latest ``created_at``.

    Exact repeats and re-sent lines collapse; should two copies share a time yet differ,
    the larger values (non-NULL before NULL) win, column by column in source order.
    """
    return latest_per_key(lines.select(*LINE_COLUMNS), ["id_ligne"], ["created_at"])


def silver_ventes(ventes: DataFrame) -> DataFrame:
    """Latest copy of each sale line (by created_at), positive quantities only, with its month."""
    latest = latest_sale_lines(ventes)
    return latest.where(F.col("quantite") > 0).select(
        F.col("id_ligne").alias("vente_id"), "client_id", "produit_id", "date_vente", "quantite",
        "montant_total", "created_at", F.date_format("date_vente", "yyyy-MM").alias("mois_vente"))


def gold_daily_sales(ventes: DataFrame) -> DataFrame:
    """Sales count, revenue and mean sale amount per sale date (NULL dates form one row)."""
    return (ventes.groupBy(F.to_date("date_vente").alias("date"))
            .agg(F.count(F.lit(1)).alias("nb_ventes"), F.sum("montant_total").alias("ca_total"),
                 F.avg("montant_total").alias("panier_moyen"))
            .orderBy(F.col("date").asc_nulls_first()))


def sales_summary(daily: DataFrame) -> DataFrame:
    """One row: total sales, total revenue and the plain mean of the daily mean baskets."""
    return daily.agg(F.sum("nb_ventes").cast("long").alias("total_ventes"),
                     F.sum("ca_total").cast("decimal(30,2)").alias("ca_global"),
                     F.avg("panier_moyen").cast("double").alias("panier_moyen_global"))


def top_sales_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` dated days with the highest revenue, ties by date ascending."""
    return daily.where(F.col("date").isNotNull()).orderBy(F.col("ca_total").desc(), F.col("date")).limit(k)


def layer_reconciliation(bronze_counts: dict[str, DataFrame], silver_counts: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after silver cleaning per table, and how many were removed."""
    frames = []
    for name in bronze_counts:
        b = bronze_counts[name].agg(F.count(F.lit(1)).alias("bronze_rows"))
        s = silver_counts[name].agg(F.count(F.lit(1)).alias("silver_rows"))
        one = F.lit(name).alias("table_name")
        frames.append(b.select(one, "bronze_rows").join(s.select(one, "silver_rows"), "table_name"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "bronze_rows", "silver_rows",
                      (F.col("bronze_rows") - F.col("silver_rows")).alias("removed"))
