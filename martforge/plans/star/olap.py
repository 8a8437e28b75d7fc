"""OLAP reports over the sales star.

Text groups follow the warehouse's case- and accent-insensitive collation, trailing blanks
ignored.  Rows are first aggregated per exact spelling with hash aggregation; only the few
spellings are then regrouped under the collation.  Distinct counts add up across spellings
because each customer (or product) has exactly one spelling in its dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.text import collation_key


def _collated(per_spelling: DataFrame, text: str, sums: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    return (per_spelling.groupBy(*extra_keys, collation_key(text).alias("_k"))
            .agg(F.min(text).alias(text), *[F.sum(c).alias(c) for c in sums])
            .drop("_k"))


def _half_up_mean(total: Column, count: Column, precision: int, scale: int = 2) -> Column:
    return F.round(total / count, scale).cast(f"decimal({precision},{scale})")


def revenue_by_city(fact: DataFrame, dim_client: DataFrame) -> DataFrame:
    # per customer first, so that a busy customer brings one row to the join
    own = fact.groupBy("id_client_dim").agg(F.sum("montant_total").alias("_m"), F.count(F.lit(1)).alias("_n"))
    per = own.join(dim_client.select("id_client_dim", "ville"), "id_client_dim").groupBy("ville").agg(
        F.sum("_m").alias("chiffre_affaires"), F.count(F.lit(1)).alias("nombre_clients"), F.sum("_n").alias("nombre_ventes"))
    g = _collated(per, "ville", ["chiffre_affaires", "nombre_clients", "nombre_ventes"])
    return g.select("ville", F.col("chiffre_affaires").cast("decimal(31,2)").alias("chiffre_affaires"),
                    "nombre_clients", "nombre_ventes").orderBy(F.col("chiffre_affaires").desc(), "ville")


def _per_product(fact: DataFrame) -> DataFrame:
    """Sums per product, so that a best-seller brings one row to a join."""
    return fact.groupBy("id_produit_dim").agg(
        F.sum("quantite").alias("quantite"), F.sum("montant_total").alias("chiffre_affaires"),
        F.sum("prix_unitaire").alias("_p"), F.count("prix_unitaire").alias("_n"))


def revenue_by_category(fact: DataFrame, dim_produit: DataFrame) -> DataFrame:
    per = _per_product(fact).join(dim_produit.select("id_produit_dim", "categorie"), "id_produit_dim").groupBy("categorie").agg(
        F.sum("chiffre_affaires").alias("chiffre_affaires"), F.sum("quantite").alias("quantite_vendue"),
        F.count(F.lit(1)).alias("nombre_produits_distincts"), F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    g = _collated(per, "categorie", ["chiffre_affaires", "quantite_vendue", "nombre_produits_distincts", "_p", "_n"])
    return g.select("categorie", F.col("chiffre_affaires").cast("decimal(31,2)").alias("chiffre_affaires"),
                    F.col("quantite_vendue").cast("long").alias("quantite_vendue"), "nombre_produits_distincts",
                    _half_up_mean(F.col("_p"), F.col("_n"), 14).alias("prix_moyen")) \
        .orderBy(F.col("chiffre_affaires").desc(), "categorie")


def revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    d = F.broadcast(dim_date.select("id_date_dim", "annee", "mois", "nom_mois"))
    g = fact.join(d, "id_date_dim", "inner").groupBy("annee", "mois", "nom_mois").agg(
        F.sum("montant_total").alias("chiffre_affaires"), F.count(F.lit(1)).alias("nombre_ventes"))
    return g.select("annee", "mois", "nom_mois", F.col("chiffre_affaires").cast("decimal(31,2)").alias("chiffre_affaires"),
                    "nombre_ventes",
                    _half_up_mean(F.col("chiffre_affaires"), F.col("nombre_ventes"), 25).alias("panier_moyen")) \
        .orderBy("annee", "mois")


def revenue_by_quarter_category(fact: DataFrame, dim_date: DataFrame, dim_produit: DataFrame) -> DataFrame:
    d = F.broadcast(dim_date.select("id_date_dim", "annee", "trimestre"))
    j = fact.join(d, "id_date_dim", "inner").join(dim_produit.select("id_produit_dim", "categorie"),
                                                   "id_produit_dim", "inner")
    per = j.groupBy("annee", "trimestre", "categorie").agg(F.sum("montant_total").alias("chiffre_affaires"),
                                                          F.sum("quantite").alias("quantite_vendue"))
    g = _collated(per, "categorie", ["chiffre_affaires", "quantite_vendue"], ["annee", "trimestre"])
    return g.select("annee", "trimestre", "categorie",
                    F.col("chiffre_affaires").cast("decimal(31,2)").alias("chiffre_affaires"),
                    F.col("quantite_vendue").cast("long").alias("quantite_vendue")) \
        .orderBy("annee", "trimestre", F.col("chiffre_affaires").desc(), "categorie")


def top_products_by_quantity(fact: DataFrame, dim_produit: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest quantity sold (ties by product key), ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its best ``k``.
    """
    g = (_per_product(fact).withColumnRenamed("quantite", "quantite_totale_vendue")
         .join(dim_produit.select("id_produit_dim", "nom_produit", "categorie"), "id_produit_dim"))
    top = g.orderBy(F.col("quantite_totale_vendue").desc(), "id_produit_dim").limit(k)
    w = Window.orderBy(F.col("quantite_totale_vendue").desc(), "id_produit_dim")  # over k rows only
    return top.select(F.row_number().over(w).cast("int").alias("rang"), "nom_produit", "categorie",
                      F.col("quantite_totale_vendue").cast("long").alias("quantite_totale_vendue"),
                      F.col("chiffre_affaires").cast("decimal(31,2)").alias("chiffre_affaires"),
                      _half_up_mean(F.col("_p"), F.col("_n"), 14).alias("prix_moyen"))
