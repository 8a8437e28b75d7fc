"""Data Vault over the retail sources: customer and product hubs, the sale link and three satellites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit, ts_lit
from martforge.functions.hashing import md5_key, md5_parts
from martforge.operators.dedup import latest_per_key
from martforge.operators.quality import union_all
from martforge.operators.vault import RECORD_SOURCE, append_new_keys, hub_rows, satellite_advance, satellite_history
from martforge.plans.concurrent import run_all
from martforge.plans.lakehouse.medallion import LINE_COLUMNS, latest_sale_lines
from martforge.plans.state import StoredHistory, StoredTable
from martforge.session import stage_split

CLIENT_ATTRS = ["nom", "prenom", "email", "ville", "segment"]
PRODUCT_ATTRS = ["nom_produit", "categorie", "prix_unitaire", "cout_achat"]
SALE_ATTRS = ["date_vente", "quantite", "montant_total"]


def vault_hubs(customers: DataFrame, products: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Client hub (first extract date as load date) and product hub (this load), one frame."""
    clients = hub_rows(customers, "client_id", F.col("extract_date").cast("timestamp_ntz"))
    produits = hub_rows(products, "produit_id", ts_lit(load_ts))
    return (clients.select(F.lit("client").alias("hub"), "*")
            .unionByName(produits.select(F.lit("produit").alias("hub"), "*")))


def sale_hash_key() -> F.Column:
    return md5_parts("id_ligne", "client_id", "produit_id")


def vault_sale_link(lines: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """One link row per sale line whose customer and product are both known."""
    known = lines.where(F.col("client_id").isNotNull() & F.col("produit_id").isNotNull())
    return latest_sale_lines(known).select(
        sale_hash_key().alias("vente_hash_key"), md5_key("client_id").alias("client_hash_key"),
        md5_key("produit_id").alias("produit_hash_key"), F.col("id_ligne").alias("vente_id"),
        ts_lit(load_ts).alias("load_date"), F.lit(RECORD_SOURCE).alias("record_source"))


def vault_client_satellite(customers: DataFrame) -> DataFrame:
    """Customer versions over all extracts: a new one whenever any attribute changes."""
    rows = customers.select(md5_key("client_id").alias("client_hash_key"),
                            F.col("extract_date").cast("timestamp_ntz").alias("load_date"), *CLIENT_ATTRS)
    return satellite_history(rows, "client_hash_key", "load_date", CLIENT_ATTRS)


def vault_product_satellite(products: DataFrame, load_ts: dt.datetime) -> DataFrame:
    rows = products.select(md5_key("produit_id").alias("produit_hash_key"),
                           ts_lit(load_ts).alias("load_date"), *PRODUCT_ATTRS)
    return satellite_history(rows, "produit_hash_key", "load_date", PRODUCT_ATTRS)


def vault_sale_satellite(lines: DataFrame, load_ts: dt.datetime) -> DataFrame:
    rows = latest_sale_lines(lines).select(sale_hash_key().alias("vente_hash_key"), ts_lit(load_ts).alias("load_date"), *SALE_ATTRS)
    return satellite_history(rows, "vente_hash_key", "load_date", SALE_ATTRS)


class StoredVault:
    """The vault's six tables, kept under ``folder`` between loads.

    Hubs and links only gain rows.  Satellites gain versions and close those that they replace.  A load
    that was applied before is skipped, and so is everything in a load that the tables already hold.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.keys = {name: StoredTable(spark, f"{folder}/{name}") for name in ("hub_client", "hub_produit", "link_vente")}
        self.satellites = {name: StoredHistory(spark, f"{folder}/{name}") for name in ("sat_client", "sat_produit", "sat_vente")}

    def add_keys(self, name: str, load: str, rows: DataFrame, key: str) -> None:
        table = self.keys[name]
        done = table.loads()
        if not done or load > done[-1]:
            table.add(load, append_new_keys(table.rows(done), rows, key) if done else rows)

    def add_versions(self, name: str, load: str, rows: DataFrame, key: str, at: dt.datetime, attrs: list[str]) -> None:
        table = self.satellites[name]
        done = table.loads()
        if not done:
            first = satellite_history(rows.withColumn("load_date", ts_lit(at)), key, "load_date", attrs)
            table.advance(load, first.limit(0), first)
        elif load > done[-1]:
            table.advance(load, *satellite_advance(table.current(), rows, key, ts_lit(at), attrs))

    def load_customers(self, extracts: DataFrame) -> None:
        """One load for each customer extract, in order of its date.

        The extracts still to load are split by date first, so that a load reads its own extract and no other.
        """
        days = extracts.select("extract_date").distinct().orderBy("extract_date").collect()
        times = [dt.datetime.combine(row["extract_date"], dt.time()) for row in days]
        done = min((table.loads() or [""])[-1] for table in (self.keys["hub_client"], self.satellites["sat_client"]))
        times = [at for at in times if f"{at:%Y%m%d%H%M%S}" > done]
        if not times:
            return
        waiting = extracts.where(F.col("extract_date") >= date_lit(times[0])).select("extract_date", "client_id", *CLIENT_ATTRS)
        by_date = stage_split(waiting, "extract_date", "customer-extracts")
        for at in times:
            load, extract = f"{at:%Y%m%d%H%M%S}", by_date.where(F.col("extract_date") == date_lit(at))
            rows = extract.select(md5_key("client_id").alias("client_hash_key"), *CLIENT_ATTRS)
            run_all([lambda: self.add_keys("hub_client", load, hub_rows(extract, "client_id", ts_lit(at)), "hash_key"),
                     lambda: self.add_versions("sat_client", load, rows, "client_hash_key", at, CLIENT_ATTRS)])

    def load_sales(self, products: DataFrame, lines: DataFrame, at: dt.datetime) -> None:
        """One load of all products and sales; a sale is the latest copy of its line."""
        load = f"{at:%Y%m%d%H%M%S}"
        sales = latest_per_key(lines.select(*LINE_COLUMNS), ["id_ligne"], ["created_at", "client_id", "produit_id"])
        sale_rows = sales.select(sale_hash_key().alias("vente_hash_key"), *SALE_ATTRS)
        product_rows = products.select(md5_key("produit_id").alias("produit_hash_key"), *PRODUCT_ATTRS)
        run_all([lambda: self.add_keys("hub_produit", load, hub_rows(products, "produit_id", ts_lit(at)), "hash_key"),
                 lambda: self.add_keys("link_vente", load, vault_sale_link(sales, at), "vente_hash_key"),
                 lambda: self.add_versions("sat_produit", load, product_rows, "produit_hash_key", at, PRODUCT_ATTRS),
                 lambda: self.add_versions("sat_vente", load, sale_rows, "vente_hash_key", at, SALE_ATTRS)])

    def tables(self) -> dict[str, DataFrame]:
        return {name: table.rows() for name, table in self.keys.items()} | {
            name: table.versions() for name, table in self.satellites.items()}

    def report(self) -> DataFrame:
        """Rows of each table, and those whose hash key is missing from the table it refers to.

        References are counted per key before the lookup, so a customer with very many sales is one row there.
        """
        tables = self.tables()
        parents = {"link_vente": {"client_hash_key": ("hub_client", "hash_key"), "produit_hash_key": ("hub_produit", "hash_key")},
                   "sat_client": {"client_hash_key": ("hub_client", "hash_key")},
                   "sat_produit": {"produit_hash_key": ("hub_produit", "hash_key")},
                   "sat_vente": {"vente_hash_key": ("link_vente", "vente_hash_key")}}
        figures = []
        for name, table in tables.items():
            refers = parents.get(name, {})
            rows = table.groupBy(*refers).agg(F.count("*").alias("n")).withColumn("known", F.lit(True))
            for key, (parent, parent_key) in refers.items():
                found = tables[parent].select(F.col(parent_key).alias(key), F.lit(True).alias("found")).hint("merge")
                rows = rows.join(found, key, "left").withColumn("known", F.col("known") & F.col("found").isNotNull()).drop("found")
            figures.append(rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                                    F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).alias("orphan_rows"))
                           .select(F.lit(name).alias("table_name"), "row_count", "orphan_rows"))
        return union_all(figures)
