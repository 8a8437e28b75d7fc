"""Tables that last between runs: later runs add to them, repeated and broken loads change nothing."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from martforge.operators.vault import satellite_advance
from martforge.plans.lakehouse.vault import StoredVault
from martforge.plans.state import StoredHistory

CLIENTS = "client_id long, extract_date date, nom string, prenom string, email string, ville string, segment string"
LINES = ("id_ligne long, id_commande long, client_id long, produit_id long, date_vente timestamp_ntz, quantite int, "
         "prix_unitaire decimal(10,2), montant_total decimal(10,2), created_at timestamp_ntz")
T = dt.datetime(2024, 2, 1)


def contents(tables):
    return {name: Counter(map(tuple, df.collect())) for name, df in tables.items()}


def client(i, day, ville="Lyon"):
    return i, dt.date(2024, 1, day), "n", None, "e", ville, "Gold"


def test_vault_loaded_in_two_runs_equals_one(spark, scratch):
    days = [[client(1, 1), client(2, 1)], [client(1, 2, "Nice"), client(2, 2)], [client(1, 3), client(3, 3)]]
    every = spark.createDataFrame(sum(days, []), CLIENTS)
    products = spark.createDataFrame([(5, "p", "c", None, None)], "produit_id long, nom_produit string, categorie string, prix_unitaire decimal(10,2), cout_achat decimal(10,2)")
    lines = spark.createDataFrame([(1, 1, 1, 5, T, 1, None, None, T), (2, 1, None, 5, T, 1, None, None, T), (3, 1, 9, 5, T, 1, None, None, T)], LINES)
    runs = StoredVault(spark, f"{scratch}/runs"), StoredVault(spark, f"{scratch}/once")
    runs[0].load_customers(every.where("extract_date < '2024-01-02'"))
    for vault in (*runs, runs[0]):  # the first one loads everything once more
        vault.load_customers(every)
        vault.load_sales(products, lines, T)
    first, second = (contents(vault.tables()) for vault in runs)
    assert first == second
    versions = sorted((r["ville"], r["load_date"].day, getattr(r["load_end_date"], "day", 0)) for r in runs[0].tables()["sat_client"].collect())
    assert versions == [("Lyon", 1, 0), ("Lyon", 1, 2), ("Lyon", 3, 0), ("Lyon", 3, 0), ("Nice", 2, 3)]
    assert {r[0]: tuple(r[1:]) for r in runs[0].report().collect()} == {
        "hub_client": (3, 0), "hub_produit": (1, 0), "link_vente": (2, 1), "sat_client": (5, 0), "sat_produit": (1, 0), "sat_vente": (3, 1)}
    runs[0].load_sales(products, lines, T + dt.timedelta(1))  # the same rows again, as a later load
    assert contents(runs[0].tables()) == first


def test_customer_extracts_are_read_as_often_for_many_as_for_one(spark, scratch):
    rows = [client(i, day, "Lyon" if i % 2 else f"Nice {day}") for day in range(1, 6) for i in range(4)]
    read = spark.sparkContext.accumulator(0)
    extracts = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda row: read.add(1) or row), CLIENTS)
    vault = StoredVault(spark, scratch)
    vault.load_customers(extracts)
    assert read.value == 2 * len(rows)  # once for the dates, once to split them
    assert vault.satellites["sat_client"].versions().count() == 2 + 2 * 5
    vault.load_customers(extracts)
    assert read.value == 3 * len(rows)  # nothing is left to load


def test_repeated_and_missing_keys_in_a_satellite_load(spark):
    def frame(*rows):
        return spark.createDataFrame(rows, "k string, name string")

    at = F.lit("2024-01-01").cast("timestamp_ntz")
    first = frame(("a", "x"), ("a", "y"), ("b", "x"), ("c", "x"), (None, "x"))
    latest = satellite_advance(first.limit(0).select("k", at.alias("load_date"), "name", at.alias("load_end_date"), F.lit("").alias("record_source"), F.lit("").alias("hash_diff")),
                               first, "k", at, ["name"])[1]
    closed, current = satellite_advance(latest, frame(("a", "x"), ("b", "z"), ("b", "z"), ("c", "x"), (None, "x")), "k", at, ["name"])
    assert Counter((r["k"], r["name"]) for r in closed.collect()) == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 2}
    assert Counter((r["k"], r["name"]) for r in current.collect()) == {("a", "x"): 1, ("b", "z"): 2, ("c", "x"): 1, (None, "x"): 2}


def test_a_broken_load_is_not_read_and_can_be_repeated(spark, scratch):
    stored, rows = StoredHistory(spark, scratch), spark.range(3).withColumn("v", F.lit("open"))
    stored.advance("1", rows.limit(0), rows)
    stored.closed.add("2", rows.limit(1))
    stored.open.add("2", rows.limit(0))
    os.remove(stored.open.path("2") + "/_SUCCESS")
    assert stored.loads() == ["1"] and stored.versions().count() == 3
    stored.advance("2", rows.limit(1), rows.where("id > 0"))
    assert stored.loads() == ["1", "2"] and stored.versions().count() == 3 and stored.current().count() == 2
