"""Boundary cases with hand-computed answers.  Every row here is made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions.text import capitalize_words, is_valid_email
from martforge.operators.calendar import dim_date, dim_temps
from martforge.plans.hospital import gold, silver
from martforge.plans.lakehouse import medallion
from martforge.plans.shop import marts
from martforge.sources.tables import SCHEMAS

AS_OF = dt.date(2025, 1, 1)
LOAD_TS = dt.datetime(2025, 1, 1, 2, 0, 0)
D = Decimal


def rows(spark, table, data):
    """Rows of a source table given as dicts; missing columns are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in data], SCHEMAS[table])


def ts(y, m, d, hh=0, mm=0):
    return dt.datetime(y, m, d, hh, mm)


def test_daily_sales_of_three_seed_sales(spark):
    v = rows(spark, "retail_lines", [
        {"id_ligne": i, "id_commande": i, "produit_id": 1, "date_vente": ts(2024, 1, 15, 10), "quantite": 1,
         "prix_unitaire": amt, "montant_total": amt, "created_at": ts(2024, 1, 15, 11)}
        for i, amt in enumerate([D("899.99"), D("59.98"), D("149.99")])])
    day = medallion.gold_daily_sales(medallion.silver_ventes(v)).collect()[0]
    assert (day.nb_ventes, day.ca_total, day.panier_moyen) == (3, D("1109.96"), D("369.986667"))


def test_global_basket_is_the_mean_of_daily_means(spark):
    data = [(1, ts(2024, 1, 1), D("10.00")), (2, ts(2024, 1, 1), D("30.00")), (3, ts(2024, 1, 2), D("100.00"))]
    v = rows(spark, "retail_lines", [{"id_ligne": i, "id_commande": i, "produit_id": 1, "date_vente": t,
                                      "quantite": 1, "prix_unitaire": a, "montant_total": a,
                                      "created_at": t} for i, t, a in data])
    summary = medallion.sales_summary(medallion.gold_daily_sales(medallion.silver_ventes(v))).collect()[0]
    assert summary.panier_moyen_global == 60.0
    assert summary.total_ventes == 3 and summary.ca_global == D("140.00")


def _shop(spark, orders, items, users=None, products=None):
    users = users or [{"id": 1, "email": "a@example.com", "plan_type": "premium"}]
    products = products or [{"id": 1, "merchant_id": 1, "name": "p", "category": "c", "price": D("1.00")}]
    return (rows(spark, "shop_users", users), rows(spark, "shop_products", products),
            rows(spark, "shop_orders", orders), rows(spark, "shop_order_items", items))


def test_rfm_segments_over_all_125_score_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r int, f int, m int")
    seg = df.select(marts.rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("s"))
    counts = {r.s: r["count"] for r in seg.groupBy("s").count().collect()}
    order = ["Champions", "Loyal Customers", "Promising", "Potential Loyalists", "At Risk", "Cant Lose Them",
             "Hibernating", "Others"]
    assert [counts.get(s, 0) for s in order] == [8, 37, 20, 6, 30, 8, 12, 4]


def test_churn_risk_boundaries(spark):
    metrics = spark.createDataFrame(
        [(k, ts(2024, 1, 1), d, 1, 0, D("10.00"), 10.0, ts(2024, 1, 1)) for k, d in enumerate([90, 91, 180, 181])],
        "customer_key long, last_order_date timestamp_ntz, days_since_last_order int, total_orders long, "
        "customer_lifespan_days int, lifetime_value decimal(20,2), avg_order_value double, "
        "first_order_date timestamp_ntz")
    dims = spark.createDataFrame([(k, "e", "n", "FRA", "Premium", "Churned") for k in range(4)],
                                 "customer_key long, email string, full_name string, country_code string, "
                                 "customer_segment string, customer_status string")
    got = {r.customer_key: r.churn_risk for r in marts.mart_customer_ltv(metrics, dims).collect()}
    assert got == {0: "Low", 1: "Medium", 2: "Medium", 3: "High"}


def _metrics(spark, revenues):
    return spark.createDataFrame(
        [(k, "p", "c", 1, 1, D(str(r)), 1.0, D("0.000"), 0.2, ts(2024, 1, 1), ts(2024, 1, 1)) for k, r in revenues],
        "product_key long, product_name string, product_category string, total_orders long, "
        "total_quantity_sold long, total_revenue decimal(20,2), avg_unit_price double, total_margin decimal(22,3), "
        "margin_rate double, first_sale_date timestamp_ntz, last_sale_date timestamp_ntz")


def test_abc_classes_include_the_row_itself(spark):
    got = {r.product_key: r.abc_class for r in
           marts.mart_product_performance(_metrics(spark, [(1, 80), (2, 15), (3, 5)])).collect()}
    assert got == {1: "A", 2: "B", 3: "C"}
    lone = marts.mart_product_performance(_metrics(spark, [(9, 42)])).collect()[0]
    assert (lone.abc_class, lone.revenue_rank, lone.cumulative_revenue_pct) == ("C", 1, 1.0)


def test_stay_across_midnight_lasts_one_day(spark):
    adm = rows(spark, "admissions", [{"id": 1, "patient_id": 1, "service_id": 1, "date_entree": ts(2024, 3, 1, 23, 59),
                                      "date_sortie": ts(2024, 3, 2, 0, 1)}])
    fact = gold.fact_hospitalisations(silver.silver_admissions(adm, LOAD_TS), AS_OF, LOAD_TS)
    assert fact.collect()[0].duree_sejour_jours == 1


def test_calendars(spark):
    d4 = dim_date(spark)
    assert d4.count() == 1096 and d4.agg(F.max("date_complete")).collect()[0][0] == dt.date(2024, 12, 31)
    first = d4.where(F.col("id_date_dim") == 20230101).collect()[0]
    assert (first.jour_semaine, first.nom_jour, first.nom_mois) == (7, "Dimanche", "Janvier")
    d5 = dim_temps(spark, LOAD_TS)
    assert d5.count() == 1461 and d5.agg(F.max("date_jour")).collect()[0][0] == dt.date(2026, 12, 31)
    assert d5.where(F.col("date_jour") == dt.date(2023, 1, 1)).collect()[0].type_jour == "Weekend"


def test_email_rule_and_first_name_capitalisation(spark):
    df = spark.createDataFrame([("a.b@x.fr",), ("a@x.fr\n",), ("a@x.fr\n\n",), ("é@x.fr",), ("a@xfr",), (None,)],
                               "e string")
    assert [r[0] for r in df.select(is_valid_email("e")).collect()] == [True, True, False, False, False, False]
    names = spark.createDataFrame([("jean-PIERRE",), ("ANNE marie",), ("léa\tsOPHIE",)], "n string")
    assert [r[0] for r in names.select(capitalize_words("n")).collect()] == ["Jean-pierre", "Anne Marie", "Léa\tSophie"]


def test_silver_patients_trims_spaces_and_upper_cases(spark):
    ex = rows(spark, "patient_extracts", [
        {"id": 1, "nom": "ïara ", "prenom": " zoé", "date_naissance": dt.date(1990, 1, 1), "adresse": " 1 rue\t",
         "_extracted_at": ts(2024, 1, 1)},
        {"id": 1, "nom": "old", "prenom": "x", "date_naissance": dt.date(1990, 1, 1), "_extracted_at": ts(2023, 1, 1)},
        {"id": 2, "nom": None, "prenom": "x", "date_naissance": dt.date(1990, 1, 1), "_extracted_at": ts(2024, 1, 1)}])
    got = silver.silver_patients(ex).collect()
    assert [(r.patient_id, r.nom, r.prenom, r.adresse) for r in got] == [(1, "ÏARA", "ZOÉ", "1 rue\t")]


def test_overview_joins_customers_after_adding_up_their_lines(spark):
    """A third of all lines belong to one customer, who stands twice in the dimension."""
    lines = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") + 2).alias("customer_key"), (F.col("id") % 30).alias("order_key"),
        F.lit(1).alias("product_key"), F.lit("2024-01-01").cast("date").alias("date_key"), F.lit("FR").alias("country_code"),
        F.lit(2).alias("quantity_sold"), F.lit("1.50").cast("decimal(10,2)").alias("line_revenue"),
        F.lit("0.300").cast("decimal(11,3)").alias("estimated_margin"), F.lit("9.00").cast("decimal(10,2)").alias("order_total"),
        F.lit(1).alias("is_completed"))
    products = spark.createDataFrame([(1, "toys")], "product_key int, product_category string")
    customers = spark.range(1, 3002).union(spark.range(1, 2)).select(
        F.col("id").alias("customer_key"), F.when(F.col("id") == 1, "Premium").otherwise("Freemium").alias("customer_segment"))
    found = {r["customer_segment"]: r for r in marts.mart_sales_overview(lines, products, customers).collect()}
    hot, rest = found["Premium"], found["Freemium"]
    assert (hot["total_orders"], hot["unique_customers"], hot["total_quantity"], hot["total_revenue"]) == (10, 1, 4000, 3000)
    assert (rest["total_orders"], rest["unique_customers"], rest["total_quantity"], rest["avg_order_value"]) == (2000, 2000, 4000, 9.0)
