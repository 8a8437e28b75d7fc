"""Shop marts: daily sales overview, customer lifetime value with RFM, product performance with ABC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit, days_between
from martforge.operators.ordering import global_order, global_orders, ntile_of

OVERVIEW_GROUPS = ["sale_date", "country_code", "product_category", "customer_segment"]
# log2 of the HLL sketch size for approximate distinct counts: 2^12 buckets give about 1.6%
# relative standard error on large groups, while small groups stay in the sketch's exact list
# mode (so a group of two orders never reads as one).
APPROX_LG_K = 12

# RFM segment rules, first match wins: (segment, minimum or maximum per score).
# Each rule is a list of (score, comparison, bound).
RFM_RULES = [
    ("Champions", [("r", ">=", 4), ("f", ">=", 4), ("m", ">=", 4)]),
    ("Loyal Customers", [("r", ">=", 3), ("f", ">=", 3)]),
    ("Promising", [("r", ">=", 4), ("f", "<=", 2)]),
    ("Potential Loyalists", [("r", ">=", 3), ("m", ">=", 3)]),
    ("At Risk", [("r", "<=", 2), ("f", ">=", 3)]),
    ("Cant Lose Them", [("r", "<=", 2), ("m", ">=", 4)]),
    ("Hibernating", [("r", "<=", 2)]),
]
RFM_OTHER = "Others"


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.when(den == 0, F.lit(None)).otherwise(num.cast("double") / den.cast("double"))


def _completed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_completed") == 1)


def _sales_overview(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                    exact: bool) -> DataFrame:
    lines = (_completed(fact)
             .join(dim_products.select("product_key", "product_category"), "product_key", "inner")
             .withColumnRenamed("date_key", "sale_date"))
    customers = dim_customers.select("customer_key", "customer_segment")
    if exact:
        # Group per customer first: an order belongs to one customer, so the distinct orders of a
        # group are the sum of its customers' distinct orders, and its customers are its rows.
        # A busy customer's lines are added up before customers are joined, so that none of them
        # meets in one task.  A customer that the dimension repeats counts once, its sums every time.
        segments = customers.groupBy("customer_key", "customer_segment").agg(F.count(F.lit(1)).cast("int").alias("copies"))
        per_customer = lines.groupBy("sale_date", "country_code", "product_category", "customer_key").agg(
            F.count_distinct("order_key").alias("orders"),
            F.sum("quantity_sold").alias("q"), F.sum("line_revenue").alias("r"),
            F.sum("estimated_margin").alias("m"), F.sum("order_total").alias("ot"),
            F.count(F.lit(1)).alias("n")).join(segments, "customer_key")
        g = per_customer.groupBy(*OVERVIEW_GROUPS).agg(
            F.sum("orders").alias("total_orders"), F.count(F.lit(1)).alias("unique_customers"),
            *[F.sum(F.col(own) * F.col("copies")).alias(total) for own, total in (
                ("q", "total_quantity"), ("r", "total_revenue"), ("m", "total_margin"), ("ot", "_ot"), ("n", "_n"))])
    else:
        # One aggregation over the lines: bounded-size mergeable sketches, partially aggregated
        # map-side, instead of exact per-value distinct state.
        g = lines.join(customers, "customer_key").groupBy(*OVERVIEW_GROUPS).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("order_key", APPROX_LG_K)).alias("total_orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", APPROX_LG_K)).alias("unique_customers"),
            F.sum("quantity_sold").alias("total_quantity"), F.sum("line_revenue").alias("total_revenue"),
            F.sum("estimated_margin").alias("total_margin"), F.sum("order_total").alias("_ot"),
            F.count(F.lit(1)).alias("_n"))
    return g.select(
        *OVERVIEW_GROUPS, "total_orders", "unique_customers",
        F.col("total_quantity").cast("long").alias("total_quantity"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.col("total_margin").cast("decimal(22,3)").alias("total_margin"),
        _ratio(F.col("_ot"), F.col("_n")).alias("avg_order_value"),
        _ratio(F.col("total_revenue"), F.col("total_orders")).alias("revenue_per_order"),
        _ratio(F.col("total_margin"), F.col("total_revenue")).alias("margin_rate"),
    )


def mart_sales_overview(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Completed lines per sale date, order country, product category and customer segment."""
    return _sales_overview(fact, dim_products, dim_customers, exact=True)


def sales_overview_approx(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The sales overview with HLL sketch estimates of distinct orders and customers: a bounded,
    mergeable sketch per group replaces the exact distinct aggregation's per-value state on very
    large facts."""
    return _sales_overview(fact, dim_products, dim_customers, exact=False)


def customer_metrics(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary figures per customer over completed lines."""
    g = _completed(fact).groupBy("customer_key").agg(
        F.max("order_timestamp").alias("last_order_date"),
        F.min("order_timestamp").alias("first_order_date"),
        F.count_distinct("order_key").alias("total_orders"),
        F.sum("line_revenue").alias("lifetime_value"),
        F.sum("order_total").alias("_ot"), F.count("order_total").alias("_n"))
    return g.select(
        "customer_key", "last_order_date",
        days_between(F.col("last_order_date"), date_lit(as_of)).alias("days_since_last_order"),
        "total_orders",
        days_between(F.col("first_order_date"), F.col("last_order_date")).alias("customer_lifespan_days"),
        F.col("lifetime_value").cast("decimal(20,2)").alias("lifetime_value"),
        _ratio(F.col("_ot"), F.col("_n")).alias("avg_order_value"),
        "first_order_date",
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    scores = {"r": r, "f": f, "m": m}
    expr = None
    for name, conds in RFM_RULES:
        test = None
        for score, op, bound in conds:
            c = scores[score] >= bound if op == ">=" else scores[score] <= bound
            test = c if test is None else (test & c)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(RFM_OTHER))


def mart_customer_ltv(metrics: DataFrame, dim_customers: DataFrame, five_is_best: bool = False,
                      **order_options) -> DataFrame:
    """Buying customers with RFM quintile scores, segment and churn risk.

    Quintiles are computed on positions in three global orders (recency ascending,
    orders descending, value descending, ties by customer_key), tile 1 first, so the most
    recent and most valuable customers score 1.  ``five_is_best`` flips every score to
    6 - score so that 5 marks the best customers.
    """
    base = metrics.join(dim_customers.select("customer_key", "email", "full_name", "country_code",
                                             "customer_segment", "customer_status"),
                        "customer_key", "inner")
    scored, n = global_orders(base, {
        "_pr": [("days_since_last_order", True), ("customer_key", True)],
        "_pf": [("total_orders", False), ("customer_key", True)],
        "_pm": [("lifetime_value", False), ("customer_key", True)],
    }, **order_options)
    r, f, m = ntile_of("_pr", n, 5), ntile_of("_pf", n, 5), ntile_of("_pm", n, 5)
    if five_is_best:
        r, f, m = 6 - r, 6 - f, 6 - m
    scored = scored.select("*", r.alias("recency_score"), f.alias("frequency_score"),
                           m.alias("monetary_score"))
    R, Fq, M = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    days = F.col("days_since_last_order")
    return scored.select(
        "customer_key", "email", "full_name", "country_code", "customer_segment", "customer_status",
        "last_order_date", "days_since_last_order", "total_orders", "customer_lifespan_days",
        "lifetime_value", "avg_order_value", "first_order_date",
        "recency_score", "frequency_score", "monetary_score",
        (R + Fq + M).cast("int").alias("rfm_total_score"),
        rfm_segment(R, Fq, M).alias("rfm_segment"),
        F.when(days > 180, F.lit("High")).when(days > 90, F.lit("Medium"))
         .otherwise(F.lit("Low")).alias("churn_risk"),
    )


def product_metrics(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales figures per product over completed lines of products in the dimension."""
    # per product first, so that a best-seller brings one row to the join
    g = _completed(fact).groupBy("product_key").agg(
        F.count_distinct("order_key").alias("total_orders"),
        F.sum("quantity_sold").alias("total_quantity_sold"),
        F.sum("line_revenue").alias("total_revenue"),
        F.sum("unit_price").alias("_up"), F.count("unit_price").alias("_n"),
        F.sum("estimated_margin").alias("total_margin"),
        F.min("order_timestamp").alias("first_sale_date"),
        F.max("order_timestamp").alias("last_sale_date"))
    return g.join(dim_products.select("product_key", "product_name", "product_category"), "product_key").select(
        "product_key", "product_name", "product_category", "total_orders",
        F.col("total_quantity_sold").cast("long").alias("total_quantity_sold"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        _ratio(F.col("_up"), F.col("_n")).alias("avg_unit_price"),
        F.col("total_margin").cast("decimal(22,3)").alias("total_margin"),
        _ratio(F.col("total_margin"), F.col("total_revenue")).alias("margin_rate"),
        "first_sale_date", "last_sale_date",
    )


def mart_product_performance(metrics: DataFrame) -> DataFrame:
    """Revenue rank, share, cumulative share, ABC class and tier of every sold product.

    The cumulative share includes the row itself; class limits are tested exactly in
    decimals (C * 100 <= T * 80) rather than on rounded fractions.
    """
    ranked, _ = global_order(metrics, [("total_revenue", False), ("product_key", True)],
                             sums=["total_revenue"], position="_rank")
    rank = F.col("_rank")
    cum, total = F.col("total_revenue_running"), F.col("total_revenue_total")
    return ranked.select(
        *metrics.columns,
        rank.cast("int").alias("revenue_rank"),
        _ratio(F.col("total_revenue"), total).alias("revenue_pct"),
        _ratio(cum, total).alias("cumulative_revenue_pct"),
        F.when(cum * 100 <= total * 80, F.lit("A")).when(cum * 100 <= total * 95, F.lit("B"))
         .otherwise(F.lit("C")).alias("abc_class"),
        F.when(rank <= 10, F.lit("Top 10")).when(rank <= 50, F.lit("Top 50"))
         .otherwise(F.lit("Long Tail")).alias("performance_tier"),
    )
