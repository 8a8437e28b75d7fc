"""What shop users do over time: visits, abandoned carts, return purchases and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.dates import ts_lit
from martforge.operators.timeline import RANGE, by_range, in_ranges, last_seen, range_count
from martforge.session import stage_table

BLANKS = " \t\n\r\f\v"
VISIT_GAP = "INTERVAL 30 MINUTES"  # longest pause within a visit
CONVERSION_TIME = "INTERVAL 30 DAYS"  # from a cart add to its purchase
BASKET_BLOCK = 1_000  # products of one basket that are paired in one group


def event_kind() -> Column:
    return F.lower(F.btrim("event_type", F.lit(BLANKS)))


def web_sessions(events: DataFrame) -> DataFrame:
    """One row per visit: a user's events that each follow the one before by at most 30 minutes.

    Events are first cut into visits within ranges of (user, time), so a user with very many events is
    spread over tasks.  Only the parts of visits then look back across ranges, and join where one goes on.
    """
    kind = event_kind()
    known = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    dealt = in_ranges(known.select("user_id", "event_ts", "id", kind.alias("kind")), ["user_id", "event_ts", "id"])
    own = Window.partitionBy(RANGE, "user_id").orderBy("event_ts", "id")
    before = F.lag("event_ts").over(own)
    marked = dealt.select("*", (before.isNull() | (F.col("event_ts") > before + F.expr(VISIT_GAP))).cast("int").alias("starts"),
                          (~F.lag("id").over(own).eqNullSafe(F.col("id"))).alias("counts"))  # copies of an event are neighbours

    def count(kind: str) -> Column:
        return F.count_if(F.col("counts") & (F.col("kind") == kind))

    parts = marked.withColumn("part", F.sum("starts").over(own)).groupBy(RANGE, "user_id", "part").agg(
        F.min("event_ts").alias("part_start"), F.max("event_ts").alias("part_end"), F.count_if("counts").alias("event_count"),
        count("page_view").alias("page_views"), count("add_to_cart").alias("cart_adds"),
        count("checkout_start").alias("checkouts"), count("purchase").alias("purchases"))
    time = ["user_id"], ["part_start"]
    stored = stage_table(parts, "visit-parts")
    parts = last_seen(by_range(stored), *time, F.col("part_end"), "before")
    start = F.when(F.col("before").isNull() | (F.col("part_start") > F.col("before") + F.expr(VISIT_GAP)), F.col("part_start"))
    parts = last_seen(parts.withColumn("start", start), *time, F.col("start"), "earlier_start")
    visits = parts.withColumn("session_start", F.coalesce("start", "earlier_start")).repartition(range_count(stored), "user_id", "session_start")
    return visits.groupBy("user_id", "session_start").agg(
        F.max("part_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("event_count", "page_views", "cart_adds", "checkouts", "purchases")])


def cart_conversion(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Per product: cart adds, and how many of them the same user bought within 30 days.

    Cart adds and purchases share one timeline for each user and product, read backwards, on which
    every cart add meets the next purchase.  So no cart add is paired with more than one purchase.
    """
    product = F.get_json_object("metadata", "$.product_id")
    adds = (events.where((event_kind() == "add_to_cart") & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
            .where(product.rlike("^-?[0-9]+$")).dropDuplicates(["id"])
            .select("user_id", product.cast("long").alias("product_id"), F.col("event_ts").alias("at"), F.lit(1).alias("is_add")))
    bought = fact.where("is_completed = 1").select(F.col("customer_key").alias("user_id"), F.col("product_key").alias("product_id"),
                                                   F.col("order_timestamp").alias("at"), F.lit(0).alias("is_add")).distinct()
    both = adds.union(bought).withColumn("back", ts_lit("2000-01-01") - F.col("at"))
    keys, order = ["user_id", "product_id"], ["back", "is_add"]
    met = last_seen(in_ranges(both, [*keys, *order]), keys, order, F.when(F.col("is_add") == 0, F.col("at")), "bought_at")
    return met.where("is_add = 1").groupBy("product_id").agg(
        F.count("*").alias("cart_adds"),
        F.count_if(F.col("bought_at") <= F.col("at") + F.expr(CONVERSION_TIME)).alias("converted_adds")).withColumn(
        "conversion_rate", F.col("converted_adds") / F.col("cart_adds"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products in the same completed orders, with confidence and lift.

    A basket with very many products is dealt into blocks that are paired in separate groups.  Pairs
    are counted within each task before they move.
    """
    baskets = fact.where("is_completed = 1").select("order_key", "product_key").distinct()
    sizes = baskets.groupBy("order_key").agg(F.ceil(F.count("*") / BASKET_BLOCK).alias("blocks"))
    dealt = baskets.join(sizes, "order_key").withColumn("block", F.pmod(F.xxhash64("product_key"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    a = dealt.select("order_key", F.col("product_key").alias("product_a"), F.col("block").alias("block_a"), every.alias("block_b"))
    b = dealt.select("order_key", F.col("product_key").alias("product_b"), every.alias("block_a"), F.col("block").alias("block_b"))
    pairs = (a.join(b, ["order_key", "block_a", "block_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    bought = baskets.groupBy("product_key").agg(F.count("*").alias("n"))
    total = sizes.agg(F.count("*").alias("baskets"))  # one row
    together, n_a, n_b = F.col("orders_together"), F.col("n_a"), F.col("n_b")
    return (pairs.join(bought.select(F.col("product_key").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(bought.select(F.col("product_key").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .join(F.broadcast(total)).select(
                "product_a", "product_b", "orders_together", (together / n_a).alias("confidence_a_b"), (together / n_b).alias("confidence_b_a"),
                (together.cast("double") * F.col("baskets") / (n_a.cast("double") * n_b)).alias("lift")))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers who bought again, and their revenue.

    Purchases are summed per customer and month first, so no customer has more rows than there are months.
    """
    month = F.trunc("order_timestamp", "month")
    active = (fact.where("is_completed = 1").groupBy("customer_key", month.alias("month")).agg(F.sum("line_revenue").alias("revenue"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key"))))
    number = F.months_between("month", "cohort_month").cast("int")
    cells = active.groupBy("cohort_month", number.alias("month_number")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", size).select(
        "cohort_month", "month_number", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), "revenue")
