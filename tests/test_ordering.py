"""The distributed global order equals Spark's plain single-partition windows, ties and NULLs included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.operators.ordering import global_orders, ntile_of, sort_columns, surrogate_keys


def _data(spark, n, seed=3):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3, 5, 8]), rnd.randint(-50, 50) * 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "k long, metric int, amount double")


@pytest.mark.parametrize("rows", [1, 7, 313])
def test_positions_running_sums_and_tiles_match_plain_windows(spark, rows):
    df = _data(spark, rows)
    order_a = [("metric", True), ("k", True)]
    order_b = [("metric", False), ("k", True)]
    got, n = global_orders(df, {"pa": order_a, "pb": order_b}, sums={"pa": ["amount"]})
    got = got.select("k", "pa", "pb", "amount_running", "amount_total",
                     ntile_of("pa", n, 5).alias("tile_a"), ntile_of("pb", n, 5).alias("tile_b"))
    wa, wb = Window.orderBy(*sort_columns(order_a)), Window.orderBy(*sort_columns(order_b))
    want = df.select("k", F.row_number().over(wa).alias("pa"), F.row_number().over(wb).alias("pb"),
                     F.sum("amount").over(wa.rowsBetween(Window.unboundedPreceding, 0)).alias("amount_running"),
                     F.sum("amount").over(Window.partitionBy()).alias("amount_total"),
                     F.ntile(5).over(wa).alias("tile_a"), F.ntile(5).over(wb).alias("tile_b"))
    assert n == rows
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("n,k", [(1, 5), (4, 5), (5, 5), (7, 5), (12, 5), (5003, 5)])
def test_ntile_sizes(spark, n, k):
    df = spark.range(1, n + 1).select(F.col("id").alias("p"))
    got = [r[1] for r in df.select("p", ntile_of("p", n, k).alias("t")).orderBy("p").collect()]
    want = [r[0] for r in df.select(F.ntile(k).over(Window.orderBy("p"))).collect()]
    assert got == want


def test_seven_customers_best_first_get_quintiles_1_1_2_2_3_4_5(spark):
    df = spark.range(1, 8).select(F.col("id").alias("p"))
    assert [r[0] for r in df.select(ntile_of("p", 7, 5)).collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_surrogate_keys_are_dense_in_key_order(spark):
    df = spark.createDataFrame([(30,), (10,), (20,), (40,)], "id long")
    got = surrogate_keys(df, [("id", True)], "sk", start=5)
    assert sorted(map(tuple, got.select("id", "sk").collect())) == [(10, 5), (20, 6), (30, 7), (40, 8)]
