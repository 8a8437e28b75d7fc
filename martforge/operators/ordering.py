"""Global order over a whole table without a single-partition window.

``Window.orderBy`` with no partition key makes Spark move every row to one task.  For ranks,
quintiles, running totals and surrogate keys, the table is dealt into ranges of the whole sort key
(ties included, so one hot metric value cannot pile into a single range) and written once with the
number of each row's range.  Rows are numbered and summed inside their range; each range's offset is
a prefix sum over one row per range.  The plan is the same at every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stage_counted

OrderSpec = Sequence[tuple[str, bool]]  # (column, ascending); ascending puts NULLs first


def sort_columns(order: OrderSpec) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def global_orders(df: DataFrame, orders: dict[str, OrderSpec], *,
                  sums: dict[str, Sequence[str]] | None = None) -> tuple[DataFrame, int]:
    """Attach, for each ``position -> order`` pair, each row's 1-based position in that total order.

    Every order must be total (end it with a unique key) so positions are stable.  For each
    column listed in ``sums[position]`` the result also carries ``<col>_running`` (sum over
    all rows up to and including this one in that order) and ``<col>_total``.  Returns the
    DataFrame and the row count.  There are as many ranges as the session has shuffle partitions.
    """
    out, n = df, 0
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for position, order in orders.items():
        cols = list((sums or {}).get(position, ()))
        dealt = out.repartitionByRange(ranges, *sort_columns(order)).withColumn("_range", F.spark_partition_id())
        dealt, n = stage_counted(dealt, "ordered-ranges")
        w = Window.partitionBy("_range").orderBy(*sort_columns(order))
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        stats = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in cols]).select(
            "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
            *[F.sum(f"_s_{c}").over(before).alias(f"_b_{c}") for c in cols],
            *[F.sum(f"_s_{c}").over(Window.partitionBy()).alias(f"{c}_total") for c in cols])
        # one row per range: the broadcast side is bounded by the number of shuffle partitions
        numbered = dealt.select("*", F.row_number().over(w).alias("_local"), *[F.sum(c).over(upto).alias(f"_run_{c}") for c in cols])
        out = numbered.join(F.broadcast(stats), "_range").withColumns({
            position: (F.col("_offset") + F.col("_local")).cast("long"),
            **{f"{c}_running": F.coalesce(F.col(f"_b_{c}"), F.lit(0)) + F.col(f"_run_{c}") for c in cols}})
        out = out.drop("_range", "_local", "_offset", *[f"_run_{c}" for c in cols], *[f"_b_{c}" for c in cols])
    return out, n


def global_order(df: DataFrame, order: OrderSpec, *, sums: Sequence[str] = (), position: str = "_position") -> tuple[DataFrame, int]:
    """Single-order form of global_orders."""
    return global_orders(df, {position: order}, sums={position: sums})


def ntile_of(position: Column | str, n: int, k: int) -> Column:
    """Tile (1..k) of a 1-based position among ``n`` rows: the first ``n mod k`` tiles hold one more row."""
    p = F.col(position) if isinstance(position, str) else position
    q, r = divmod(n, k)
    if q == 0:
        return p.cast("int")
    big = q + 1
    first = F.floor((p - 1) / F.lit(big)) + 1
    rest = F.lit(r) + F.floor((p - 1 - F.lit(r * big)) / F.lit(q)) + 1
    return F.when(p <= F.lit(r * big), first).otherwise(rest).cast("int")


def surrogate_keys(df: DataFrame, order: OrderSpec, key: str, start: int = 1) -> DataFrame:
    """Dense integer keys start, start+1, ... assigned in ``order``."""
    ranked, _ = global_order(df, order, position="_sk_pos")
    return ranked.withColumn(key, (F.col("_sk_pos") + F.lit(start - 1)).cast("long")).drop("_sk_pos")
