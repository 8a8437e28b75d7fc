"""Looking back along each key's own timeline, whatever share of all rows one key holds.

A window over a key puts all its rows into one task.  Here rows are dealt into ranges of (key, order),
so a busy key spans several ranges.  Each range looks back over its own rows, and takes what came
before it from a summary with one row for each range.  There are more ranges the more rows there are, and
each is one task's work, so a task's memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stage_table

RANGE = "_range"
RANGE_ROWS = 500_000


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows, written once with the number of their range of ``order``; rows equal in it share a range.

    There are as many ranges as the session has shuffle partitions, or more where they would exceed RANGE_ROWS.
    """
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // RANGE_ROWS))
    return by_range(stage_table(df.repartitionByRange(ranges, *order).withColumn(RANGE, F.spark_partition_id()), "timeline"))


def range_count(staged: DataFrame) -> int:
    return (staged.agg(F.max(RANGE)).first()[0] or 0) + 1


def by_range(staged: DataFrame) -> DataFrame:
    """Stored rows with range numbers, each range in a task of its own."""
    return staged.repartitionById(range_count(staged), RANGE)


def last_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the last ``value`` that is not NULL among earlier rows of the same keys, or NULL if there is none.

    ``df`` comes from ``in_ranges`` by the keys and then ``order``, or keeps its range numbers.  All
    columns sort ascending; to look ahead in time, order by a difference that falls with it.
    """
    own = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(value.isNotNull(), F.struct(F.struct(*keys).alias("key"), value.alias("value")))
    ranges = df.select(RANGE, F.struct(*keys, *order).alias("at"), known.alias("known")).groupBy(RANGE).agg(
        F.max_by("known", F.when(F.col("known").isNotNull(), F.col("at"))).alias("known"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(RANGE, F.last("known", True).over(before).alias("_carried"))
    earlier = F.when(F.col("_carried.key").eqNullSafe(F.struct(*keys)), F.col("_carried.value"))
    # one row per range: the broadcast side stays small
    return (df.withColumn(name, F.last(value, True).over(own)).join(F.broadcast(carried), RANGE)
            .withColumn(name, F.coalesce(name, earlier)).drop("_carried"))
