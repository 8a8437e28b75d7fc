"""Data-quality checks.  Each returns the violating rows, so an empty result passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring in more than one row, with ``occurrences``; keys with a NULL part are ignored."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def key_text(keys: Sequence[str], sep: str = "|") -> Column:
    return F.concat_ws(sep, *[F.col(k).cast("string") for k in keys])


def missing_values(df: DataFrame, table: str, row_id: str, columns: Sequence[str]) -> DataFrame:
    """One row (table_name, row_id, column_name) per row and required column holding NULL."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(row_id).cast("long").alias("row_id"), F.array_compact(names).alias("_m"))
            .where(F.size("_m") > 0)
            .select(F.lit(table).alias("table_name"), "row_id", F.explode("_m").alias("column_name")))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def rule_violations(df: DataFrame, table: str, row_id: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row (table_name, row_id, rule_name) per row and rule whose condition is false.

    A condition evaluating to NULL passes, as a CHECK constraint does.
    """
    failed = F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules.items()])
    return (df.select(F.col(row_id).cast("long").alias("row_id"), F.array_compact(failed).alias("_f"))
            .where(F.size("_f") > 0)
            .select(F.lit(table).alias("table_name"), "row_id", F.explode("_f").alias("rule_name")))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, as one listing."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return _union(list(frames))
