"""Data Vault loaders: hubs, links and satellites keyed by MD5 hash keys.

Loads are insert-only: a hub or link row is added once per business key, a satellite
version only when the attribute digest differs from the key's latest version.  The
set-based forms build every version from a history of loads in one pass (a window per
hash key); the incremental forms append one load to existing tables.  Their joins sort and merge:
tables are joined once for each load, and broadcasts would send each of them through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.hashing import hash_diff, md5_key
from martforge.operators.history import differs_from_previous
from martforge.session import stage_table

RECORD_SOURCE = "OLTP"


def hub_rows(source: DataFrame, business_key: str, load_date: Column, hash_col: str = "hash_key",
             id_col: str = "business_id") -> DataFrame:
    """One row per non-NULL business key with its MD5 hash key and first-seen load date."""
    return (source.where(F.col(business_key).isNotNull())
            .groupBy(F.col(business_key).alias(id_col)).agg(F.min(load_date).alias("load_date"))
            .select(md5_key(F.col(id_col)).alias(hash_col), id_col, "load_date",
                    F.lit(RECORD_SOURCE).alias("record_source")))


def append_new_keys(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming hub or link rows whose key is not in the table yet (insert-only load)."""
    return incoming.join(existing.select(key).hint("merge"), key, "left_anti")


def satellite_history(rows: DataFrame, hash_key: str, load_date: str, attrs: Sequence[str]) -> DataFrame:
    """Satellite versions from a history of loads: a row is a new version when its key has no
    earlier row or any attribute differs, NULL-safely, from the key's previous row (which
    equals its latest version).  ``load_end_date`` is the next version's load date."""
    w = Window.partitionBy(hash_key).orderBy(load_date)
    marked = rows.select(hash_key, load_date, *attrs,
                         (F.lag(load_date).over(w).isNull() | differs_from_previous(attrs, w)).alias("_new"))
    versions = marked.where("_new")
    wv = Window.partitionBy(hash_key).orderBy(load_date)
    return versions.select(hash_key, load_date, *attrs,
                           F.lead(load_date).over(wv).alias("load_end_date"),
                           F.lit(RECORD_SOURCE).alias("record_source"),
                           hash_diff(*attrs).alias("hash_diff"))


def satellite_advance(latest: DataFrame, rows: DataFrame, hash_key: str, load_date: Column,
                      attrs: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Apply one load to a satellite's latest versions: (versions that it closes, latest ones after it).

    A row whose digest differs from its key's latest version becomes a version, and closes that one.
    New versions are found once and staged, as both results need them.
    """
    incoming = rows.select(hash_key, *attrs).withColumn("load_date", load_date).withColumn("hash_diff", hash_diff(*attrs))
    known = incoming.join(latest.select(hash_key, F.col("hash_diff").alias("_known")).hint("merge"), hash_key, "left")
    new = stage_table(known.where(~F.col("_known").eqNullSafe(F.col("hash_diff"))).select(
        hash_key, "load_date", *attrs, F.lit(None).cast("timestamp_ntz").alias("load_end_date"),
        F.lit(RECORD_SOURCE).alias("record_source"), "hash_diff"), "new-versions")
    ends = new.select(hash_key, F.col("load_date").alias("_end")).hint("merge")
    closed = latest.join(ends, hash_key).withColumn("load_end_date", F.col("_end"))
    cols = latest.columns
    return closed.select(cols), latest.join(ends, hash_key, "left_anti").select(cols).unionByName(new.select(cols))


def satellite_append(existing: DataFrame, rows: DataFrame, hash_key: str, load_date: Column,
                     attrs: Sequence[str]) -> DataFrame:
    """``satellite_advance`` over a whole satellite, closed versions included: its next state."""
    closed, latest = satellite_advance(existing.where("load_end_date IS NULL"), rows, hash_key, load_date, attrs)
    return existing.where("load_end_date IS NOT NULL").unionByName(closed).unionByName(latest)
