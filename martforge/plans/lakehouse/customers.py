"""Dated SCD2 customer dimension over the daily customer extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.dedup import latest_per_key
from martforge.operators.history import (
    assert_unique,
    scd2_advance,
    scd2_change_types,
    scd2_merge,
    scd2_replay,
    scd2_replay_change_types,
    scd2_versions,
)

KEY = "client_id"
TRACKED = ["email", "ville", "segment"]
ATTRS = ["nom", "prenom", "email", "ville", "segment"]
SURROGATE = "client_key"
DIM_COLUMNS = [SURROGATE, KEY, *ATTRS, "date_debut", "date_fin", "est_courant", "version", "date_chargement"]


def client_history(extracts: DataFrame) -> DataFrame:
    """Dimension after applying every extract in ``extract_date`` order (set-based replay)."""
    assert_unique(extracts, [KEY, "extract_date"], "customer extracts")
    return scd2_replay(extracts, KEY, "extract_date", TRACKED, ATTRS, SURROGATE).select(*DIM_COLUMNS)


def advance_load(current: DataFrame, load: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Versions that one more load taken on ``as_of`` closes, and the current ones after it."""
    closed, current = scd2_advance(current, load.select(KEY, *ATTRS), as_of, KEY, TRACKED, ATTRS, SURROGATE)
    return closed.select(*DIM_COLUMNS), current.select(*DIM_COLUMNS)


def apply_load(dim: DataFrame, load: DataFrame, as_of: dt.date) -> DataFrame:
    """Dimension after one more load taken on ``as_of``; a load repeating a client is rejected."""
    return scd2_merge(dim, load.select(KEY, *ATTRS), as_of, KEY, TRACKED, ATTRS, SURROGATE).select(*DIM_COLUMNS)


def classify_load(dim: DataFrame, load: DataFrame) -> DataFrame:
    """client_id and change_type of each load row against the dimension's current versions."""
    return scd2_change_types(load.select(KEY, *ATTRS), dim.where(F.col("est_courant")), KEY, TRACKED) \
        .select(KEY, "change_type")


def load_summary(extracts: DataFrame) -> DataFrame:
    """Per extract: rows classified new, changed and unchanged against the state before it."""
    labelled = scd2_replay_change_types(extracts, KEY, "extract_date", TRACKED)
    return labelled.groupBy("extract_date").agg(
        F.count_if(F.col("change_type") == "new").alias("nouveaux"),
        F.count_if(F.col("change_type") == "changed").alias("modifies"),
        F.count_if(F.col("change_type") == "unchanged").alias("inchanges"),
        F.count(F.lit(1)).alias("total"))


def segment_revenue_at_sale_time(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Sales and revenue per month and the segment that each customer had on the day of the sale.

    Sales are summed per customer and day first.  So a customer with very many sales meets its versions
    with no more rows than there are days, and no row is counted for more than one version.
    """
    order = ["created_at", "date_vente", "client_id", "quantite", "montant_total"]
    sales = latest_per_key(lines.select("id_ligne", *order), ["id_ligne"], order).where("quantite > 0")
    days = sales.groupBy(KEY, F.to_date("date_vente").alias("day")).agg(
        F.count("*").alias("sales"), F.sum("montant_total").alias("revenue"))
    versions = scd2_versions(extracts, KEY, "extract_date", TRACKED, TRACKED)
    valid = (F.col("day") >= F.col("date_debut")) & (F.col("date_fin").isNull() | (F.col("day") <= F.col("date_fin")))
    found = days.alias("d").join(versions.select(KEY, "segment", "date_debut", "date_fin").alias("v"),
                                 (F.col(f"d.{KEY}") == F.col(f"v.{KEY}")) & valid, "left")
    return found.groupBy(F.date_format("day", "yyyy-MM").alias("mois_vente"), "segment").agg(
        F.sum("sales").alias("nb_ventes"), F.sum("revenue").cast("decimal(20,2)").alias("ca_total"))
