"""How wards perform over time: daily census, monthly discharges and readmissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit, ts_lit
from martforge.operators.timeline import in_ranges, last_seen

READMISSION_TIME = "INTERVAL 30 DAYS"
ENTRY, EXIT = 0, 1


def ward_daily_census(silver: DataFrame, wards: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Admissions, discharges, occupied beds and occupancy rate of every ward on every day.

    Stays are counted per ward and day before anything else, so a crowded ward is a row a day.  Days
    before ``start`` count as the day before it, which only carries the beds taken over.
    """
    first = F.date_sub(date_lit(start), 1)

    def moves(column: str, arrived: int, left: int) -> DataFrame:
        day = F.greatest(F.to_date(column), first)
        return silver.where(F.col(column).isNotNull()).select(
            "service_id", day.alias("date_jour"), F.lit(arrived).alias("arrived"), F.lit(left).alias("left"))

    counted = moves("date_entree", 1, 0).union(moves("date_sortie", 0, 1)).groupBy("service_id", "date_jour").agg(
        F.sum("arrived").alias("arrived"), F.sum("left").alias("left"))
    grid = wards.select(F.col("id").alias("service_id"), "capacite_lits", F.explode(F.sequence(first, date_lit(as_of))).alias("date_jour"))
    per_ward = Window.partitionBy("service_id").orderBy("date_jour")  # a row for each day of the calendar
    days = grid.join(counted, ["service_id", "date_jour"], "left").fillna(0, ["arrived", "left"])
    occupied = F.sum(F.col("arrived") - F.col("left")).over(per_ward)
    rate = F.when(F.col("capacite_lits") != 0, F.round(
        F.col("lits_occupes").cast("decimal(38,6)") * 100 / F.col("capacite_lits").cast("decimal(10,0)"), 2))
    return days.withColumn("lits_occupes", occupied).where(F.col("date_jour") >= date_lit(start)).select(
        "service_id", "date_jour", F.col("arrived").alias("entrees"), F.col("left").alias("sorties"), "lits_occupes",
        rate.cast("decimal(38,2)").alias("taux_occupation"))


def with_readmission(fact: DataFrame) -> DataFrame:
    """Each discharge, and whether the same patient came back within 30 days in another stay, open or overlapping.

    Entries and exits share one timeline for each patient, read backwards, on which every exit sees the
    entry that comes next.  Where that is its own entry, as in a stay of no length, the one after it counts.
    """
    stay = ["patient_id", "hospitalisation_id"]
    entries = fact.select(*stay, F.col("date_entree").alias("at"), F.lit(ENTRY).alias("move"),
                          *[F.lit(None).cast(fact.schema[c].dataType).alias(c) for c in ("service_id", "duree_sejour_jours", "cout_total")])
    exits = fact.where("date_sortie IS NOT NULL").select(*stay, F.col("date_sortie").alias("at"), F.lit(EXIT).alias("move"),
                                                         "service_id", "duree_sejour_jours", "cout_total")
    moves = entries.union(exits).withColumn("back", ts_lit("2000-01-01") - F.col("at"))
    keys, order = ["patient_id"], ["back", "move", "hospitalisation_id"]
    is_entry = F.col("move") == ENTRY
    moves = last_seen(in_ranges(moves, [*keys, *order]), keys, order, F.when(is_entry, F.col("at")), "then")
    entry = F.when(is_entry, F.struct("hospitalisation_id", "at", "then"))
    moves = last_seen(moves, keys, order, entry, "next")
    own = F.col("next.hospitalisation_id") == F.col("hospitalisation_id")
    again = F.when(own, F.col("next.then")).otherwise(F.col("next.at"))
    return moves.where(F.col("move") == EXIT).withColumn(
        "is_readmitted", F.coalesce(again <= F.col("at") + F.expr(READMISSION_TIME), F.lit(False)))


def mart_ward_performance(fact: DataFrame) -> DataFrame:
    """Per ward and month of discharge: discharges, mean length of stay, cost and readmissions within 30 days."""
    return with_readmission(fact).groupBy("service_id", F.trunc("at", "month").alias("mois_sortie")).agg(
        F.count("*").alias("nb_sorties"), F.avg("duree_sejour_jours").alias("duree_moyenne"),
        F.sum("cout_total").cast("decimal(20,2)").alias("cout_total"), F.count_if("is_readmitted").alias("nb_readmissions"),
        (F.count_if("is_readmitted") / F.count("*")).alias("taux_readmission"))
