"""Calendar dimensions generated with ``spark.range``; their size is the number of days asked for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit, yyyymmdd

# Capitalised French month and weekday names (weekday list starts on Monday).
FRENCH_MONTHS = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet", "Août",
                 "Septembre", "Octobre", "Novembre", "Décembre"]
FRENCH_WEEKDAYS = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]


def calendar_days(spark: SparkSession, start: dt.date, days: int, column: str = "d") -> DataFrame:
    """One row per day from ``start`` for ``days`` days."""
    return spark.range(days).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias(column))


def dim_date(spark: SparkSession, start: dt.date = dt.date(2022, 1, 1), days: int = 1096) -> DataFrame:
    """Sales-star calendar keyed yyyymmdd, with French names and Monday = 1."""
    d = F.col("date_complete")
    weekday = (F.weekday(d) + 1).cast("int")  # weekday(): Monday = 0
    return calendar_days(spark, start, days, "date_complete").select(
        yyyymmdd(d).alias("id_date_dim"), "date_complete",
        F.year(d).alias("annee"), F.quarter(d).alias("trimestre"), F.month(d).alias("mois"),
        F.element_at(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), F.month(d)).alias("nom_mois"),
        F.dayofmonth(d).alias("jour"), weekday.alias("jour_semaine"),
        F.element_at(F.array(*[F.lit(x) for x in FRENCH_WEEKDAYS]), weekday).alias("nom_jour"))


def dim_temps(spark: SparkSession, load_ts: dt.datetime, start: dt.date = dt.date(2023, 1, 1),
              end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Hospital calendar: one row per day, English short names, Saturday and Sunday as 'Weekend'."""
    from martforge.functions.dates import ts_lit

    d = F.col("date_jour")
    return calendar_days(spark, start, (end - start).days + 1, "date_jour").select(
        "date_jour", F.year(d).alias("annee"), F.month(d).alias("mois"), F.dayofmonth(d).alias("jour"),
        F.quarter(d).alias("trimestre"), F.monthname(d).alias("nom_mois"), F.dayname(d).alias("nom_jour"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Semaine")).alias("type_jour"),
        ts_lit(load_ts).alias("date_load"))


def calendar_head(calendar: DataFrame, date_column: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest calendar rows (a distributed top-n, no full sort)."""
    return calendar.orderBy(date_column).limit(n)
