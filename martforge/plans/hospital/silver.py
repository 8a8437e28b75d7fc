"""Silver layer of the hospital: typed, trimmed and renamed staging rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import ts_lit
from martforge.functions.text import trim_spaces, upper_trim
from martforge.operators.dedup import latest_per_key

PATIENT_SILVER_COLUMNS = ["patient_id", "nom", "prenom", "date_naissance", "adresse", "mutuelle",
                          "telephone", "email", "date_creation", "date_modification", "last_extracted_at"]


def silver_admissions(admissions: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Stays with an entry time and no exit, or an exit at or after the entry."""
    keep = F.col("date_entree").isNotNull() & (
        F.col("date_sortie").isNull() | (F.col("date_sortie") >= F.col("date_entree")))
    return admissions.where(keep).select(
        F.col("id").alias("admission_id"), "patient_id", "service_id", "date_entree", "date_sortie",
        "score_gravite", trim_spaces("motif").alias("motif_admission"), "cout_total",
        ts_lit(load_ts).alias("last_extracted_at"))


def clean_patients(rows: DataFrame) -> DataFrame:
    """Clean one extract's patient rows: names required, names and insurer trimmed and upper-cased."""
    return rows.where(F.col("nom").isNotNull() & F.col("prenom").isNotNull()).select(
        F.col("id").alias("patient_id"), upper_trim("nom").alias("nom"), upper_trim("prenom").alias("prenom"),
        "date_naissance", trim_spaces("adresse").alias("adresse"), upper_trim("mutuelle").alias("mutuelle"),
        "telephone", "email", "date_creation", "date_modification",
        F.col("_extracted_at").alias("last_extracted_at"))


def silver_patients(extracts: DataFrame) -> DataFrame:
    """The latest extracted row of each patient, kept when both names are present."""
    latest = latest_per_key(extracts, ["id"], ["_extracted_at"])
    return clean_patients(latest)


def silver_services(wards: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return wards.select(
        F.col("id").alias("service_id"), upper_trim("nom_service").alias("nom_service"), "capacite_lits",
        upper_trim("responsable").alias("responsable"), "etage", "date_creation",
        ts_lit(load_ts).alias("last_extracted_at"))


def silver_stocks(stocks: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Non-negative stocks, names normalised, flagged when strictly below the alert threshold."""
    return stocks.where(F.col("quantite") >= 0).select(
        F.col("id").alias("stock_id"), upper_trim("nom_medicament").alias("nom_medicament"),
        F.col("quantite").alias("quantite_stock"), "seuil_alerte", "prix_unitaire", "date_peremption",
        upper_trim("fournisseur").alias("fournisseur"), "date_derniere_commande",
        F.coalesce(F.col("quantite") < F.col("seuil_alerte"), F.lit(False)).alias("alerte_stock_faible"),
        ts_lit(load_ts).alias("last_extracted_at"))


def insert_new_patients(target: DataFrame, incoming: DataFrame, arrival: str | None = None) -> DataFrame:
    """Append incoming patients whose id the target lacks; existing rows win.

    Several incoming rows of one id collapse to the earliest by ``arrival``.
    """
    from martforge.operators.history import insert_if_absent

    out = insert_if_absent(target, incoming, "id", arrival)
    return out.drop(arrival) if arrival and arrival in out.columns else out
