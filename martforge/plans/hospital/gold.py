"""Gold layer of the hospital: patient history, dimensions and the stay fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit, days_between, ts_lit
from martforge.operators.history import VALID_FROM, VALID_TO, VERSION_ID, snapshot_advance, snapshot_apply, snapshot_replay
from martforge.plans.hospital.silver import PATIENT_SILVER_COLUMNS, clean_patients
from martforge.plans.state import StoredHistory
from martforge.session import stage_table

SNAPSHOT_KEY = "patient_id"
SNAPSHOT_CHECK = ["adresse", "mutuelle"]
SNAPSHOT_COLUMNS = PATIENT_SILVER_COLUMNS + [VERSION_ID, VALID_FROM, VALID_TO]


def patient_history(extracts: DataFrame) -> DataFrame:
    """Snapshot versions from replaying every patient extract in ``_extracted_at`` order."""
    rows = clean_patients(extracts.dropDuplicates(["id", "_extracted_at"]))
    loads = extracts.select(F.col("_extracted_at").alias("last_extracted_at"))
    return snapshot_replay(rows, loads, SNAPSHOT_KEY, "last_extracted_at", SNAPSHOT_CHECK) \
        .select(*SNAPSHOT_COLUMNS)


def advance_patient_history(state: DataFrame, extract: DataFrame, at: dt.datetime) -> DataFrame:
    """Apply one patient extract, taken at ``at``, to the snapshot state."""
    rows = clean_patients(extract.dropDuplicates(["id", "_extracted_at"]))
    return snapshot_apply(state, rows, SNAPSHOT_KEY, at, SNAPSHOT_CHECK).select(*SNAPSHOT_COLUMNS)


def dim_patients(snapshot: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Every snapshot version with its bounds and a current-version flag."""
    return snapshot.select(
        "patient_id", "nom", "prenom", "date_naissance", "adresse", "mutuelle", "telephone", "email",
        "date_creation", "date_modification", F.col(VERSION_ID).alias("version_id"), VALID_FROM, VALID_TO,
        F.col(VALID_TO).isNull().alias("est_version_courante"), ts_lit(load_ts).alias("date_load"))


def dim_services(silver: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return silver.select("service_id", "nom_service", "capacite_lits", "responsable", "etage",
                         ts_lit(load_ts).alias("date_load"))


def fact_hospitalisations(silver: DataFrame, as_of: dt.date, load_ts: dt.datetime) -> DataFrame:
    """One row per silver stay; open stays are measured to ``as_of``.

    The calendar is not joined: no calendar column is used, and each stay stays one row.
    """
    end = F.coalesce(F.to_date("date_sortie"), date_lit(as_of))
    return silver.select(
        F.col("admission_id").alias("hospitalisation_id"), "patient_id", "service_id", "date_entree",
        "date_sortie", days_between(F.col("date_entree"), end).alias("duree_sejour_jours"),
        "score_gravite", "motif_admission", "cout_total", F.lit(1).alias("nb_admissions"),
        ts_lit(load_ts).alias("date_load"))


def _stamp(t: dt.datetime) -> str:
    return t.strftime("%Y%m%d%H%M%S%f")


def build_patient_snapshot(spark: SparkSession, extracts: DataFrame, folder: str) -> DataFrame:
    """The patient snapshot after every extract, kept under ``folder`` between runs.

    With nothing stored, the extracts before the latest are replayed in one pass (a backfill)
    and stored; then every extract newer than the stored ones is applied in time order, each
    writing what it closed and the open versions.  A rerun with no new extract changes nothing.
    """
    times = sorted(r[0] for r in extracts.select("_extracted_at").distinct().collect())
    if not times:
        raise ValueError("no patient extract to load")
    stored = StoredHistory(spark, folder)
    done = stored.loads()
    if not done:
        first = (times[:-1] or times)[-1]
        history = stage_table(patient_history(extracts.where(F.col("_extracted_at") <= ts_lit(first))), "patient-backfill")
        done = [_stamp(first)]
        stored.advance(done[0], history.where(F.col(VALID_TO).isNotNull()), history.where(F.col(VALID_TO).isNull()))
    for t in [t for t in times if _stamp(t) > done[-1]]:
        rows = clean_patients(extracts.where(F.col("_extracted_at") == ts_lit(t)).dropDuplicates(["id", "_extracted_at"]))
        closed, current = snapshot_advance(stored.current(), rows, SNAPSHOT_KEY, t, SNAPSHOT_CHECK)
        stored.advance(_stamp(t), closed.select(*SNAPSHOT_COLUMNS), current.select(*SNAPSHOT_COLUMNS))
    return stored.versions()
