"""Hospital jobs over a source folder: each takes (spark, root) and returns its DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.hospital import gold, lake, performance, pipeline, reports, silver
from martforge.plans.params import DEFAULT_RUN, RunDates
from martforge.session import scratch_folder
from martforge.sources.tables import SourceTables


def silver_admissions(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return silver.silver_admissions(SourceTables(spark, root).admissions, run.load_ts)


def silver_patients(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return silver.silver_patients(SourceTables(spark, root).patient_extracts)


def silver_services(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return silver.silver_services(SourceTables(spark, root).wards, run.load_ts)


def silver_stocks(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return silver.silver_stocks(SourceTables(spark, root).drug_stocks, run.load_ts)


def stock_alerts(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return reports.stock_alerts(SourceTables(spark, root).drug_stocks)


def service_occupancy(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return reports.service_occupancy(src.wards, src.admissions)


def hospital_counters(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return reports.hospital_counters(src.patient_extracts, src.admissions, src.drug_stocks)


def hospital_rule_violations(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return reports.hospital_rule_violations(src.wards, src.admissions, src.drug_stocks)


def dim_services(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return gold.dim_services(silver_services(spark, root, run), run.load_ts)


def fact_hospitalisations(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return gold.fact_hospitalisations(silver_admissions(spark, root, run), run.as_of, run.load_ts)


def ward_daily_census(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return performance.ward_daily_census(silver_admissions(spark, root, run), SourceTables(spark, root).wards, run.start_date, run.as_of)


def mart_ward_performance(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return performance.mart_ward_performance(fact_hospitalisations(spark, root, run))


def patient_snapshot_history(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN, state: str | None = None) -> DataFrame:
    """The patients' versions; with a ``state`` folder, a run goes on from where the last one ended."""
    return gold.build_patient_snapshot(spark, SourceTables(spark, root).patient_extracts, state or scratch_folder(spark, "patient-snapshot"))


def dim_patients(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return gold.dim_patients(patient_snapshot_history(spark, root, run), run.load_ts)


def hospital_bronze_export(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN,
                           bronze_root: str | None = None) -> DataFrame:
    """Audited extracts of the four hospital tables appended to the bronze lake; rows written per table."""
    bronze_root = bronze_root or scratch_folder(spark, "hospital-bronze")
    return lake.export_bronze(spark, lake.source_extracts(spark, root), bronze_root, run.load_ts)


def hospital_daily_run(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN,
                       lake_root: str | None = None) -> DataFrame:
    return pipeline.hospital_daily_run(spark, root, lake_root or scratch_folder(spark, "hospital-lake"), run)
