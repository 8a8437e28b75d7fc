"""The hospital's whole flow as one Spark application: bronze export, staging, silver, patient
snapshot and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.calendar import dim_temps
from martforge.operators.quality import union_all
from martforge.plans.hospital import gold, lake, silver
from martforge.plans.concurrent import run_all
from martforge.plans.params import DEFAULT_RUN, RunDates
from martforge.sources.tables import SourceTables


def hospital_daily_run(spark: SparkSession, root: str, lake_root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Export today's audited extracts to bronze, stage them, build silver, advance the patient
    snapshot over the extract history and rebuild gold; returns (table_name, row_count) for every
    silver and gold table.

    Silver and gold tables are replaced whole and the snapshot is rebuilt into a fresh state
    folder from the same extracts, so a rerun adds no rows anywhere.
    """
    src = SourceTables(spark, root)
    bronze, staging = f"{lake_root}/bronze", f"{lake_root}/staging"
    lake.export_bronze(spark, lake.source_extracts(spark, root), bronze, run.load_ts)
    day = run.load_ts.date()
    staged_tables = ("wards", "admissions", "drug_stocks")
    loaded = run_all([lambda t=t: lake.load_day(spark, bronze, staging, t, day)[0] for t in staged_tables])
    staged = dict(zip(staged_tables, loaded))

    def publish(layer: str, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{lake_root}/{layer}/{name}")

    def read(layer: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{lake_root}/{layer}/{name}")

    extracts = src.patient_extracts  # the staged history of daily patient extracts
    run_all([
        lambda: publish("silver", "silver_admissions", silver.silver_admissions(staged["admissions"], run.load_ts)),
        lambda: publish("silver", "silver_patients", silver.silver_patients(extracts)),
        lambda: publish("silver", "silver_services", silver.silver_services(staged["wards"], run.load_ts)),
        lambda: publish("silver", "silver_stocks", silver.silver_stocks(staged["drug_stocks"], run.load_ts)),
        lambda: publish("silver", "patient_snapshot_history",
                        gold.build_patient_snapshot(spark, extracts, f"{lake_root}/snapshot/patients")),
    ])
    run_all([
        lambda: publish("gold", "dim_temps", dim_temps(spark, run.load_ts)),
        lambda: publish("gold", "dim_services", gold.dim_services(read("silver", "silver_services"), run.load_ts)),
        lambda: publish("gold", "dim_patients",
                        gold.dim_patients(read("silver", "patient_snapshot_history"), run.load_ts)),
        lambda: publish("gold", "fact_hospitalisations",
                        gold.fact_hospitalisations(read("silver", "silver_admissions"), run.as_of, run.load_ts)),
    ])
    tables = [("silver", n) for n in ("silver_admissions", "silver_patients", "silver_services", "silver_stocks",
                                      "patient_snapshot_history")] + \
             [("gold", n) for n in ("dim_temps", "dim_services", "dim_patients", "fact_hospitalisations")]
    return union_all([read(layer, n).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(n).alias("table_name"), "row_count") for layer, n in tables])
