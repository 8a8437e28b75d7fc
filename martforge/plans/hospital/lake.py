"""Hospital lake: audited CSV extracts in the bronze lake, partitioned by extraction date, and the
day-by-day typed staging load that keeps the latest extract of each key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from martforge.functions.dates import ts_lit
from martforge.operators.dedup import latest_per_key
from martforge.plans.concurrent import run_all
from martforge.sources.csv_io import counted_write, csv_export_partitioned, csv_load, partition_folder
from martforge.sources.manifest import has_files
from martforge.sources.tables import PATIENT_COLUMNS, SCHEMAS, SourceTables

SOURCE_SYSTEM = "PostgreSQL_OLTP"
AUDIT_FIELDS = [StructField("_extracted_at", TimestampNTZType(), True),
                StructField("_source_system", StringType(), True),
                StructField("_extraction_batch_id", StringType(), True)]
# Bronze table -> source table whose columns it carries (before the audit columns).
BRONZE_SOURCES = {"patients": "patient_extracts", "wards": "wards", "admissions": "admissions",
                  "drug_stocks": "drug_stocks"}


def staging_schema(table: str) -> StructType:
    """Positional schema of a bronze file: the source columns, then the three audit columns."""
    source = SCHEMAS[BRONZE_SOURCES[table]]
    fields = source.fields[:len(PATIENT_COLUMNS)] if table == "patients" else source.fields
    return StructType(list(fields) + AUDIT_FIELDS)


def with_audit(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Stamp an extract with its time, source system and a yyyyMMddHHmmss batch id."""
    return df.select("*", ts_lit(load_ts).alias("_extracted_at"), F.lit(SOURCE_SYSTEM).alias("_source_system"),
                     F.lit(load_ts.strftime("%Y%m%d%H%M%S")).alias("extraction_batch_id"))


def current_patients(extracts: DataFrame) -> DataFrame:
    """The operational patient table as of the latest extract: its rows without the audit columns."""
    latest = extracts.agg(F.max("_extracted_at").alias("_latest"))
    return (extracts.join(F.broadcast(latest), F.col("_extracted_at") == F.col("_latest"), "left_semi")
            .select(*PATIENT_COLUMNS))


def export_bronze(spark: SparkSession, sources: dict[str, DataFrame], bronze_root: str, load_ts: dt.datetime,
                  compression: str | None = None) -> DataFrame:
    """Append one audited extract per table under ``<bronze>/<table>/year=/month=/day=/`` in new
    uniquely named files; returns table_name and row_count written."""
    names = list(sources)
    counts = run_all([lambda n=n: csv_export_partitioned(with_audit(sources[n], load_ts), bronze_root, n, load_ts,
                                                         compression) for n in names])
    written = list(zip(names, counts))
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def source_extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    src = SourceTables(spark, root)
    return {"patients": current_patients(src.patient_extracts), "wards": src.wards,
            "admissions": src.admissions, "drug_stocks": src.drug_stocks}


def load_day(spark: SparkSession, bronze_root: str, staging_root: str, table: str, day: dt.date) -> tuple[DataFrame, int]:
    """Stage one table from the day's bronze files (plain or compressed), keeping the latest extract
    of each id; untypable rows go to ``_rejects``.  Returns the staged rows and their count.
    Reloading a day replaces its staging folder."""
    good, bad = csv_load(spark, partition_folder(bronze_root, table, day), staging_schema(table), glob="*.csv*")
    latest = latest_per_key(good, ["id"], ["_extracted_at"])
    target = f"{staging_root}/{table}/day={day.isoformat()}"
    staged = counted_write(latest, lambda d: d.write.mode("overwrite").parquet(target))
    counted_write(bad, lambda d: d.write.mode("overwrite").parquet(f"{staging_root}/_rejects/{table}/day={day.isoformat()}"))
    return spark.read.parquet(target), staged


def load_staging_day(spark: SparkSession, bronze_root: str, staging_root: str, day: dt.date,
                     tables=tuple(BRONZE_SOURCES)) -> DataFrame:
    """Stage every table that has files on ``day``; returns table_name and row_count staged."""
    present = [t for t in tables if has_files(spark, partition_folder(bronze_root, t, day), "*.csv*")]
    counts = run_all([lambda t=t: load_day(spark, bronze_root, staging_root, t, day)[1] for t in present])
    rows = list(zip(present, counts))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
