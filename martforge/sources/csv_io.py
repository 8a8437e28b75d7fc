"""CSV lake files that read back unchanged, and tolerant typed loads that set bad rows aside.

Writing: UTF-8 with a header, RFC 4180 quoting (quotes doubled), blanks kept, NULL written
as ``\\N`` so it stays distinct from an empty string (written ``""``), timestamps with
microseconds.  A text value that is literally ``\\N`` would read back as NULL.
Reading: the declared schema is applied by position (the header row is skipped, never
inferred), quoted newlines are allowed, and a row that cannot be typed (wrong field count,
non-numeric number, bad timestamp) is kept aside with its file and raw text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martforge.functions.dates import ts_lit
from martforge.sources.manifest import has_files

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CORRUPT = "_corrupt_record"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "encoding": "UTF-8",
    "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "true",
}


def csv_write(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write ``df`` as CSV files under ``path``.

    ``overwrite`` replaces the folder; ``append`` adds new uniquely named files beside the
    earlier runs' files.
    """
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def counted_write(df: DataFrame, write) -> int:
    """Run ``write(observed_df)`` and return the number of rows it wrote, counted during the write."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def csv_export_snapshot(df: DataFrame, path: str) -> int:
    """Replace the snapshot folder ``path`` with the table's rows.

    An empty table writes nothing, but clears what an earlier run has left in the folder.

    Returns the number of rows written.
    """
    if df.isEmpty() and not has_files(df.sparkSession, path, "*.csv*"):
        return 0
    return counted_write(df, lambda d: csv_write(d, path, "overwrite"))


def partition_folder(root: str, table: str, when: dt.datetime | dt.date) -> str:
    """``<root>/<table>/year=YYYY/month=MM/day=DD`` for the extraction date."""
    return f"{root.rstrip('/')}/{table}/year={when.year:04d}/month={when.month:02d}/day={when.day:02d}"


def csv_export_partitioned(df: DataFrame, root: str, table: str, when: dt.datetime,
                           compression: str | None = None) -> int:
    """Add a new set of uniquely named files for this run under the extraction date's folder,
    keeping earlier runs' files; returns the number of rows written."""
    folder = partition_folder(root, table, when)
    return counted_write(df, lambda d: csv_write(d, folder, "append", compression))


def csv_read_typed(spark: SparkSession, paths: str | list[str], schema: StructType,
                   glob: str | None = None) -> DataFrame:
    """Parse CSV files positionally with ``schema`` plus the raw text of rows that failed to type."""
    full = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    reader = spark.read.schema(full).options(**READ_OPTIONS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(paths).withColumn("_file", F.col("_metadata.file_path"))


def csv_load(spark: SparkSession, paths: str | list[str], schema: StructType, load_ts: dt.datetime | None = None,
             glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed load of CSV files, returning (loaded rows, rejected rows).

    Spark parses only the columns a query needs, and whether a row fails to type depends on
    the columns parsed.  Both outputs therefore carry every schema column, so each of them
    parses whole rows and they split the same rows the same way.  Loaded rows carry
    ``_loaded_at`` when ``load_ts`` is given; rejected rows carry ``_file``, ``raw_record``
    and whatever parsed.  Count rejected rows through their write (counted_write): a query
    that needs nothing but the raw text is refused by Spark.
    """
    parsed = csv_read_typed(spark, paths, schema, glob)
    names = [f.name for f in schema.fields]
    good = parsed.where(F.col(CORRUPT).isNull()).select(*names)
    if load_ts is not None:
        good = good.withColumn("_loaded_at", ts_lit(load_ts))
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select("_file", F.col(CORRUPT).alias("raw_record"), *names)
    return good, bad
