"""Listing of the files that have landed under a lake prefix."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_manifest(spark: SparkSession, prefix: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``prefix`` (recursively): path, folder, name, size and time.

    Only file metadata is read; the ``content`` column is never selected, so no file body
    is loaded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(prefix).select("path", "length", "modificationTime")
    return files.select(
        F.col("path"),
        F.regexp_extract("path", r"^(.*)/[^/]+$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def has_files(spark: SparkSession, folder: str, glob: str | None = None) -> bool:
    """Whether ``folder`` exists and holds at least one matching file (only that folder is listed)."""
    try:
        return not stage_manifest(spark, folder, glob).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
