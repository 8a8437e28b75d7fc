"""Load files as they land, each file exactly once, across stops and restarts.

The streaming file source records every file it has taken in its checkpoint, and the
Parquet file sink commits each micro-batch atomically in its own log, so a restarted job
resumes where it stopped: files already loaded are skipped, new ones are loaded once.
Run it continuously, or as a scheduled catch-up with ``available_now=True`` which
processes everything that has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from martforge.sources.csv_io import CORRUPT, READ_OPTIONS, TIMESTAMP_FORMAT


def landed_stream(spark: SparkSession, landing: str, schema: StructType, fmt: str,
                  options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the files under ``landing`` with a declared schema and ``_file``."""
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**(options or {}))
    return reader.load(landing).withColumn("_file", F.col("_metadata.file_path"))


def json_stream(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    return landed_stream(spark, landing, schema, "json", {"timestampNTZFormat": TIMESTAMP_FORMAT})


def ingest_on_arrival(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                      query_name: str | None = None) -> StreamingQuery:
    """Append the stream's rows to the Parquet table at ``target``; progress lives in ``checkpoint``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Process every file that has landed so far, then stop."""
    query = ingest_on_arrival(stream, target, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def ingest_csv_on_arrival(spark: SparkSession, landing: str, schema: StructType, target: str, rejects: str,
                          checkpoint: str, glob: str = "*.csv*") -> None:
    """Catch up on landed CSV files (plain or compressed): typed rows go to ``target``, rows that
    fail to type go to ``rejects`` with their file and raw text.

    Each micro-batch is written to ``batch=<id>`` folders with overwrite, so a batch replayed
    after a failure replaces its own partial output: together with the source's checkpoint,
    every file is loaded exactly once.  Read the tables back with ``read_ingested``.
    """
    full = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    opts = dict(READ_OPTIONS)
    opts["pathGlobFilter"] = glob
    stream = landed_stream(spark, landing, full, "csv", opts)
    names = [f.name for f in schema.fields]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both outputs split the same parsed rows
        try:
            batch.where(F.col(CORRUPT).isNull()).select(*names, "_file") \
                .write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
            batch.where(F.col(CORRUPT).isNotNull()).select("_file", F.col(CORRUPT).alias("raw_record")) \
                .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ingest_csv_on_arrival, without the batch folder column."""
    return spark.read.parquet(path).drop("batch")
