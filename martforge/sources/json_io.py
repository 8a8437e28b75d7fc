"""JSON Lines export of the event log and its typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import exact_time
from martforge.sources.csv_io import TIMESTAMP_FORMAT
from martforge.sources.tables import SCHEMAS


def event_lines(events: DataFrame) -> DataFrame:
    """One JSON object per event: id, user_id (integer or null), event_type, event_ts (ISO-8601
    with microseconds) and metadata nested as a JSON value in its own key order.

    Objects and arrays are written compact (no blanks between tokens, keys in their order);
    metadata text that is not valid JSON is written as a JSON string so the line stays valid.
    """
    head = F.to_json(F.struct(
        "id", "user_id", "event_type",
        exact_time("event_ts").alias("event_ts")), {"ignoreNullFields": "false"})
    as_text = F.regexp_extract(F.to_json(F.struct(F.col("metadata").alias("m"))), r"^\{\"m\":(.*)\}$", 1)
    nested = F.trim(F.col("metadata")).rlike(r"^[\[{]")
    meta = (F.when(F.col("metadata").isNull(), F.lit("null"))
             .when(F.try_parse_json("metadata").isNull(), as_text)
             .when(nested, F.get_json_object("metadata", "$"))
             .otherwise(F.trim(F.regexp_replace("metadata", r"[\r\n]+", " "))))
    return events.select(head.alias("_h"), meta.alias("_m")).select(
        F.concat(F.expr("substring(_h, 1, length(_h) - 1)"), F.lit(',"metadata":'), F.col("_m"), F.lit("}"))
        .alias("value"))


def write_json_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("overwrite").text(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read event JSON Lines with the event schema; nested metadata comes back as compact JSON text."""
    return (spark.read.schema(SCHEMAS["shop_events"]).option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").json(path))
