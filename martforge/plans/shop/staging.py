"""Shop staging views and insert defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import ts_lit
from martforge.sources.tables import SCHEMAS


def stg_orders_clean(orders: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Orders with a positive total, status and country upper-cased, payment lower-cased.

    No trimming: ' stripe' keeps its blank.  NULL stays NULL.
    """
    return orders.where(F.col("total_amount") > 0).select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"),
        F.col("created_at").alias("order_date"), F.col("total_amount").alias("order_amount"),
        F.upper("status").alias("order_status"), F.upper("country").alias("country_code"),
        F.lower("payment_method").alias("payment_method"), ts_lit(load_ts).alias("_loaded_at"))


def user_insert_defaults(load_ts: dt.datetime) -> dict:
    """Declared column defaults of the users table; the creation time is the load time."""
    return {"plan_type": F.lit("freemium"), "is_active": F.lit(True), "created_at": ts_lit(load_ts)}


def apply_insert_defaults(batch: DataFrame, table: str, defaults: dict) -> DataFrame:
    """Complete an insert batch to the table's columns, in source order.

    Only columns *absent* from the batch take their default; a column present in the batch
    keeps its values, explicit NULLs included.  Absent columns without a default are NULL.
    """
    schema = SCHEMAS[table]
    cols = []
    for field in schema.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*cols)
