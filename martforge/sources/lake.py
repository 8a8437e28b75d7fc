"""Lake layers: each table is a folder ``<root>/<layer>/<name>`` in a columnar format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def lake_write(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> str:
    """Replace one layer table; returns its folder.  Never point this at a folder the same
    plan is reading from: write the next state elsewhere instead."""
    path = layer_path(root, layer, name)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def lake_scan(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(layer_path(root, layer, name))


def lake_publish(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Replace one layer table and return it as read back."""
    lake_write(df, root, layer, name)
    return lake_scan(df.sparkSession, root, layer, name)


def materialize(df: DataFrame, name: str, kind: str = "view", database: str | None = None,
                path: str | None = None) -> DataFrame:
    """Publish a model under ``name``: a temporary view (lazy, recomputed on use) or a table
    written to ``path`` (or the session catalog's warehouse) and registered in ``database``."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(qualified.replace("`", ""))
    return spark.table(qualified)
