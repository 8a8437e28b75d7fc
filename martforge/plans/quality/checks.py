"""Checks over the raw source tables, driven by the declared schema metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.quality import key_text, missing_values, orphans, repeated_keys, row_counts, union_all
from martforge.sources.tables import RELATIONSHIPS, REQUIRED_COLUMNS, SCHEMAS

SOURCE_TABLES = list(SCHEMAS)

# Declared keys checked for repeats: table -> key columns.
DECLARED_KEYS = {
    "shop_order_items": ["id"],
    "shop_events": ["id"],
    "retail_lines": ["id_ligne"],
    "retail_customers": ["client_id", "extract_date"],
    "patient_extracts": ["id", "_extracted_at"],
}

# The shop's declared source tests: (kind, table, column[, parent table, parent column]).
SHOP_SOURCE_TESTS = [
    ("unique", "shop_users", "id"), ("not_null", "shop_users", "id"),
    ("unique", "shop_users", "email"), ("not_null", "shop_users", "email"),
    ("unique", "shop_products", "id"), ("not_null", "shop_products", "id"),
    ("unique", "shop_orders", "id"), ("not_null", "shop_orders", "id"),
    ("unique", "shop_order_items", "id"), ("not_null", "shop_order_items", "id"),
    ("not_null", "shop_orders", "user_id"),
    ("relationships", "shop_orders", "user_id", "shop_users", "id"),
    ("relationships", "shop_order_items", "order_id", "shop_orders", "id"),
]


def first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return row_counts(tables)


def duplicate_key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = DECLARED_KEYS) -> DataFrame:
    """Repeated declared-key values per table, the parts joined with '|' as text."""
    return union_all([
        repeated_keys(tables[t], k).select(F.lit(t).alias("table_name"), key_text(k).alias("key_value"),
                                           "occurrences")
        for t, k in keys.items()])


def orphan_foreign_keys(tables: Mapping[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Every child row whose non-NULL foreign key has no parent, for each declared relationship."""
    return union_all([
        orphans(tables[child], fk, tables[parent], pk).select(
            F.lit(f"{child}.{fk}").alias("relationship"),
            F.col(first_column(child)).cast("long").alias("child_id"),
            F.col(fk).cast("long").alias("missing_value"))
        for child, fk, parent, pk in relationships])


def required_value_violations(tables: Mapping[str, DataFrame], required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per source row and required column holding NULL (empty text is a value)."""
    return union_all([missing_values(tables[t], t, first_column(t), cols) for t, cols in required.items()])


def _test_row(kind: str, table: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(f"{kind}_{table}_{column}").alias("test_name"), F.lit(table).alias("table_name"),
                           F.lit(column).alias("column_name"), F.lit(kind).alias("kind"),
                           F.col("failures").cast("long").alias("failures"))


def source_tests(tables: Mapping[str, DataFrame], tests=SHOP_SOURCE_TESTS) -> DataFrame:
    """Failing-row count and pass/warn status of each declared source test.

    unique: distinct non-NULL values occurring more than once; not_null: NULL rows;
    relationships: child rows whose non-NULL value has no parent.  Not-null tests of one
    table share a single scan.  A failing test only warns.
    """
    rows = []
    not_null: dict[str, list[str]] = {}
    for test in tests:
        kind, table, column = test[:3]
        if kind == "not_null":
            not_null.setdefault(table, []).append(column)
        elif kind == "unique":
            failures = repeated_keys(tables[table], [column]).agg(F.count(F.lit(1)).alias("failures"))
            rows.append(_test_row(kind, table, column, failures))
        elif kind == "relationships":
            parent, pk = test[3:5]
            failures = orphans(tables[table], column, tables[parent], pk).agg(F.count(F.lit(1)).alias("failures"))
            rows.append(_test_row(kind, table, column, failures))
        else:
            raise ValueError(f"unknown test kind {kind!r}")
    for table, cols in not_null.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        for c in cols:
            rows.append(_test_row("not_null", table, c, counts.select(F.col(c).alias("failures"))))
    report = union_all(rows)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("warn")))
