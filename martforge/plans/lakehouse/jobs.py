"""Lakehouse jobs over a source folder: each takes (spark, root) and returns its DataFrame.

Jobs that write (bronze ingestion, the whole medallion run, the versioned dimension) write
under a fresh folder below the session's checkpoint root unless given a ``lake`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit
from martforge.operators.quality import row_counts
from martforge.plans.concurrent import run_all
from martforge.plans.lakehouse import customers, medallion, vault
from martforge.plans.params import DEFAULT_RUN, RunDates
from martforge.plans.state import StoredHistory
from martforge.session import scratch_folder, stage_table
from martforge.sources.lake import lake_publish, lake_scan, lake_write
from martforge.sources.tables import SourceTables


# ----------------------------------------------------------------------------- medallion

def write_bronze(spark: SparkSession, root: str, lake: str, run: RunDates = DEFAULT_RUN) -> dict[str, DataFrame]:
    """Replace the three bronze tables; returns them as read back from the lake."""
    src = SourceTables(spark, root)
    names = list(medallion.BRONZE_TABLES)

    def write(name: str) -> DataFrame:
        table, source_name = medallion.BRONZE_TABLES[name]
        lake_write(medallion.bronze_metadata(src.get(table), source_name, run.load_ts), lake, "bronze", name)
        return lake_scan(spark, lake, "bronze", name)

    return dict(zip(names, run_all([lambda n=n: write(n) for n in names])))


def lakehouse_bronze_ingest(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN,
                            lake: str | None = None) -> DataFrame:
    lake = lake or scratch_folder(spark, "lakehouse")
    return row_counts(write_bronze(spark, root, lake, run))


def silver_clients(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return medallion.silver_clients(SourceTables(spark, root).retail_customers)


def silver_ventes(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return medallion.silver_ventes(SourceTables(spark, root).retail_lines)


def _daily(spark: SparkSession, root: str, run: RunDates) -> DataFrame:
    return medallion.gold_daily_sales(silver_ventes(spark, root, run))


def gold_daily_sales(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN, lake: str | None = None) -> DataFrame:
    """Daily sales, written as the gold table of the lake and read back by date."""
    written = lake_publish(_daily(spark, root, run), lake or scratch_folder(spark, "lakehouse"), "gold", "ventes_quotidiennes")
    return written.orderBy(F.col("date").asc_nulls_first())


def sales_summary(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return medallion.sales_summary(_daily(spark, root, run))


def top_sales_days(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return medallion.top_sales_days(_daily(spark, root, run))


def layer_row_reconciliation(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return medallion.layer_reconciliation(
        {"clients": src.retail_customers, "ventes": src.retail_lines},
        {"clients": silver_clients(spark, root, run), "ventes": silver_ventes(spark, root, run)})


def medallion_run(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN, lake: str | None = None) -> DataFrame:
    """Bronze, silver and gold written in turn, each layer read back from the lake by the next;
    the reconciliation and top days are written as report tables; returns the sales summary."""
    lake = lake or scratch_folder(spark, "lakehouse")
    bronze = write_bronze(spark, root, lake, run)
    run_all([lambda: lake_write(medallion.silver_clients(bronze["clients"]), lake, "silver", "clients"),
             lambda: lake_write(medallion.silver_ventes(bronze["ventes"]), lake, "silver", "ventes")])
    silver = {name: lake_scan(spark, lake, "silver", name) for name in ("clients", "ventes")}
    lake_write(medallion.gold_daily_sales(silver["ventes"]), lake, "gold", "ventes_quotidiennes")
    daily = lake_scan(spark, lake, "gold", "ventes_quotidiennes")
    run_all([lambda: lake_write(medallion.layer_reconciliation({k: bronze[k] for k in silver}, silver), lake,
                                "gold", "rapport_couches"),
             lambda: lake_write(medallion.top_sales_days(daily), lake, "gold", "rapport_meilleurs_jours")])
    return medallion.sales_summary(daily)


# ----------------------------------------------------------------------------- versioned customers

def build_client_history(spark: SparkSession, extracts: DataFrame, folder: str) -> DataFrame:
    """The dimension after every extract, kept under ``folder`` between runs.

    With nothing stored, the extracts before the latest are replayed in one pass (a backfill)
    and stored; then every extract newer than the stored ones is merged in date order, each
    writing what it closed and the current versions.  A rerun with no new extract changes nothing.
    """
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    if not dates:
        raise ValueError("no customer extract to load")
    stored = StoredHistory(spark, folder)
    done = stored.loads()
    if not done:
        first = (dates[:-1] or dates)[-1]
        history = stage_table(customers.client_history(extracts.where(F.col("extract_date") <= date_lit(first))), "client-backfill")
        done = [f"{first:%Y%m%d}"]
        stored.advance(done[0], history.where("NOT est_courant"), history.where("est_courant"))
    for day in [d for d in dates if f"{d:%Y%m%d}" > done[-1]]:
        load = extracts.where(F.col("extract_date") == date_lit(day))
        stored.advance(f"{day:%Y%m%d}", *customers.advance_load(stored.current(), load, day))
    return stored.versions()


def scd2_client_history(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN, state: str | None = None) -> DataFrame:
    """The versioned customer dimension; with a ``state`` folder, a run goes on from where the last one ended."""
    return build_client_history(spark, SourceTables(spark, root).retail_customers, state or scratch_folder(spark, "client-scd2"))


def scd2_current_clients(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return scd2_client_history(spark, root, run).where(F.col("est_courant"))


def scd2_classify(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The latest extract classified against the dimension built from all earlier extracts."""
    extracts = SourceTables(spark, root).retail_customers
    latest = extracts.agg(F.max("extract_date").alias("_latest"))
    load = extracts.join(F.broadcast(latest), F.col("extract_date") == F.col("_latest"), "left_semi")
    earlier = extracts.join(F.broadcast(latest), F.col("extract_date") < F.col("_latest"), "left_semi")
    return customers.classify_load(customers.client_history(earlier), load)


def scd2_load_summary(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return customers.load_summary(SourceTables(spark, root).retail_customers)


def segment_revenue_at_sale_time(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return customers.segment_revenue_at_sale_time(src.retail_lines, src.retail_customers)


# ----------------------------------------------------------------------------- data vault

def vault_hubs(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    src = SourceTables(spark, root)
    return vault.vault_hubs(src.retail_customers, src.retail_products, run.load_ts)


def vault_sale_link(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return vault.vault_sale_link(SourceTables(spark, root).retail_lines, run.load_ts)


def vault_client_satellite(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return vault.vault_client_satellite(SourceTables(spark, root).retail_customers)


def vault_product_satellite(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return vault.vault_product_satellite(SourceTables(spark, root).retail_products, run.load_ts)


def vault_sale_satellite(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    return vault.vault_sale_satellite(SourceTables(spark, root).retail_lines, run.load_ts)


def vault_warehouse_load(spark: SparkSession, root: str, run: RunDates = DEFAULT_RUN, state: str | None = None) -> DataFrame:
    """Load the vault's six tables extract by extract; with a ``state`` folder, they last between runs.

    Returns each table's rows and how many of them refer to a key that its parent table lacks.
    """
    src = SourceTables(spark, root)
    stored = vault.StoredVault(spark, state or scratch_folder(spark, "vault"))
    stored.load_customers(src.retail_customers)
    stored.load_sales(src.retail_products, src.retail_lines, run.load_ts)
    return stored.report()
