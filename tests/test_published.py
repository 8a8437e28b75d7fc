"""Jobs that publish tables: what they return is what lies in the lake, and a rerun leaves it unchanged."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from martforge.plans.lakehouse import jobs as lakehouse
from martforge.plans.quality import jobs as quality
from martforge.plans.shop import jobs as shop
from martforge.plans.star.jobs import star_warehouse_load
from martforge.plans.star.load import MissingKeysError, load_star_warehouse
from martforge.sources.tables import SourceTables


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("job, table", [(shop.fact_orders, "core/fact_orders"), (lakehouse.gold_daily_sales, "gold/ventes_quotidiennes"),
                                        (quality.shop_source_tests, "quality/shop_source_tests")])
def test_published_table_is_what_the_job_returns(spark, data_dir, scratch, job, table):
    root = os.path.join(data_dir, "sf0.001")
    first = rows(job(spark, root, lake=scratch))
    assert first and rows(spark.read.parquet(f"{scratch}/{table}")) == first
    assert rows(job(spark, root, lake=scratch)) == first == rows(spark.read.parquet(f"{scratch}/{table}"))


def test_a_refused_star_load_raises_and_keeps_the_fact(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    src = SourceTables(spark, root)
    known = (src.retail_lines.where("date_vente IS NOT NULL").join(src.retail_customers.select("client_id").distinct(), "client_id", "left_semi")
             .join(src.retail_products, "produit_id", "left_semi"))
    load_star_warehouse(spark, known, src.retail_customers, src.retail_products, scratch)
    fact = rows(spark.read.parquet(f"{scratch}/star_fact_ventes"))
    with pytest.raises(MissingKeysError):
        star_warehouse_load(spark, root, target=scratch)
    assert fact and rows(spark.read.parquet(f"{scratch}/star_fact_ventes")) == fact
