"""Connectors: values survive CSV, JSON Lines and JDBC round trips; bad CSV rows are set aside;
file-arrival ingestion loads each file once across restarts.  Every row here is made up for the test."""

import datetime as dt
import os
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from martforge.sources.csv_io import counted_write, csv_export_partitioned, csv_export_snapshot, csv_load
from martforge.sources.json_io import event_lines, read_events
from martforge.sources.manifest import stage_manifest
from martforge.sources.tables import SCHEMAS, read_table
from martforge.streaming.ingest import json_stream, run_until_caught_up

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_values(spark, scratch):
    schema = SCHEMAS["shop_users"]
    odd = [(1, "a@x.fr", "  Zoé\t", "O'Brien \"Jr\"", "fra ", None, dt.datetime(2024, 1, 1, 10, 0, 0, 123456),
            None, True),
           (2, "", "line\nbreak", "", None, "premium", None, dt.datetime(2024, 2, 29, 23, 59, 59, 999999), None)]
    df = spark.createDataFrame(odd, schema)
    assert csv_export_snapshot(df, f"{scratch}/users") == 2
    good, bad = csv_load(spark, f"{scratch}/users", schema)
    assert _bag(good) == _bag(df)
    assert counted_write(bad, lambda d: d.write.parquet(f"{scratch}/rej")) == 0


def test_csv_money_and_empty_table(spark, scratch):
    schema = SCHEMAS["shop_order_items"]
    df = spark.createDataFrame([(1, 2, 3, 4, Decimal("0.50"), Decimal("2.00"))], schema)
    csv_export_snapshot(df, f"{scratch}/items")
    good, _ = csv_load(spark, f"{scratch}/items", schema)
    assert good.collect()[0].unit_price == Decimal("0.50")
    assert csv_export_snapshot(df.limit(0), f"{scratch}/nothing") == 0
    assert not os.path.exists(f"{scratch}/nothing")


def test_untypable_rows_are_set_aside(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,order_id,product_id,quantity,unit_price,line_total\n'
                 '1,2,3,4,"1.00","note ""quoted"""\n'
                 '2,2,3,"4\n",1.00,1.00\n'
                 'x9,2,3,4,1.00,1.00\n'
                 '5,2,3\n'
                 '6,2,3,4,1.00,1.00\n')
    schema = SCHEMAS["shop_order_items"]
    good, bad = csv_load(spark, path, schema)
    good = good.cache()
    rejected = counted_write(bad, lambda d: d.write.parquet(f"{scratch}/rejects"))
    assert sorted(r.id for r in good.collect()) == [6]
    assert rejected == 4
    raw = [r.raw_record for r in spark.read.parquet(f"{scratch}/rejects").collect()]
    assert any(x.startswith("x9") for x in raw) and any(x.startswith("5,2,3") for x in raw)


def test_csv_quoted_newline_and_doubled_quote_load(spark, scratch):
    path = f"{scratch}/ok.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,email,first_name,last_name,country,plan_type,created_at,last_login,is_active\n'
                 '1,a@x.fr,"two\nlines","say ""hi""",FRA,\\N,\\N,\\N,true\n')
    good, _ = csv_load(spark, path, SCHEMAS["shop_users"])
    r = good.collect()[0]
    assert (r.first_name, r.last_name, r.plan_type) == ("two\nlines", 'say "hi"', None)


def test_partitioned_export_appends_new_files(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    t = dt.datetime(2025, 1, 1, 2)
    csv_export_partitioned(df, scratch, "t", t)
    csv_export_partitioned(df, scratch, "t", t, "gzip")
    files = stage_manifest(spark, f"{scratch}/t", "*.csv*").where(F.col("size_bytes") > 0)
    assert files.count() >= 2
    assert all("/year=2025/month=01/day=01/" in r.path for r in files.collect())


def test_event_json_lines_round_trip(spark, scratch, data_dir):
    events = read_table(spark, os.path.join(data_dir, "odd"), "shop_events")
    event_lines(events).write.text(f"{scratch}/events")
    back = read_events(spark, f"{scratch}/events")
    norm = F.get_json_object("metadata", "$")
    assert _bag(back.withColumn("metadata", norm)) == _bag(events.withColumn("metadata", norm))
    line = spark.read.text(f"{scratch}/events").where(F.col("value").contains('"user_id":null')).first()
    assert line is not None


def test_file_arrival_ingest_loads_each_file_once_across_restarts(spark, scratch, data_dir):
    events = read_table(spark, os.path.join(data_dir, "sf0.001"), "shop_events")
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    lines = events.select(F.to_json(F.struct("id", "user_id", "event_type",
                                             F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_ts"),
                                             "metadata"), {"ignoreNullFields": "false"}).alias("value"))
    first, second = lines.where(F.col("value").contains('"event_type":"page_view"')), \
        lines.where(~F.col("value").contains('"event_type":"page_view"'))
    first.write.text(f"{landing}/b1")
    run_until_caught_up(json_stream(spark, landing, SCHEMAS["shop_events"]), target, ckpt)
    run_until_caught_up(json_stream(spark, landing, SCHEMAS["shop_events"]), target, ckpt)
    second.write.text(f"{landing}/b2")
    run_until_caught_up(json_stream(spark, landing, SCHEMAS["shop_events"]), target, ckpt)
    got = spark.read.parquet(target)
    assert _bag(got.drop("_file")) == _bag(events)
    name = r"([^/]+/[^/]+)$"  # batch folder and file name
    loaded = {r[0] for r in got.select(F.regexp_extract("_file", name, 1)).distinct().collect()}
    landed = {r[0] for r in spark.read.option("recursiveFileLookup", "true").text(landing).select(
        F.regexp_extract(F.col("_metadata.file_path"), name, 1)).distinct().collect()}
    assert loaded == landed


def test_materialize_view_and_table(spark, scratch):
    from martforge.sources.lake import materialize

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert materialize(df, "mf_view_probe").count() == 2
    table = materialize(df, "mf_table_probe", "table", database="mf_probe_db", path=f"{scratch}/t")
    assert sorted(r.id for r in table.collect()) == [1, 2]


def test_dimension_lookup_keeps_misses_and_one_row_per_key(spark):
    from martforge.operators.dimensions import dimension_lookup

    fact = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, k long")
    dim = spark.createDataFrame([(10, 100), (10, 100), (20, 200)], "nk long, sk long")
    got = sorted(map(tuple, dimension_lookup(fact, dim, "k", "nk", "sk").select("id", "sk").collect()),
                 key=lambda t: t[0])
    assert got == [(1, 100), (2, 200), (3, None)]


def test_csv_arrival_keeps_bad_rows_aside_and_loads_each_file_once(spark, scratch):
    from martforge.streaming.ingest import ingest_csv_on_arrival, read_ingested

    schema = SCHEMAS["shop_order_items"]
    landing, target, rejects, ckpt = (f"{scratch}/landing", f"{scratch}/t", f"{scratch}/r", f"{scratch}/c")
    header = "id,order_id,product_id,quantity,unit_price,line_total\n"
    os.makedirs(f"{landing}/day=1")
    with open(f"{landing}/day=1/a.csv", "w", encoding="utf-8") as fh:
        fh.write(header + "1,1,1,1,1.00,1.00\nbad,1,1,1,1.00,1.00\n")
    ingest_csv_on_arrival(spark, landing, schema, target, rejects, ckpt)
    ingest_csv_on_arrival(spark, landing, schema, target, rejects, ckpt)  # restart, nothing new
    os.makedirs(f"{landing}/day=2")
    with open(f"{landing}/day=2/b.csv", "w", encoding="utf-8") as fh:
        fh.write(header + "2,1,1,2,1.00,2.00\n")
    ingest_csv_on_arrival(spark, landing, schema, target, rejects, ckpt)
    assert sorted(r.id for r in read_ingested(spark, target).collect()) == [1, 2]
    assert [r.raw_record for r in read_ingested(spark, rejects).collect()] == ["bad,1,1,1,1.00,1.00"]


def test_an_emptied_table_clears_its_folder_on_rerun(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    csv_export_snapshot(df, f"{scratch}/emptied")
    assert csv_export_snapshot(df.where("false"), f"{scratch}/emptied") == 0
    assert spark.read.schema(df.schema).option("header", True).csv(f"{scratch}/emptied").count() == 0


def test_a_source_without_a_declared_column_is_refused(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/wards.parquet")
    with pytest.raises(ValueError, match="nom_service"):
        read_table(spark, scratch, "wards")
