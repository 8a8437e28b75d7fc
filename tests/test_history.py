"""Versioned history: incremental loads equal set-based replays, and boundary cases.
Every row here is made up for the test."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit
from martforge.operators.history import DuplicateKeyError, RestrictViolation, delete_with_references, insert_if_absent
from martforge.operators.vault import satellite_append, satellite_history
from martforge.plans.hospital import gold
from martforge.plans.lakehouse import customers
from martforge.sources.tables import SCHEMAS, read_table


def cust(spark, data):
    names = SCHEMAS["retail_customers"].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in data], SCHEMAS["retail_customers"])


def c(k, day, ville="Lyon", nom="N", email=None, segment="Gold"):
    return {"client_id": k, "nom": nom, "prenom": "P", "email": email or f"c{k}@example.com", "ville": ville,
            "segment": segment, "date_inscription": dt.date(2024, 1, 1), "extract_date": day}


D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _state(df):
    return Counter(tuple(r) for r in df.select(*customers.DIM_COLUMNS).collect())


def test_scd2_cases(spark):
    # 1: city set to NULL -> new version; 2: only the name changes -> nothing; 3: disappears -> stays current
    ex = cust(spark, [c(1, D1), c(2, D1), c(3, D1), c(1, D2, ville=None), c(2, D2, nom="Other")])
    dim = customers.client_history(ex)
    got = {(r.client_id, r.version): (r.ville, r.date_debut, r.date_fin, r.est_courant) for r in dim.collect()}
    assert got == {
        (1, 1): ("Lyon", D1, D1, False), (1, 2): (None, D2, None, True),
        (2, 1): ("Lyon", D1, None, True), (3, 1): ("Lyon", D1, None, True)}


def test_change_on_the_opening_day_closes_before_it_opened(spark):
    dim = customers.client_history(cust(spark, [c(1, D1)]))
    again = customers.apply_load(dim, cust(spark, [c(1, D1, ville="Nice")]), D1)
    first = again.where("version = 1").collect()[0]
    assert first.date_fin == dt.date(2023, 12, 31) and not first.est_courant


def test_merge_rejects_a_load_with_a_repeated_client(spark):
    dim = customers.client_history(cust(spark, [c(1, D1)]))
    with pytest.raises(DuplicateKeyError):
        customers.apply_load(dim, cust(spark, [c(2, D2), c(2, D2, ville="Nice")]), D2)


def _stored(spark, df, path):
    """Each load's state is written once and the next load reads it back, as the jobs do."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_replay_equals_successive_merges_on_real_extracts(spark, data_dir, scratch):
    ex = read_table(spark, os.path.join(data_dir, "sf0.001"), "retail_customers")
    days = sorted(r[0] for r in ex.select("extract_date").distinct().collect())[:6]
    state = _stored(spark, customers.client_history(ex.where(F.col("extract_date") == date_lit(days[0]))),
                    f"{scratch}/s0")
    for i, d in enumerate(days[1:], 1):
        load = ex.where(F.col("extract_date") == date_lit(d))
        state = _stored(spark, customers.apply_load(state, load, d), f"{scratch}/s{i}")
    replay = customers.client_history(ex.where(F.col("extract_date") <= date_lit(days[-1])))
    assert _state(state) == _state(replay)


def patients(spark, data):
    names = SCHEMAS["patient_extracts"].fieldNames()
    base = {"nom": "N", "prenom": "P", "date_naissance": dt.date(1980, 1, 1), "mutuelle": "M"}
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in names) for r in data],
                                 SCHEMAS["patient_extracts"])


T1, T2, T3, T4 = (dt.datetime(2024, 8, 23, 2), dt.datetime(2024, 8, 24, 2), dt.datetime(2024, 8, 24, 14, 30),
                  dt.datetime(2024, 8, 25, 2))


def _snap(df):
    return Counter(tuple(r) for r in df.select(*gold.SNAPSHOT_COLUMNS).collect())


def test_snapshot_closes_vanished_and_reopens_returning_patients(spark):
    ex = patients(spark, [
        {"id": 1, "adresse": "a", "_extracted_at": T1}, {"id": 1, "adresse": "a", "_extracted_at": T3},
        {"id": 2, "adresse": "b", "_extracted_at": T1}, {"id": 2, "adresse": "c", "_extracted_at": T2},
        {"id": 2, "adresse": "c", "_extracted_at": T3},
        {"id": 3, "adresse": "x", "_extracted_at": T2}])
    got = {(r.patient_id, r.dbt_valid_from): r.dbt_valid_to for r in gold.patient_history(ex).collect()}
    assert got == {(1, T1): T2, (1, T3): None, (2, T1): T2, (2, T2): None, (3, T2): T3}


def test_snapshot_replay_equals_applying_each_extract(spark, data_dir, scratch):
    ex = read_table(spark, os.path.join(data_dir, "odd"), "patient_extracts")
    times = sorted(r[0] for r in ex.select("_extracted_at").distinct().collect())
    state = _stored(spark, gold.patient_history(ex.where(F.col("_extracted_at") == times[0])), f"{scratch}/p0")
    for i, t in enumerate(times[1:], 1):
        extract = ex.where(F.col("_extracted_at") == t)
        state = _stored(spark, gold.advance_patient_history(state, extract, t), f"{scratch}/p{i}")
    assert _snap(state) == _snap(gold.patient_history(ex))
    last = ex.where(F.col("_extracted_at") == times[-1])
    assert _snap(gold.advance_patient_history(state, last, times[-1])) == _snap(state)
    open_versions = state.where(F.col("dbt_valid_to").isNull()).groupBy("patient_id").count()
    assert open_versions.where("count > 1").count() == 0


def test_satellite_versions_a_b_a(spark):
    rows = spark.createDataFrame([("h", dt.datetime(2024, 1, d), v) for d, v in [(1, "A"), (2, "B"), (3, "A"), (4, "A")]],
                                 "hk string, load_date timestamp_ntz, v string")
    hist = satellite_history(rows, "hk", "load_date", ["v"])
    assert [r.v for r in hist.orderBy("load_date").collect()] == ["A", "B", "A"]
    first = satellite_history(rows.where(F.dayofmonth("load_date") == 1), "hk", "load_date", ["v"])
    state = first
    for d in (2, 3, 4):
        day = rows.where(F.dayofmonth("load_date") == d)
        state = satellite_append(state, day.select("hk", "v"), "hk", F.lit(dt.datetime(2024, 1, d)).cast("timestamp_ntz"), ["v"])
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, hist.collect()))


def test_insert_if_absent_keeps_existing_rows_and_first_arrival(spark):
    target = spark.createDataFrame([(1, "old")], "id long, v string")
    incoming = spark.createDataFrame([(1, "new", 1), (2, "late", 2), (2, "early", 1)], "id long, v string, t int")
    once = insert_if_absent(target, incoming, "id", "t")
    assert sorted(map(tuple, once.collect())) == [(1, "old"), (2, "early")]
    assert sorted(map(tuple, insert_if_absent(once, incoming, "id", "t").collect())) == [(1, "old"), (2, "early")]


def test_cascade_and_restrict(spark):
    users = spark.createDataFrame([(1, False), (2, True), (3, False)], "id long, is_active boolean")
    orders = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 99)], "id long, user_id long")
    items = spark.createDataFrame([(100, 10), (100, 10), (101, 11), (102, 13)], "id long, order_id long")
    chain = [("u", users, "id", None), ("o", orders, "id", "user_id"), ("i", items, "id", "order_id")]
    out = delete_with_references(chain, F.col("is_active") == F.lit(False))
    assert sorted(r.id for r in out["u"][0].collect()) == [2]
    assert sorted(r.id for r in out["o"][0].collect()) == [11, 12, 13]
    assert sorted(r.id for r in out["i"][0].collect()) == [101, 102]
    with pytest.raises(RestrictViolation):
        delete_with_references(chain, F.col("is_active") == F.lit(False), "restrict")
    quiet = delete_with_references(chain, F.col("id") == 3, "restrict")
    assert quiet["u"][0].count() == 2 and quiet["o"][0].count() == 4


def test_hub_reload_adds_nothing_and_calendar_head(spark):
    from martforge.operators.calendar import calendar_head, dim_date
    from martforge.operators.vault import append_new_keys, hub_rows

    src = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (1, dt.date(2024, 1, 3))],
                                "client_id long, extract_date date")
    hub = hub_rows(src, "client_id", F.col("extract_date").cast("timestamp_ntz"))
    assert append_new_keys(hub, hub_rows(src, "client_id", F.current_timestamp()), "business_id").count() == 0
    more = spark.createDataFrame([(3, dt.date(2024, 2, 1))], "client_id long, extract_date date")
    assert [r.business_id for r in append_new_keys(hub, hub_rows(more, "client_id", F.lit(None)), "business_id")
            .collect()] == [3]
    head = calendar_head(dim_date(spark), "date_complete", 3)
    assert [r.id_date_dim for r in head.collect()] == [20220101, 20220102, 20220103]


def test_history_builds_resume_from_stored_state(spark, data_dir, scratch):
    from martforge.plans.lakehouse.jobs import build_client_history

    root = os.path.join(data_dir, "sf0.001")
    ex = read_table(spark, root, "patient_extracts")
    times = sorted(r[0] for r in ex.select("_extracted_at").distinct().collect())
    partial = gold.build_patient_snapshot(spark, ex.where(F.col("_extracted_at") <= times[1]), f"{scratch}/p")
    assert partial.count() > 0
    resumed = gold.build_patient_snapshot(spark, ex, f"{scratch}/p")
    fresh = gold.build_patient_snapshot(spark, ex, f"{scratch}/fresh")
    assert _snap(resumed) == _snap(fresh)
    assert _snap(gold.build_patient_snapshot(spark, ex, f"{scratch}/p")) == _snap(fresh)

    cx = read_table(spark, root, "retail_customers")
    days = sorted(r[0] for r in cx.select("extract_date").distinct().collect())
    build_client_history(spark, cx.where(F.col("extract_date") <= date_lit(days[3])), f"{scratch}/c")
    resumed_c = build_client_history(spark, cx.where(F.col("extract_date") <= date_lit(days[6])), f"{scratch}/c")
    fresh_c = build_client_history(spark, cx.where(F.col("extract_date") <= date_lit(days[6])), f"{scratch}/cf")
    assert _state(resumed_c) == _state(fresh_c)
