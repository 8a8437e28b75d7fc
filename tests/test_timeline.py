"""Jobs that follow a key over time, with one key holding most rows, against plain loops over made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martforge.operators import timeline
from martforge.operators.timeline import RANGE, in_ranges, last_seen
from martforge.plans.hospital import performance
from martforge.plans.shop import behaviour

T0 = dt.datetime(2024, 1, 1)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def hot(rng, others=20):
    """A key that is 1 in two thirds of all cases."""
    return 1 if rng.random() < 0.66 else rng.randint(2, others)


def test_last_seen_looks_back_across_ranges(spark):
    rng = random.Random(1)
    rows = [(hot(rng) if rng.random() < 0.95 else None, at, rng.randrange(99) if rng.random() < 0.02 else None) for at in range(3000)]
    dealt = in_ranges(spark.createDataFrame(rows, "k int, at int, v int").repartition(7), ["k", "at"])
    of_hot = dealt.where("k = 1").groupBy(RANGE).count().collect()
    assert len(of_hot) >= 3 and max(r["count"] for r in of_hot) < 1200  # the hot key is split
    seen, want = {}, {}
    for key, at, value in rows:
        want[at] = seen.get(key)
        seen[key] = value if value is not None else seen.get(key)
    assert {r["at"]: r["before"] for r in last_seen(dealt, ["k"], ["at"], F.col("v"), "before").collect()} == want


def test_tasks_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(timeline, "RANGE_ROWS", 100)
    dealt = in_ranges(spark.range(6000).select(F.lit(1).alias("k"), F.col("id").alias("at")), ["k", "at"])
    seen = last_seen(dealt, ["k"], ["at"], F.col("at"), "before").withColumn("task", F.spark_partition_id())
    assert max(r["count"] for r in seen.groupBy("task").count().collect()) < 300
    assert seen.where(~F.col("before").eqNullSafe(F.when(F.col("at") > 0, F.col("at") - 1))).count() == 0


def test_sessions_of_a_busy_user_join_across_ranges(spark):
    """One user never pauses for long, so its visit spans all ranges; exactly 30 minutes still continue a visit."""
    rng, rows, at = random.Random(2), [], T0
    for i in range(2000):
        at += rng.choice([1, 5, 30]) * MINUTE
        rows.append((i, 1, rng.choice([" Page_View", "purchase", "other"]), at))
    rows += [(5000 + i, rng.randint(2, 9), "add_to_cart", T0 + rng.randrange(9000) * MINUTE) for i in range(900)]
    rows += rows[:50] + [(9000, None, "purchase", T0), (9001, 1, "purchase", None)]
    want, last = {}, {}
    for _, user, kind, at in sorted({r for r in rows if None not in r}, key=lambda r: (r[1], r[3], r[0])):
        if user not in last or at - last[user][1] > 30 * MINUTE:
            last[user] = [at, at]
            want[user, at] = Counter()
        last[user][1] = at
        want[user, last[user][0]].update(["all", kind.strip().lower()])
    found = behaviour.web_sessions(spark.createDataFrame(rows, "id long, user_id long, event_type string, event_ts timestamp_ntz")).collect()
    assert {(r["user_id"], r["session_start"]): (r["event_count"], r["page_views"], r["cart_adds"], r["purchases"]) for r in found} == {
        key: (n["all"], n["page_view"], n["add_to_cart"], n["purchase"]) for key, n in want.items()}
    assert sum(r["user_id"] == 1 for r in found) == 1


def test_cart_adds_meet_the_next_purchase(spark):
    rng = random.Random(3)
    adds = [(i, hot(rng, 4), "ADD_TO_CART ", T0 + rng.randrange(200) * DAY, f'{{"product_id": {rng.randint(1, 3)}}}') for i in range(900)]
    odd = [(2000, 1, "add_to_cart", T0, None), (2001, 1, "add_to_cart", T0, '{"product_id": "x"}'), (2002, 1, "add_to_cart", T0, "{")]
    buys = [(hot(rng, 4), rng.randint(1, 3), T0 + rng.randrange(200) * DAY, int(rng.random() < 0.7)) for _ in range(25)]
    want = defaultdict(lambda: [0, 0])
    for _, user, _, at, metadata in adds:
        product = int(metadata[-2])
        want[product][0] += 1
        want[product][1] += any(b[3] and b[:2] == (user, product) and at <= b[2] <= at + 30 * DAY for b in buys)
    events = spark.createDataFrame(adds + odd + adds[:9], "id long, user_id long, event_type string, event_ts timestamp_ntz, metadata string")
    fact = spark.createDataFrame(buys + buys[:3], "customer_key long, product_key long, order_timestamp timestamp_ntz, is_completed int")
    found = {r["product_id"]: [r["cart_adds"], r["converted_adds"]] for r in behaviour.cart_conversion(events, fact).collect()}
    assert found == want


def test_large_baskets_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "BASKET_BLOCK", 7)
    rng = random.Random(4)
    rows = [(1, p, 1) for p in range(60)] + [(rng.randint(2, 40), rng.randrange(60), 1) for _ in range(150)] + [(99, 1, 0), (99, 2, 0)]
    baskets = defaultdict(set)
    for order, product, done in rows:
        if done:
            baskets[order].add(product)
    pairs = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    single = Counter(product for own in baskets.values() for product in own)
    found = behaviour.products_bought_together(spark.createDataFrame(rows + rows[:5], "order_key long, product_key long, is_completed int")).collect()
    assert {(r[0], r[1]): r[2] for r in found} == pairs
    for a, b, n, to_b, to_a, lift in found:
        assert (to_b, to_a) == (n / single[a], n / single[b]) and lift == pytest.approx(n * len(baskets) / (single[a] * single[b]))


def test_readmissions_of_overlapping_and_empty_stays(spark):
    """A frequent patient with overlapping, repeated and zero-length stays; a stay never readmits itself."""
    rng, stays = random.Random(5), []
    for i in range(500):
        start = T0 + rng.randrange(3000) * DAY
        stays.append((i, hot(rng, 60), start, rng.choice([None, start, start + rng.randrange(40) * DAY]), 1, 2, None))
    fact = spark.createDataFrame(stays, "hospitalisation_id long, patient_id long, date_entree timestamp_ntz, date_sortie timestamp_ntz, "
                                        "service_id long, duree_sejour_jours int, cout_total decimal(10,2)")
    want = {s[0]: any(o[0] != s[0] and o[1] == s[1] and s[3] <= o[2] <= s[3] + 30 * DAY for o in stays) for s in stays if s[3]}
    found = {r["hospitalisation_id"]: r["is_readmitted"] for r in performance.with_readmission(fact).collect()}
    assert found == want and len(set(want.values())) == 2
