import datetime as dt
import random

from pyspark.sql import functions as F

from simlytics.operators import sims as S

D = dt.date
TS = dt.datetime


def test_current_sims_keeps_latest_change(spark):
    rows = [
        ("a", "p1", D(2026, 1, 1), D(2026, 1, 31), "active", TS(2026, 1, 1)),
        ("a", "p2", D(2026, 2, 1), D(2026, 2, 28), "active", TS(2026, 2, 1)),
        ("a", "p2", D(2026, 2, 1), D(2026, 2, 28), "active", TS(2026, 2, 1)),  # copy
        ("b", "p1", None, None, "suspended", TS(2026, 1, 5)),
    ]
    df = spark.createDataFrame(rows, S.SIM_COLUMNS)
    got = {r.imsi: r for r in S.current_sims(df).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].product_id == "p2" and got["a"].cycle_start == D(2026, 2, 1)
    assert got["b"].cycle_start is None and got["b"].status == "suspended"


def test_merge_sim_changes_is_idempotent(spark):
    state = spark.createDataFrame(
        [("a", "p1", D(2026, 1, 1), D(2026, 1, 31), "active", TS(2026, 1, 1))], S.SIM_COLUMNS)
    changes = spark.createDataFrame(
        [("a", "p1", D(2026, 2, 1), D(2026, 2, 28), "active", TS(2026, 2, 1)),
         ("c", "p3", D(2026, 2, 3), D(2026, 3, 2), "active", TS(2026, 2, 3))], S.SIM_COLUMNS)
    once = S.merge_sim_changes(state, changes)
    twice = S.merge_sim_changes(once, changes)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2


def test_sim_cycle_usage_counts_each_record_once_within_cycle(spark):
    sims = spark.createDataFrame(
        [("a", "p1", D(2026, 3, 1), D(2026, 3, 31), "active", TS(2026, 3, 1)),
         ("b", "p1", D(2026, 3, 10), D(2026, 4, 9), "active", TS(2026, 3, 10)),
         ("n", "p1", None, None, "active", TS(2026, 3, 1))], S.SIM_COLUMNS)
    gb = 2 ** 30
    usage = spark.createDataFrame(
        [(1, "a", "p9", gb, 0, TS(2026, 3, 1, 0, 0), TS(2026, 3, 1, 1)),   # first cycle day, other product
         (1, "a", "p9", gb, 0, TS(2026, 3, 1, 0, 0), TS(2026, 3, 1, 1)),   # copy of record 1
         (1, "a", "p9", None, 0, TS(2026, 3, 1, 0, 0), TS(2026, 3, 2)),   # damaged later re-send
         (2, "a", "p1", 0, gb, TS(2026, 3, 31, 23, 59), TS(2026, 4, 1)),  # last cycle day
         (3, "a", "p1", gb, gb, TS(2026, 4, 1, 0, 0), TS(2026, 4, 1)),    # after the cycle
         (4, "b", "p1", None, gb, TS(2026, 3, 12), TS(2026, 3, 12)),      # NULL bytes: counted, adds nothing
         (5, "zz", "p1", gb, gb, TS(2026, 3, 12), TS(2026, 3, 12))],      # unknown SIM
        "cdr_id long, imsi string, product_id string, up_bytes long, down_bytes long, "
        "event_ts timestamp, received_ts timestamp")
    products = spark.createDataFrame([("p1", 2.0)], "product_id string, allowance_gb double")
    got = {r.imsi: r for r in S.sim_cycle_usage(sims, usage, products).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].records == 2 and got["a"].usage_gb == 2.0 and got["a"].used_share == 1.0
    assert got["b"].records == 1 and got["b"].usage_gb == 0.0


def test_top_sims_matches_brute_force_on_a_hot_product(spark):
    rnd = random.Random(3)
    rows = [("hot", f"s{i:05d}", float(rnd.randint(0, 50))) for i in range(3000)]
    rows += [("cold", f"c{i}", float(rnd.randint(0, 5))) for i in range(4)]
    df = spark.createDataFrame(rows, "product_id string, imsi string, usage_gb double")
    got = [(r.product_id, r.rank, r.imsi) for r in S.top_sims(df, k=10, buckets=8).collect()]
    want = []
    for product in ("hot", "cold"):
        ranked = sorted((r for r in rows if r[0] == product), key=lambda r: (-r[2], r[1]))[:10]
        want += [(product, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert sorted(got) == sorted(want)


def test_usage_quantiles_lie_on_actual_values(spark):
    rows = [("p", f"s{i}", float(i)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "product_id string, imsi string, usage_gb double")
    r = S.usage_quantiles(df).first()
    assert r.sims == 1000
    assert abs(r.p50 - 500) <= 1 and abs(r.p95 - 950) <= 1 and abs(r.p99 - 990) <= 1
    assert df.filter(F.col("usage_gb") == r.p95).count() == 1
