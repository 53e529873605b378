import random

from simlytics.operators import cost as C


def _tiers(spark, rows):
    return spark.createDataFrame(rows, "product_id string, country_code string, tier_start double, "
                                       "tier_end double, rate double")


def _volume(spark, rows):
    return spark.createDataFrame(rows, "product_id string, country_code string, volume_gb double")


def test_tiered_cost_fills_tiers_in_order(spark):
    tiers = _tiers(spark, [("p", "ES", 0.0, 10.0, 2.0), ("p", "ES", 10.0, 30.0, 1.0),
                           ("p", "ES", 30.0, 1000.0, 0.5)])
    vol = _volume(spark, [("p", "ES", 25.0), ("q", "ES", 5.0)])
    got = {(r.product_id, r.country_code): r.cost for r in C.tiered_cost(vol, tiers).collect()}
    assert got == {("p", "ES"): 10 * 2.0 + 15 * 1.0}


def test_tiered_cost_never_falls_as_volume_grows(spark):
    rnd = random.Random(9)
    bounds = sorted(rnd.sample(range(1, 200), 5))
    starts = [0] + bounds[:-1]
    rates = [rnd.uniform(0.1, 3.0) for _ in bounds]
    volumes = sorted(rnd.uniform(0.5, 250) for _ in range(40))
    # one country per volume, all with the same tiers
    tiers = _tiers(spark, [("p", f"X{i:02d}", float(s), float(e), r)
                           for i in range(len(volumes)) for s, e, r in zip(starts, bounds, rates)])
    vol = _volume(spark, [("p", f"X{i:02d}", v) for i, v in enumerate(volumes)])
    got = {r.country_code: r.cost for r in C.tiered_cost(vol, tiers).collect()}
    costs = [got[f"X{i:02d}"] for i in range(len(volumes))]
    assert all(b >= a - 1e-9 for a, b in zip(costs, costs[1:]))


def test_allocated_cost_sums_to_product_cost(spark):
    costs = spark.createDataFrame([("p", 100.0, 90.0), ("q", 0.0, 50.0)],
                                  "product_id string, capacity_gb double, cost double")
    snap = spark.createDataFrame(
        [("p", "ES", 30.0), ("p", "FR", 10.0), ("p", "DE", 0.0), ("q", "ES", 0.0)],
        "product_id string, country_code string, capacity_gb double")
    got = C.allocate_cost(costs, snap).collect()
    total_p = sum(r.cost for r in got if r.product_id == "p" and r.cost is not None)
    assert abs(total_p - 90.0) < 1e-9
