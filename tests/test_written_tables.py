"""Tables that jobs write: reruns, stops part-way and reports over them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from simlytics.operators import forecast as FC
from simlytics.operators import forests as RF
from simlytics.operators import models as M
from simlytics.plans import cost, forecast, usage
from simlytics.plans.workspace import has_partition, replace_partition, replace_partitions
from simlytics.sources.tables import SCHEMAS


def test_partition_without_rows_replaces_the_old_one(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, dt.date(2027, 1, 2))], "x int, day date")
    replace_partition(rows, path, "day", dt.date(2027, 1, 2))
    replace_partition(rows, path, "day", dt.date(2027, 1, 3))
    replace_partition(rows.limit(0), path, "day", dt.date(2027, 1, 2))
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, dt.date(2027, 1, 3))]
    assert has_partition(spark, path, "day", dt.date(2027, 1, 2))
    assert not has_partition(spark, path, "day", dt.date(2027, 1, 4))


def test_backfill_resumes_after_a_stop_and_then_rebuilds(spark, small_dir, tmp_path, monkeypatch):
    path, dates = str(tmp_path / "utilization"), (dt.date(2027, 1, 1), dt.date(2027, 1, 3))
    computed = []
    totals = usage.U.daily_usage_totals
    monkeypatch.setattr(usage.U, "daily_usage_totals", lambda rows: computed.append(1) or totals(rows))

    def stop_after_first(rows, table, column, values):
        replace_partitions(rows.where(F.col(column) == values[0]), table, column, values[:1])
        raise KeyboardInterrupt

    with monkeypatch.context() as stopping:
        stopping.setattr(usage, "replace_partitions", stop_after_first)
        with pytest.raises(KeyboardInterrupt):
            usage.utilization_backfill(spark, small_dir, *dates, path=path)
    assert [r[0] for r in spark.read.parquet(path).select("snapshot_date").distinct().collect()] == [dt.date(2026, 12, 31)]
    resumed = rounded(usage.utilization_backfill(spark, small_dir, *dates, path=path))
    assert len(computed) == 1 and {r[0] for r in resumed} == {"2026-12-31", "2027-01-01", "2027-01-02"}
    again = rounded(usage.utilization_backfill(spark, small_dir, *dates, path=path))
    assert again == resumed and len(computed) == 2
    for date in (dates[0] + dt.timedelta(days=i) for i in range(3)):
        single = usage.utilization_snapshot(spark, small_dir, date, path=str(tmp_path / f"single-{date}"))
        assert rounded(single) == [r for r in resumed if r[0] == str(date - dt.timedelta(days=1))]


def rounded(rows):
    """Rows in order; sums may differ in their last digits by the order of adding."""
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in rows.collect())


def test_forest_learns_the_effect_of_a_covariate(spark):
    """Demand doubles at the lower of two prices; the last price holds on the dates to forecast."""
    start = dt.date(2026, 1, 1)
    rows = []
    for i in range(230):
        low = (i // 37) % 2 == 1 if i < 140 else True
        split = "train" if i < 200 else "test"
        rows.append(("s", start + dt.timedelta(days=i), 200.0 if low else 100.0, split, 1.0, 5.0, 1.0,
                     1.0 if low else 3.0, 0.0, 0.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, "series string, ds date, y double, split string, previous double, active_sims double, "
                               "new_sims double, avg_price double, promo double, trend double, weekly double, yearly double")
    hidden = FC.hide_unseen_covariates(df, M.COVARIATES)
    steps = {len(r.features): r.features for r in forecast.elimination_steps(hidden).collect()}
    assert steps[4] == ["year", "month", "day", "avg_price"]
    only_price = spark.createDataFrame([("s", ["avg_price"])], "series string, features array<string>")
    inputs = M.forest_rows(hidden, only_price)
    errors = RF.tuning_errors(inputs, ["forest"], {"num_trees": [5], "max_depth": [3]}, folds=2)
    found = RF.forest_predictions(inputs, RF.best_settings(errors))
    assert all(abs(r.prediction - 200) < 10 for r in found.collect())
    assert errors.first().num_trees == 5 and errors.first().error < 0.1


def test_unknown_covariates_keep_their_last_level(spark):
    rows = [("s", dt.date(2027, 1, d), "train" if d < 4 else "test", float(d)) for d in range(1, 6)]
    df = spark.createDataFrame(rows, "series string, ds date, split string, promo double")
    found = FC.hide_unseen_covariates(df, ["promo"]).orderBy("ds").collect()
    assert [r.promo for r in found] == [1.0, 2.0, 3.0, 2.0, 2.0]


def test_accuracy_summary(spark):
    day = dt.date(2027, 1, 1)
    rows = [("AA", "usage", day, "test", 100.0, 105.0), ("AA", "usage", day, "test", 100.0, 145.0),
            ("AA", "usage", day, "test", 0.0, 0.0), ("AA", "usage", day, "future", None, 7.0),
            ("AA", "usage", day, "future", None, 9.0)]
    df = spark.createDataFrame(rows, "country_code string, target string, ds date, split string, actual double, "
                                     "prediction double")
    r = FC.accuracy_summary(df).first()
    assert (r.total_error_pct, r.mean_error_pct, r.within_10_pct) == pytest.approx((20.0, 25.0, 0.5))
    assert (r.horizon_total, r.horizon_max) == (16.0, 9.0)


def test_cost_backfill_equals_single_runs(spark, small_dir, tmp_path):
    path, dates = str(tmp_path / "cost"), (dt.date(2026, 12, 31), dt.date(2027, 1, 2))
    old = spark.createDataFrame([("made up", "AA", "Regular", 1.0)],
                                "product_id string, country_code string, pricing_model string, cost double")
    for day in (dt.date(2026, 12, 29), dt.date(2026, 12, 30)):
        old.write.parquet(f"{path}/period={day}")

    def rows(df):
        return sorted((str(r[:4]), round(r.cost, 6)) for r in df.collect())

    rebuilt = rows(cost.cost_backfill(spark, small_dir, *dates, path=path))
    single = [cost.month_to_date_cost(spark, small_dir, dates[0] + dt.timedelta(days=i),
                                      str(tmp_path / "utilization"), str(tmp_path / "single")) for i in range(3)]
    assert rebuilt and rebuilt == sorted(r for df in single for r in rows(df))
    assert spark.read.parquet(path).where("product_id = 'made up'").select("period").collect() == [(dt.date(2026, 12, 29),)]


def test_forecast_errors_of_earlier_runs_stay(spark, tmp_path):
    written, later = dt.datetime(2027, 1, 2), dt.datetime(2027, 1, 3)

    def log(name, rows):
        days = [(c, "usage", run, at, dt.date(2026, 12, i + 1), "test", a, p)
                for c, run, at, pairs in rows for i, (a, p) in enumerate(pairs)]
        spark.createDataFrame(days, SCHEMAS["forecast_runs"]).write.parquet(str(tmp_path / name / "forecast_runs.parquet"))
        return str(tmp_path / name)

    first, second = dt.date(2027, 1, 1), dt.date(2027, 1, 8)
    path = str(tmp_path / "errors")
    one = log("one", [("AA", first, written, [(90.0, 100.0), (100.0, 100.0)]), ("BB", first, written, [(1.0, 2.0)])])
    assert {tuple(r) for r in forecast.forecast_accuracy_history(spark, one, path).collect()} == {
        ("AA", "usage", first, 2, 5.0, 5.0, None), ("BB", "usage", first, 1, 50.0, 50.0, None)}
    two = log("two", [("BB", first, written, [(1.0, 2.0), (1.0, 2.0)]), ("BB", first, later, [(3.0, 2.0)]),
                      ("AA", second, later, [(1.0, 0.0)])])
    assert {tuple(r) for r in forecast.forecast_accuracy_history(spark, two, path).collect()} == {
        ("AA", "usage", first, 2, 5.0, 5.0, None), ("BB", "usage", first, 1, 50.0, -50.0, None),
        ("AA", "usage", second, 1, None, None, 5.0)}
