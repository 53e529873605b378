"""Forecasting: relational steps on small built series, model laws on the data."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from simlytics.operators import forecast as FC
from simlytics.operators import forests as RF
from simlytics.operators import models as M
from simlytics.plans import forecast as plans


def test_sarima_beats_repeating_last_week_on_trend_and_season():
    t = np.arange(400)
    model_err = naive_err = 0.0
    for seed in range(5):
        noise = np.random.default_rng(seed).normal(0, 3, 400)
        y = 200 + 0.1 * t + 30 * np.sin(2 * np.pi * t / 7) + noise
        truth = y[370:]
        model_err += np.mean(np.abs(M.sarima_path(y[:370], 30) - truth))
        naive_err += np.mean(np.abs(np.resize(y[363:370], 30) - truth))
    assert model_err < naive_err


def test_sarima_keeps_weekdays_where_days_are_missing():
    rng = np.random.default_rng(4)
    week = np.array([10.0, 0, 0, 0, 0, 40, 80])
    days = [dt.date(2026, 1, 1) + dt.timedelta(i) for i in range(330)]
    rows = [("s", d, 200 + week[d.weekday()] + rng.normal(0, 2), "train" if i < 300 else "test")
            for i, d in enumerate(days) if i >= 300 or rng.random() > 0.1]
    found = M.sarima_series(pd.DataFrame(rows, columns=["series", "ds", "y", "split"]))
    assert len(found) == 30
    assert all(abs(r.yhat - 200 - week[r.ds.weekday()]) < 12 for r in found.itertuples())


def test_missing_days_are_filled_from_both_sides():
    y = 100 + 0.5 * np.arange(70) + 20 * (np.arange(70) % 7 == 3)
    holes = y.copy()
    holes[[24, 25, 26, 45]] = np.nan
    filled = M.fill_missing_days(holes)
    assert np.abs(filled - y).max() < 3
    assert np.array_equal(M.fill_missing_days(y), y)


def test_holdout_split_marks_last_thirty_per_country(spark):
    start = dt.date(2026, 1, 1)
    lengths = {"AA": 50, "BB": 35}
    rows = [(c, start + dt.timedelta(days=i), float(i)) for c, n in lengths.items() for i in range(n)]
    lagged = spark.createDataFrame(rows, "country_code string, ds date, usage double")
    split = FC.holdout_split(lagged)
    counts = {(r.country_code, r.split): r["count"] for r in split.groupBy("country_code", "split").count().collect()}
    assert counts == {("AA", "train"): 20, ("AA", "test"): 30, ("BB", "train"): 5, ("BB", "test"): 30}
    last_train = split.filter((F.col("country_code") == "AA") & (F.col("split") == "train")).agg(F.max("ds")).first()[0]
    assert last_train == start + dt.timedelta(days=19)


def test_blend_lies_within_its_inputs(spark, small_dir):
    preds = FC.naive_predictions(plans.ForecastRun(spark, small_dir).split("usage"))
    blends = FC.blend_forecasts(preds, ["m1", "m2", "m3"])
    bounds = preds.groupBy("country_code", "ds").agg(F.min("yhat").alias("lo"), F.max("yhat").alias("hi"))
    j = blends.join(bounds, ["country_code", "ds"])
    bad = j.filter((F.col("prediction") < F.col("lo") - 1e-6) | (F.col("prediction") > F.col("hi") + 1e-6))
    assert bad.count() == 0
    assert blends.count() > 0


def test_demand_forecast_meets_its_laws(spark, small_dir, tmp_path):
    out = plans.demand_forecast(spark, small_dir, path=str(tmp_path / "forecast"))
    rows = out.collect()
    assert rows
    assert all(r.prediction is not None and np.isfinite(r.prediction) and r.prediction >= 0 for r in rows)
    per = {}
    for r in rows:
        per.setdefault((r.country_code, r.target), []).append(r)
    for key, rs in per.items():
        test = [r for r in rs if r.split == "test"]
        future = [r for r in rs if r.split == "future"]
        assert len(test) == 30 and len(future) == 60, key
        assert all(r.actual is None for r in future)
        actual = sum(r.actual for r in test)
        predicted = sum(r.prediction for r in test)
        assert abs(actual - predicted) / predicted <= 0.25, key
        last_test = max(r.ds for r in test)
        assert min(r.ds for r in future) == last_test + dt.timedelta(days=1)
    assert os.path.isdir(tmp_path / "forecast")


def test_tuned_scores_cover_the_grid(spark, small_dir, tmp_path, monkeypatch):
    tried = []
    summary = plans.FC.tuning_summary

    def remember(errors, *rest):
        tried.append({(r.num_trees, r.max_depth) for r in errors.collect()})
        return summary(errors, *rest)

    monkeypatch.setattr(plans.FC, "tuning_summary", remember)
    rows = plans.tuned_model_scores(spark, small_dir, path=str(tmp_path / "scores")).collect()
    assert tried == [{(n, d) for n in (10, 50, 100) for d in (3, 5, 10, None)}]
    assert rows and len({(r.country_code, r.target, r.model) for r in rows}) == len(rows)
    for r in rows:
        assert 0 < r.best_score <= r.score_mean and r.score_sd >= 0 and r.test_mape > 0
        assert r.score_cv == pytest.approx(r.score_sd / r.score_mean)
        assert r.best_score <= (0.25 if r.target == "usage" else 0.45)


def test_score_summary_by_hand(spark):
    errors = spark.createDataFrame([("s", "forest", 10, 3, 0.1), ("s", "forest", 10, None, 0.3), ("s", "forest", 50, 3, 0.1)],
                                   "series string, model string, num_trees int, max_depth int, error double")
    days = [dt.date(2027, 1, d) for d in range(1, 5)]
    rows = spark.createDataFrame([("s", d, "test", y) for d, y in zip(days, [5.0, 10.0, 0.0, 20.0])],
                                 "series string, ds date, split string, y double")
    found = spark.createDataFrame([("s", "forest", d, 15.0) for d in days],
                                  "series string, model string, ds date, prediction double")
    best = RF.best_settings(errors)
    r = FC.tuning_summary(errors, best, FC.shifted_test_errors(found, rows)).first()
    assert (r.num_trees, r.max_depth, r.error) == (10, 3, 0.1)
    assert r.score_mean == pytest.approx(0.5 / 3) and r.score_sd == pytest.approx(np.std([0.1, 0.3, 0.1]))
    assert r.test_mape == pytest.approx((0.5 + 0.25) / 2)


def test_report_by_hand(spark):
    first = dt.date(2026, 12, 1)
    rows = [("AA", "usage", first, "test", 100.0, 90.0), ("AA", "usage", first + dt.timedelta(1), "test", 0.0, 10.0)]
    rows += [("AA", "usage", first + dt.timedelta(2 + i), "future", None, float(40 - i)) for i in range(33)]
    df = spark.createDataFrame(rows, "country_code string, target string, ds date, split string, actual double, prediction double")
    report = FC.demand_report(df).orderBy("ds").collect()
    assert len(report) == 35
    assert (report[0].relative_error, report[1].relative_error) == (pytest.approx(-0.1), None)
    assert (report[0].band_down_10, report[0].band_up_10, report[0].band_up_20) == pytest.approx((90, 110, 120))
    assert report[5].band_up_10 is None and report[5].split == "future"
    assert {(r.total_error_pct, r.horizon_max, r.last_30_sum) for r in report} == {(0.0, 40.0, float(sum(range(8, 38))))}


def test_report_needs_a_written_forecast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        plans.demand_forecast_report(spark, str(tmp_path / "no forecast here"))


def greedy_tree(x, y, weight, depth, row):
    """The prediction for ``row`` by a tree that tries every cut."""
    def spread(rows):
        return (weight[rows] * (y[rows] - np.average(y[rows], weights=weight[rows])) ** 2).sum()

    cuts = []
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for low, high in zip(values[:-1], values[1:]):
            left = x[:, f] <= low
            cuts.append((spread(left) + spread(~left), f, (low + high) / 2))
    if depth == 0 or not cuts or spread(y == y) < 1e-12:
        return np.average(y, weights=weight)
    _, f, cut = min(cuts)
    side = (x[:, f] <= cut) == (row[f] <= cut)
    return greedy_tree(x[side], y[side], weight[side], depth - 1, row)


def test_trees_cut_where_it_helps_most():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(40, 3)), rng.normal(size=40)
    uses = np.random.default_rng(5).multinomial(40, np.full(40, 1 / 40), size=2)
    found = RF.read(RF.grow(x, y, 2, seed=5), x, [1, 3, None])
    for tree, weight in enumerate(uses):
        used = weight > 0
        for depth in (1, 3):
            expected = [greedy_tree(x[used], y[used], weight[used], depth, row) for row in x[used]]
            assert np.allclose(found[depth][used, tree], expected)
        assert np.allclose(found[None][used, tree], y[used])
    assert np.allclose(RF.read(RF.grow(x, y, 2, depth=3, seed=5), x, [None])[None], found[3])


def test_rows_of_each_tree_are_sorted_by_value():
    rng = np.random.default_rng(8)
    uses, code = rng.integers(0, 3, size=(5, 60)), rng.integers(0, 9, size=60)
    tree, row = np.nonzero(uses)
    assert np.array_equal(RF._sorted_in_trees(uses, code), np.lexsort((code[row], tree)))


def test_no_task_holds_a_large_part_of_the_forests(spark, monkeypatch):
    dealt, spread = [], RF.spread
    monkeypatch.setattr(RF, "spread", lambda *args, **options: dealt.append(spread(*args, **options)) or dealt[-1])
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(10 * cores).select(
        F.col("id").cast("string").alias("series"), F.lit(dt.date(2026, 1, 1)).alias("ds"), F.lit("train").alias("split"),
        F.lit(1.0).alias("y"), F.lit(1.0).alias("level"), F.array(F.lit(1.0)).alias("x"))
    RF.tuning_errors(rows)
    groups = dealt[0].select("series", "held", F.spark_partition_id().alias("task")).distinct()
    assert groups.count() == 100 * cores
    assert groups.groupBy("task").count().agg(F.max("count")).first()[0] <= 20


def test_useless_feature_is_dropped_first(spark):
    rng = np.random.default_rng(1)
    start = dt.date(2025, 1, 1)
    rows = [("s", start + dt.timedelta(i), 100 + 40 * (i % 7 == 0) + 20 * float(i % 5 == 0), "train", 100.0, float(i % 7 == 0),
             float(i % 5 == 0), float(rng.integers(2) if i < 3 else 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "series string, ds date, y double, split string, trend double, weekly double, "
                               "promo double, noise double")
    dated = df.select("*", F.year("ds").alias("year"), F.month("ds").alias("month"), F.dayofmonth("ds").alias("day"))
    steps = {r.step: r.features[3:] for r in M.select_features(dated, ["weekly", "noise", "promo"]).collect()}
    assert steps[0] == ["weekly", "noise", "promo"] and steps[1] == ["weekly", "promo"]
