"""Demand series, features, holdout splits, blends and forecast reports.

Every operator works on all countries at once: per-country logic is a window
partitioned by country (a country's daily series is small and bounded by its
number of days) or a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.stats import hashed_normal, normal_density

VALUE_COLUMNS = ["usage", "peak", "active_sims", "new_sims", "avg_price", "promo"]
TARGETS = ["usage", "peak"]
TEST_SIZE = 30
HORIZON = 60
# Blend priors for the models (forest, subsampled forest, seasonal ARIMA).
BLEND_PRIORS = {"a": (0.5, 0.5, 0.0), "b": (0.1, 0.1, 0.8)}


def by_country() -> Window:
    return Window.partitionBy("country_code").orderBy("ds")


def demand_series(daily_demand: DataFrame) -> DataFrame:
    """One row per (country, date); repeated days average their non-NULL values."""
    ds = F.make_date("year", "month", "day")
    return (daily_demand.groupBy("country_code", ds.alias("ds"))
            .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in VALUE_COLUMNS]))


def lag_features(series: DataFrame, target: str = "usage") -> DataFrame:
    """Add the previous existing day's target as ``<target>_prev``; drop incomplete rows."""
    out = series.withColumn(f"{target}_prev", F.lag(target).over(by_country()))
    return out.na.drop()


def holdout_split(lagged: DataFrame, test_size: int = TEST_SIZE) -> DataFrame:
    """Mark each country's last ``test_size`` rows 'test', the rest 'train'."""
    w = Window.partitionBy("country_code").orderBy(F.col("ds").desc())
    return lagged.withColumn("split", F.when(F.row_number().over(w) <= test_size, "test")
                             .otherwise("train"))


def covariates(lagged: DataFrame, target: str) -> list[str]:
    return [c for c in lagged.columns if c not in ("country_code", "ds", "split", *TARGETS)]


def recent_levels(rows: DataFrame, key: str, cols: list[str], window: int = HORIZON) -> DataFrame:
    """Per key: last date, mean and population deviation of ``cols`` over its last ``window`` rows."""
    w = Window.partitionBy(key).orderBy(F.col("ds").desc())
    recent = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= window)
    return recent.groupBy(key).agg(
        F.max("ds").alias("_last"),
        *[F.avg(c).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])


def hide_unseen_covariates(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Replace ``cols`` outside the train rows by their last level in training.

    ``rows``: series, ds, split and ``cols``.  On a date to forecast the
    covariates are not known yet, so a model must not see their real values.
    """
    train = F.col("split") == "train"
    levels = recent_levels(rows.filter(train), "series", cols).drop("_last")
    return rows.join(levels, "series", "left").select(
        *[F.when(train, F.col(c)).otherwise(F.col(f"_m_{c}")).alias(c) if c in cols else F.col(c)
          for c in rows.columns])


def future_features(lagged: DataFrame, target: str = "usage", horizon: int = HORIZON,
                    window: int = HORIZON, seed: int = 7) -> DataFrame:
    """Dates after each country's last row, covariates drawn around their recent level.

    Each covariate is drawn independently from a normal with the mean and
    population deviation of the country's last ``window`` rows.  Draws are
    hashed from (country, date, column, seed), so a seed always gives the same
    values.
    """
    cols = covariates(lagged, target)
    levels = recent_levels(lagged, "country_code", cols, window)
    fut = levels.withColumn("ds", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))))
    draws = [(F.col(f"_m_{c}") + F.col(f"_s_{c}") *
              hashed_normal(F.col("country_code"), F.col("ds"), F.lit(c), F.lit(seed))).alias(c)
             for c in cols]
    return fut.select("country_code", "ds", F.year("ds").alias("year"), F.month("ds").alias("month"),
                      F.dayofmonth("ds").alias("day"), *draws)


def eligible(split: DataFrame, min_rows: int) -> DataFrame:
    """Rows of countries with at least ``min_rows`` rows."""
    n = F.count(F.lit(1)).over(Window.partitionBy("country_code"))
    return split.withColumn("_n", n).filter(F.col("_n") >= min_rows).drop("_n")


def naive_model_scores(split: DataFrame, target: str = "usage", max_lag: int = 7) -> DataFrame:
    """Cross-validation style summary over lag-k naive predictors, plus a shifted test error.

    score_k is the mean absolute percentage error of predicting a train row by
    the row k earlier; the summary is their mean, population deviation and
    ratio.  test_mape compares the row before each test row with the row after.
    """
    rows = eligible(split, TEST_SIZE + max_lag)
    w = by_country()
    y = F.col(target)
    for k in range(1, max_lag + 1):
        rows = rows.withColumn(f"_l{k}", F.lag(target, k).over(w))
    rows = rows.withColumn("_prev", F.lag(target, 1).over(w)).withColumn("_next", F.lead(target, 1).over(w))
    train = (F.col("split") == "train") & (y != 0)
    score_aggs = [F.avg(F.when(train & F.col(f"_l{k}").isNotNull(),
                               F.abs(F.col(f"_l{k}") - y) / y)).alias(f"s{k}")
                  for k in range(1, max_lag + 1)]
    test_err = F.when((F.col("split") == "test") & F.col("_next").isNotNull(),
                      F.try_divide(F.abs(F.col("_prev") - F.col("_next")), F.col("_next")))
    g = rows.groupBy("country_code").agg(*score_aggs, F.avg(test_err).alias("test_mape"))
    scores = F.array(*[F.col(f"s{k}") for k in range(1, max_lag + 1)])
    g = g.withColumn("_scores", scores)
    mean = F.aggregate("_scores", F.lit(0.0), lambda a, x: a + x) / F.lit(float(max_lag))
    g = g.withColumn("score_mean", mean)
    var = F.aggregate("_scores", F.lit(0.0),
                      lambda a, x: a + (x - F.col("score_mean")) * (x - F.col("score_mean"))) / F.lit(float(max_lag))
    return g.select("country_code", "score_mean", F.sqrt(var).alias("score_sd"),
                    F.try_divide(F.sqrt(var), F.col("score_mean")).alias("score_cv"), "test_mape")


def naive_predictions(split: DataFrame, target: str = "usage") -> DataFrame:
    """Three naive predictors per test row: last value, value a week back, last-week mean.

    Long format: country_code, ds, model, yhat.
    """
    rows = eligible(split, TEST_SIZE + 7)
    w = by_country()
    rows = (rows.withColumn("m1", F.lag(target, 1).over(w))
            .withColumn("m2", F.lag(target, 7).over(w))
            .withColumn("m3", F.avg(target).over(w.rowsBetween(-7, -1))))
    test = rows.filter(F.col("split") == "test")
    return test.select("country_code", "ds", F.explode(F.array(
        *[F.struct(F.lit(m).alias("model"), F.col(m).alias("yhat")) for m in ("m1", "m2", "m3")])).alias("p")) \
        .select("country_code", "ds", "p.model", "p.yhat")


def blend_forecasts(predictions: DataFrame, models: list[str],
                    priors: dict[str, tuple[float, ...]] = BLEND_PRIORS,
                    keys: tuple[str, ...] = ("country_code",)) -> DataFrame:
    """Blend model predictions per date, weighting by prior x typicality.

    ``predictions``: keys..., ds, model, yhat.  A model's weight on a date is its
    prior times the normal density of its prediction under the mean and
    population deviation of its own predictions (density 1 when they are
    constant).  All-zero weights fall back to the priors.
    """
    k = list(keys)
    st = predictions.groupBy(*k, "model").agg(F.avg("yhat").alias("_mu"), F.stddev_pop("yhat").alias("_sd"))
    p = predictions.join(st, [*k, "model"])
    p = p.withColumn("_dens", normal_density(F.col("yhat"), F.col("_mu"), F.col("_sd")))
    blends = []
    for name, pri in priors.items():
        prior = F.lit(0.0)
        for m, v in zip(models, pri):
            prior = F.when(F.col("model") == m, F.lit(float(v))).otherwise(prior)
        blends.append(F.struct(F.lit(name).alias("blend"), prior.alias("prior")))
    p = p.withColumn("_b", F.explode(F.array(*blends))).select("*", "_b.blend", "_b.prior")
    w = (p.withColumn("_w", F.col("prior") * F.col("_dens"))
         .groupBy(*k, "ds", "blend")
         .agg(F.sum(F.col("_w") * F.col("yhat")).alias("_num"), F.sum("_w").alias("_den"),
              F.sum(F.col("prior") * F.col("yhat")).alias("_pnum"), F.sum("prior").alias("_pden")))
    pred = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).otherwise(F.col("_pnum") / F.col("_pden"))
    return w.select(*k, "ds", "blend", pred.alias("prediction"))


def choose_blend(blends: DataFrame, actuals: DataFrame, target: str = "usage",
                 keys: tuple[str, ...] = ("country_code",)) -> DataFrame:
    """Per key, the blend whose holdout total is relatively closer to the actual total.

    ``actuals``: keys..., ds, actual.  For the peak target the first blend is
    always chosen.
    """
    k = list(keys)
    tot_a = actuals.groupBy(*k).agg(F.sum("actual").alias("_act"))
    tot = (blends.join(actuals.select(*k, "ds"), [*k, "ds"], "left_semi")
           .groupBy(*k).agg(*[F.sum(F.when(F.col("blend") == b, F.col("prediction"))).alias(f"_{b}")
                              for b in ("a", "b")]))
    j = tot.join(tot_a, k)

    def err(b: str) -> Column:
        return F.try_divide(F.abs(F.col("_act") - F.col(f"_{b}")), F.col(f"_{b}"))

    j = j.withColumn("error_a", err("a")).withColumn("error_b", err("b"))
    pick_a = (F.col("error_a") <= F.col("error_b")) | F.col("error_a").isNull() | F.col("error_b").isNull()
    chosen = F.lit("a") if target == "peak" else F.when(pick_a, "a").otherwise("b")
    return j.select(*k, "error_a", "error_b", chosen.alias("chosen"))


def accuracy_summary(forecast: DataFrame) -> DataFrame:
    """Per country and target: holdout errors and volume of the dates ahead.

    ``forecast``: country_code, target, ds, split ('test' or 'future'), actual,
    prediction.  total_error_pct compares the holdout's totals, mean_error_pct
    averages the dates with an actual other than 0, and within_10_pct is the
    share of these dates whose prediction is off by a tenth at most.
    """
    test, a, p = F.col("split") == "test", F.col("actual"), F.col("prediction")
    off = F.when(test & (a != 0), F.abs(p - a) / F.abs(a))
    actual, predicted = F.sum(F.when(test, a)), F.sum(F.when(test, p))
    ahead = F.when(F.col("split") == "future", p)
    return forecast.groupBy("country_code", "target").agg(
        (F.try_divide(F.abs(actual - predicted), predicted) * 100).alias("total_error_pct"),
        (F.avg(off) * 100).alias("mean_error_pct"),
        F.avg((off <= 0.1).cast("double")).alias("within_10_pct"),
        F.sum(ahead).alias("horizon_total"), F.max(ahead).alias("horizon_max"))


def forecast_report(forecast: DataFrame, keys: tuple[str, ...] = ("country_code",)) -> DataFrame:
    """Per date: relative error (a fraction) and bands at 0.9, 1.1 and 1.2 x actual.

    ``forecast``: keys..., ds, actual, prediction.
    """
    a = F.col("actual")
    rel = F.when(a != 0, F.try_divide(F.col("prediction") - a, a))
    return forecast.select(*keys, "ds", "actual", "prediction", rel.alias("relative_error"),
                           (a * 0.9).alias("band_down_10"), (a * 1.1).alias("band_up_10"),
                           (a * 1.2).alias("band_up_20"))


def demand_report(forecast: DataFrame, last_n: int = 30) -> DataFrame:
    """Every row of a forecast with its error and bands, and the totals of its country and target.

    ``forecast``: country_code, target, ds, split ('test' or 'future'), actual,
    prediction.  total_error_pct compares the totals of the test days, horizon_max is
    the largest prediction ahead and last_30_sum the sum of the last ``last_n`` ones.
    """
    keys = ["country_code", "target"]
    a, p = F.col("actual"), F.col("prediction")
    test, ahead = F.col("split") == "test", F.col("split") == "future"
    place = F.row_number().over(Window.partitionBy(*keys, "split").orderBy(F.desc("ds")))
    actual, predicted = F.sum(F.when(test, a)), F.sum(F.when(test, p))
    totals = forecast.withColumn("_place", place).groupBy(*keys).agg(
        F.try_divide(100 * F.abs(actual - predicted), predicted).alias("total_error_pct"),
        F.max(F.when(ahead, p)).alias("horizon_max"),
        F.sum(F.when(ahead & (F.col("_place") <= last_n), p)).alias("last_30_sum"))
    rows = forecast_report(forecast, (*keys, "split"))
    return rows.join(totals, keys).select(
        *keys, "ds", "split", *[c for c in rows.columns if c not in (*keys, "ds", "split")],
        "total_error_pct", "horizon_max", "last_30_sum")


def shifted_test_errors(predictions: DataFrame, rows: DataFrame) -> DataFrame:
    """Percentage error of each test day's prediction against the next test day's value.

    ``predictions``: series, model, ds, prediction; ``rows``: series, ds, split, y.  The
    last test day has no next one; days followed by a value of 0 do not count.
    """
    following = F.lead("y").over(Window.partitionBy("series").orderBy("ds"))
    after = rows.where("split = 'test'").select("series", "ds", following.alias("after"))
    off = F.abs(F.try_divide(F.col("prediction"), F.col("after")) - 1)
    return predictions.join(after, ["series", "ds"]).groupBy("series", "model").agg(F.avg(off).alias("test_mape"))


def tuning_summary(errors: DataFrame, best: DataFrame, tested: DataFrame) -> DataFrame:
    """Mean, population deviation and their ratio over all settings, beside the best one and its test error."""
    mean, spread = F.avg("error"), F.stddev_pop("error")
    over_all = errors.groupBy("series", "model").agg(mean.alias("score_mean"), spread.alias("score_sd"),
                                                     F.try_divide(spread, mean).alias("score_cv"))
    return over_all.join(best, ["series", "model"]).join(tested, ["series", "model"], "left")


def weekly_naive_holdout(split: DataFrame, target: str = "usage") -> DataFrame:
    """Test rows with a same-weekday naive prediction (the value 7 rows earlier)."""
    rows = eligible(split, TEST_SIZE + 7).withColumn("prediction", F.lag(target, 7).over(by_country()))
    return rows.filter(F.col("split") == "test").select("country_code", "ds", F.col(target).alias("actual"),
                                                        "prediction")


def forecast_summary(holdout: DataFrame, horizon: DataFrame, last_n: int = 30) -> DataFrame:
    """Per country: holdout total error in percent, horizon maximum, sum of the
    horizon's last ``last_n`` predictions.

    ``holdout``: country_code, ds, actual, prediction; ``horizon``: country_code,
    h (1-based step), prediction.
    """
    hs = holdout.groupBy("country_code").agg(F.sum("actual").alias("_a"), F.sum("prediction").alias("_p"))
    n = horizon.groupBy("country_code").agg(F.max("h").alias("_h"))
    hz = (horizon.join(n, "country_code")
          .groupBy("country_code").agg(
              F.max("prediction").alias("horizon_max"),
              F.sum(F.when(F.col("h") > F.col("_h") - last_n, F.col("prediction"))).alias("last_30_sum")))
    pct = F.when(F.col("_p") != 0, F.lit(100.0) * F.abs(F.col("_a") - F.col("_p")) / F.col("_p"))
    return hs.join(hz, "country_code", "left").select("country_code", pct.alias("total_error_pct"),
                                                      "horizon_max", "last_30_sum")


def repeat_last_week(split: DataFrame, target: str = "usage", horizon: int = HORIZON) -> DataFrame:
    """Stand-in horizon: the last seven test days repeated ``horizon`` steps ahead."""
    rows = eligible(split, TEST_SIZE + 7).filter(F.col("split") == "test")
    rows = rows.withColumn("_t", F.row_number().over(by_country()))
    steps = rows.select("country_code").distinct().withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.withColumn("_t", F.lit(TEST_SIZE - 7) + F.pmod(F.col("h") - 1, F.lit(7)) + 1)
    return steps.join(rows.select("country_code", "_t", F.col(target).alias("prediction")),
                      ["country_code", "_t"]).select("country_code", "h", "prediction")


RUN_KEYS = ["country_code", "target", "run_date"]


def latest_attempts(runs: DataFrame) -> DataFrame:
    """Logged forecast rows of each run's last attempt; an attempt replaces earlier ones whole."""
    newest = F.max("written_at").over(Window.partitionBy(*RUN_KEYS))
    return runs.withColumn("_newest", newest).filter("written_at = _newest").drop("_newest").distinct()


def run_errors(attempts: DataFrame) -> DataFrame:
    """Holdout error and bias of each forecast run, in percent of what it predicted.

    Test days without an actual or a prediction are left out; a run without any
    other has no row.  Both figures are NULL when the predictions sum to 0.
    """
    scored = attempts.filter("split = 'test' and actual is not null and prediction is not null")
    sums = scored.groupBy(*RUN_KEYS).agg(F.count("*").alias("test_days"), F.sum("actual").alias("actual"),
                                         F.sum("prediction").alias("prediction"))
    bias = F.try_divide(100 * (F.col("prediction") - F.col("actual")), F.col("prediction"))
    size = F.try_divide(100 * F.abs(F.col("prediction") - F.col("actual")), F.col("prediction"))
    return sums.select(*RUN_KEYS, "test_days", size.alias("total_error_pct"), bias.alias("bias_pct"))


def with_previous_error(errors: DataFrame) -> DataFrame:
    """Add the error of the same country's and target's run before."""
    w = Window.partitionBy("country_code", "target").orderBy("run_date")
    return errors.withColumn("previous_error_pct", F.lag("total_error_pct").over(w))


def expected_demand(attempts: DataFrame, days: int = 30) -> DataFrame:
    """Usage (forecast_gb) that each country's latest run expects over its last ``days`` forecast days.

    Days without a prediction add nothing; a country without any other has NULL.
    """
    usage = attempts.filter("target = 'usage'")
    latest = usage.groupBy("country_code").agg(F.max("run_date").alias("run_date"))
    future = usage.join(latest, ["country_code", "run_date"], "left_semi").filter("split = 'future'")
    place = F.dense_rank().over(Window.partitionBy("country_code").orderBy(F.desc("ds")))
    return (future.withColumn("place", place).filter(F.col("place") <= days)
            .groupBy("country_code").agg(F.sum("prediction").alias("forecast_gb")))


def horizon_errors(attempts: DataFrame, series: DataFrame) -> DataFrame:
    """Error of forecasts of future days by how many weeks ahead of the run they lay.

    ``series`` holds the demand that followed.  Days without demand are left out;
    a day that several runs forecast counts once for each.
    """
    known = series.select("country_code", "ds", F.explode(F.create_map(
        *[c for t in TARGETS for c in (F.lit(t), F.col(t))])).alias("target", "demand")).filter("demand is not null")
    ahead = F.datediff("ds", "run_date")
    future = (attempts.filter("split = 'future' and prediction is not null and ds >= run_date")
              .select("country_code", "target", "ds", "prediction", (F.floor(ahead / 7) + 1).cast("int").alias("lead_week")))
    miss = F.abs(F.col("prediction") - F.col("demand"))
    sums = (future.join(known, ["country_code", "target", "ds"]).groupBy("country_code", "target", "lead_week")
            .agg(F.count("*").alias("forecasts"), F.sum("demand").alias("demand"),
                 F.sum("prediction").alias("prediction"), F.avg(F.try_divide(miss, F.col("demand"))).alias("mape")))
    size = F.try_divide(100 * F.abs(F.col("demand") - F.col("prediction")), F.col("prediction"))
    return sums.select("country_code", "target", "lead_week", "forecasts", size.alias("total_error_pct"), "mape")
