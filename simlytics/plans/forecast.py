"""Demand forecasting jobs: every country (and both targets) in one job.

A *series* is one (country, target) pair; its key is the JSON array of the two,
which keeps any country code intact.  Relational stages are windows keyed by
country; model stages are ``applyInPandas`` fits, a group each per series (and fold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlytics.operators import forecast as FC
from simlytics.operators import forests as RF
from simlytics.operators import models as M
from simlytics.plans.usage import stage
from simlytics.plans.workspace import folder_exists, materialize, state_versions, table_dir
from simlytics.sources.tables import Tables

FUTURE_COLUMNS = ["usage_prev", "active_sims", "new_sims", "avg_price", "promo"]
MIN_FORECAST_ROWS = 400
MODELS = [*RF.MODELS, "sarima"]


def series_key(*cols) -> F.Column:
    return F.to_json(F.array(*cols))


def series_parts(key: str = "series") -> list[F.Column]:
    parts = F.from_json(F.col(key), "array<string>")
    return [parts[0].alias("country_code"), parts[1].alias("target")]


class ForecastRun:
    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 7):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.seed = seed

    @stage
    def series(self) -> DataFrame:
        return FC.demand_series(self.t.daily_demand)

    def lagged(self, target: str = "usage") -> DataFrame:
        return FC.lag_features(self.series(), target)

    def split(self, target: str = "usage") -> DataFrame:
        return FC.holdout_split(self.lagged(target))

    def rows(self, targets: list[str], min_rows: int = 1, horizon: int = FC.HORIZON) -> DataFrame:
        """Long rows (series, ds, y, split, covariates) with 'future' rows after each series' last day."""
        parts = []
        for tg in targets:
            s = FC.eligible(self.split(tg), min_rows)
            parts.append(s.select(series_key(F.col("country_code"), F.lit(tg)).alias("series"), "ds",
                                  F.col(tg).alias("y"), "split", F.col(f"{tg}_prev").alias("previous"),
                                  "active_sims", "new_sims", "avg_price", "promo"))
        hist = parts[0]
        for p in parts[1:]:
            hist = hist.unionByName(p)
        last = hist.groupBy("series").agg(F.max("ds").alias("_last"))
        fut = last.select("series", F.explode(F.sequence(F.date_add("_last", 1),
                                                          F.date_add("_last", horizon))).alias("ds"),
                          F.lit(None).cast("double").alias("y"), F.lit("future").alias("split"))
        return hist.unionByName(fut, allowMissingColumns=True)

    def model_rows(self, targets: list[str], min_rows: int, hide_covariates: bool = True) -> DataFrame:
        """Long rows with seasonal components, written once: every model reads them.

        Covariates of the dates to forecast are their last known level, or as they
        turned out if not ``hide_covariates``."""
        rows = self.rows(targets, min_rows)
        comp = M.seasonal_components(rows)
        if hide_covariates:
            rows = FC.hide_unseen_covariates(rows, M.COVARIATES)
        return materialize(rows.join(comp, ["series", "ds"]), "forecast_rows")


def elimination_steps(rows: DataFrame) -> DataFrame:
    """Backward elimination over the covariates and components of model rows."""
    dated = rows.select("*", F.year("ds").alias("year"), F.month("ds").alias("month"),
                        F.dayofmonth("ds").alias("day"))
    return M.select_features(dated, [*M.COVARIATES, *M.COMPONENTS])


def forest_inputs(rows: DataFrame) -> DataFrame:
    """Rows with each series' selected features, written once for all forests."""
    chosen = elimination_steps(rows).filter("chosen").select("series", "features")
    return materialize(M.forest_rows(rows, chosen), "forest_rows")


def _with_actuals(pred: DataFrame, rows: DataFrame) -> DataFrame:
    j = pred.join(rows.select("series", "ds", "split", F.col("y").alias("actual")), ["series", "ds"])
    return j.select(*series_parts(), "ds", "split", "actual", F.col("yhat").alias("prediction"))


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand as one dated series per country."""
    return ForecastRun(spark, data_dir).series()


def lag_features(spark: SparkSession, data_dir: str, target: str = "usage") -> DataFrame:
    """Previous observation of the target added; incomplete rows dropped."""
    return ForecastRun(spark, data_dir).lagged(target)


def holdout_split(spark: SparkSession, data_dir: str, target: str = "usage") -> DataFrame:
    """Each country's last thirty observations marked as the test set."""
    return ForecastRun(spark, data_dir).split(target).select("country_code", "ds", "split")


def future_features(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Sixty future dates per country with covariates drawn around their recent level."""
    f = FC.future_features(ForecastRun(spark, data_dir).lagged("usage"), "usage", seed=seed)
    return f.select("country_code", "ds", "year", "month", "day", *FUTURE_COLUMNS)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive-model score summary and shifted test error per country."""
    return FC.naive_model_scores(ForecastRun(spark, data_dir).split("usage"))


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blends 'a' and 'b' of three naive predictors on each country's test dates."""
    preds = FC.naive_predictions(ForecastRun(spark, data_dir).split("usage"))
    return FC.blend_forecasts(preds, ["m1", "m2", "m3"])


def choose_blend(spark: SparkSession, data_dir: str, target: str = "usage") -> DataFrame:
    """Per country, the naive blend whose holdout total is closer to the actual total."""
    split = ForecastRun(spark, data_dir).split(target)
    blends = FC.blend_forecasts(FC.naive_predictions(split, target), ["m1", "m2", "m3"])
    actuals = split.filter(F.col("split") == "test").select("country_code", "ds", F.col(target).alias("actual"))
    return FC.choose_blend(blends, actuals, target)


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date comparison of a weekly-naive holdout forecast with actuals."""
    return FC.forecast_report(FC.weekly_naive_holdout(ForecastRun(spark, data_dir).split("usage")))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error, horizon maximum and last-30-day volume per country."""
    split = ForecastRun(spark, data_dir).split("usage")
    return FC.forecast_summary(FC.weekly_naive_holdout(split), FC.repeat_last_week(split))


def seasonal_features(spark: SparkSession, data_dir: str, target: str = "usage") -> DataFrame:
    """Per-country trend, weekly and yearly components fitted on training days."""
    rows = ForecastRun(spark, data_dir).rows([target])
    comp = M.seasonal_components(rows)
    out = comp.join(rows.select("series", "ds", "split"), ["series", "ds"])
    return out.select(*series_parts(), "ds", "split", "trend", "weekly", "yearly", "additive",
                      "multiplicative")


def select_features(spark: SparkSession, data_dir: str, target: str = "usage") -> DataFrame:
    """Per-country backward feature elimination by cross-validated error."""
    steps = elimination_steps(ForecastRun(spark, data_dir).model_rows([target], 1))
    return steps.select(*series_parts(), "step", "features", "cv_mae", "chosen")


def _forest(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    rows = ForecastRun(spark, data_dir).model_rows(["usage"], 1)
    inputs = forest_inputs(rows)
    settings = RF.best_settings(RF.tuning_errors(inputs, [model]))
    return _with_actuals(_rounded(RF.forest_predictions(inputs, settings)), rows)


def _rounded(predictions: DataFrame) -> DataFrame:
    return predictions.select("series", "model", "ds", F.bround("prediction", 0).alias("yhat"))


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest forecast of every country's holdout and next sixty days."""
    return _forest(spark, data_dir, "forest")


def subsampled_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row- and column-subsampled forest forecast of the same dates."""
    return _forest(spark, data_dir, "subsampled_forest")


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecast per country over the holdout and horizon dates."""
    rows = ForecastRun(spark, data_dir).rows(["usage"])
    return _with_actuals(M.sarima_forecast(rows), rows)


def tuned_model_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How well both forests do per country and target, over all settings and on the test days.

    The scores table at ``path`` is replaced by this run's rows.
    """
    path = path or table_dir(spark, data_dir, "model_scores")
    inputs = forest_inputs(ForecastRun(spark, data_dir).model_rows(FC.TARGETS, MIN_FORECAST_ROWS, hide_covariates=False))
    errors = materialize(RF.tuning_errors(inputs), "tuning")
    best = RF.best_settings(errors)
    tested = FC.shifted_test_errors(RF.forest_predictions(inputs.where("split != 'future'"), best), inputs)
    FC.tuning_summary(errors, best, tested).select(
        *series_parts(), "model", "score_mean", "score_sd", "score_cv", F.col("error").alias("best_score"),
        F.col("num_trees").alias("best_trees"), F.col("max_depth").alias("best_depth"), "test_mape",
    ).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def demand_forecast(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole job: usage and peak forecasts for every country with enough history.

    Two forests and a seasonal ARIMA are fitted on training rows only, blended
    per date with two sets of priors, and the blend with the smaller holdout
    total error is kept per series (always the first blend for peak).  The
    forecast table is replaced by this run's rows, and so is the table of tuning
    errors beside it (``<path>_tuning``).
    """
    path = path or table_dir(spark, data_dir, "forecast")
    run = ForecastRun(spark, data_dir)
    rows = run.model_rows(FC.TARGETS, MIN_FORECAST_ROWS)
    inputs = forest_inputs(rows)
    RF.tuning_errors(inputs).coalesce(1).write.mode("overwrite").parquet(f"{path}_tuning")
    settings = RF.best_settings(spark.read.parquet(f"{path}_tuning"))
    preds = _rounded(RF.forest_predictions(inputs, settings)).unionByName(
        M.sarima_forecast(rows).withColumn("model", F.lit("sarima")))
    preds = materialize(preds, "forecast_predictions")
    blends = FC.blend_forecasts(preds, MODELS, keys=("series",))
    actuals = rows.filter(F.col("split") == "test").select("series", "ds", F.col("y").alias("actual"))
    usage_key = F.from_json(F.col("series"), "array<string>")[1] == "usage"
    chosen = (FC.choose_blend(blends, actuals, "usage", keys=("series",))
              .withColumn("chosen", F.when(usage_key, F.col("chosen")).otherwise(F.lit("a"))))
    best = blends.join(chosen.select("series", "chosen"), "series").filter(F.col("blend") == F.col("chosen"))
    p = F.col("prediction")
    finite = p.isNotNull() & ~F.isnan(p) & (F.abs(p) < F.lit(float("inf")))
    out = (best.join(rows.select("series", "ds", "split", F.col("y").alias("actual")), ["series", "ds"])
           .select(*series_parts(), "ds", "split", "actual",
                   F.when(finite, F.greatest(p, F.lit(0.0))).alias("prediction")))
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def written_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast table of the last ``demand_forecast`` over this source."""
    path = table_dir(spark, data_dir, "forecast")
    if not folder_exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"no forecast of {data_dir} has been written yet; run demand_forecast first")
    return spark.read.parquet(path)


def demand_forecast_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The written forecast per date: errors, bands around actuals, and each country's totals.

    The report table at ``path`` is replaced by this run's rows.
    """
    path = path or table_dir(spark, data_dir, "forecast_report")
    FC.demand_report(written_forecast(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def demand_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the written forecast met each country's holdout, and what it expects next."""
    return FC.accuracy_summary(written_forecast(spark, data_dir))


def forecast_accuracy_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Holdout error of every logged forecast run, kept over time to see whether the ensemble drifts.

    Runs in the log replace their rows of the history table; runs that have left
    the log stay in it.
    """
    path = path or table_dir(spark, data_dir, "forecast_errors")
    attempts = FC.latest_attempts(Tables(spark, data_dir).forecast_runs)
    errors = FC.run_errors(attempts)
    current, following = state_versions(spark, path)
    if current:
        logged = attempts.select(*FC.RUN_KEYS).distinct()
        errors = errors.unionByName(spark.read.parquet(current).join(logged, FC.RUN_KEYS, "left_anti"))
    errors.write.mode("overwrite").parquet(following)
    return FC.with_previous_error(spark.read.parquet(following))


def forecast_horizon_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How logged forecasts held up against the demand that followed, by weeks ahead."""
    t = Tables(spark, data_dir)
    return FC.horizon_errors(FC.latest_attempts(t.forecast_runs), FC.demand_series(t.daily_demand))


# Reference SQL (DuckDB, tables registered as views under their names).
LATEST_ATTEMPTS_SQL = """
SELECT DISTINCT r.* FROM forecast_runs r
JOIN (SELECT country_code, target, run_date, max(written_at) AS written_at
      FROM forecast_runs GROUP BY ALL) m USING (country_code, target, run_date, written_at)
"""

FORECAST_ACCURACY_HISTORY_SQL = f"""
WITH s AS (
    SELECT country_code, target, run_date, count(*) AS test_days, sum(actual) AS a, sum(prediction) AS p
    FROM ({LATEST_ATTEMPTS_SQL}) l
    WHERE split = 'test' AND actual IS NOT NULL AND prediction IS NOT NULL
    GROUP BY country_code, target, run_date),
e AS (SELECT country_code, target, run_date, test_days, 100 * abs(a - p) / nullif(p, 0) AS total_error_pct,
             100 * (p - a) / nullif(p, 0) AS bias_pct FROM s)
SELECT *, lag(total_error_pct) OVER (PARTITION BY country_code, target ORDER BY run_date) AS previous_error_pct
FROM e
"""

DEMAND_SERIES_SQL = """
SELECT country_code, make_date(year, month, day) AS ds,
       avg(usage) AS usage, avg(peak) AS peak, avg(active_sims) AS active_sims,
       avg(new_sims) AS new_sims, avg(avg_price) AS avg_price, avg(CAST(promo AS DOUBLE)) AS promo
FROM daily_demand
GROUP BY country_code, make_date(year, month, day)
"""

LAG_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT *, lag(usage) OVER (PARTITION BY country_code ORDER BY ds) AS usage_prev
    FROM ({DEMAND_SERIES_SQL}) s) l
WHERE country_code IS NOT NULL AND ds IS NOT NULL AND usage IS NOT NULL AND peak IS NOT NULL
  AND active_sims IS NOT NULL AND new_sims IS NOT NULL AND avg_price IS NOT NULL
  AND promo IS NOT NULL AND usage_prev IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT country_code, ds,
       CASE WHEN row_number() OVER (PARTITION BY country_code ORDER BY ds DESC) <= 30
            THEN 'test' ELSE 'train' END AS split
FROM ({LAG_FEATURES_SQL}) l
"""

FORECAST_HORIZON_CHECK_SQL = f"""
WITH d AS (
    SELECT country_code, ds, 'usage' AS target, usage AS a FROM ({DEMAND_SERIES_SQL}) s
    UNION ALL
    SELECT country_code, ds, 'peak', peak FROM ({DEMAND_SERIES_SQL}) s)
SELECT f.country_code, f.target, CAST((f.ds - f.run_date) // 7 + 1 AS INTEGER) AS lead_week,
       count(*) AS forecasts, 100 * abs(sum(d.a) - sum(f.prediction)) / nullif(sum(f.prediction), 0) AS total_error_pct,
       avg(abs(f.prediction - d.a) / nullif(d.a, 0)) AS mape
FROM ({LATEST_ATTEMPTS_SQL}) f
JOIN d ON d.country_code = f.country_code AND d.target = f.target AND d.ds = f.ds AND d.a IS NOT NULL
WHERE f.split = 'future' AND f.prediction IS NOT NULL AND f.ds >= f.run_date
GROUP BY 1, 2, 3
"""
