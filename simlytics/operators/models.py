"""Forecast models fitted for every series in one job.

* ``seasonal_components``: per series, a ridge fit of a piecewise-linear trend
  plus weekly (order 3) and yearly (order 10) Fourier terms on training rows,
  evaluated on every row (Taylor and Letham, 2018, additive form).  Yearly
  terms need two years of history and are 0 otherwise.
* ``sarima_forecast``: per series, ARIMA(p,d,q)(0,1,Q)_s: d (0 with drift, or 1)
  chosen on a validation window, (p, q, Q) by AIC over 0..3 and Q in {0, 1},
  estimated by the Hannan-Rissanen regression and forecast recursively
  (Hyndman and Khandakar, 2008 order search, simplified).
* ``select_features``: per series, backward elimination by the importance that
  regression forests (``operators/forests.py``) give each feature.

Per-series work runs in ``applyInPandas``: a series is one country's daily
history (bounded by its number of days), so each group is small whatever the
number of countries, and Spark spreads the groups over executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simlytics.functions.executors import ship_package, spread
from simlytics.operators.forests import TASKS_PER_CORE, grow, read

WEEKLY_ORDER = 3
YEARLY_ORDER = 10
CHANGEPOINTS = 10
SEASONAL_PERIOD = 7
#: Variance of a day's change in level and in seasonal effect, relative to the noise around them.
LEVEL_MOVES, SEASON_MOVES = 0.1, 0.001

COMPONENT_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("ds", T.DateType()),
    T.StructField("trend", T.DoubleType()), T.StructField("weekly", T.DoubleType()),
    T.StructField("yearly", T.DoubleType()), T.StructField("additive", T.DoubleType()),
    T.StructField("multiplicative", T.DoubleType())])

FORECAST_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("ds", T.DateType()),
    T.StructField("yhat", T.DoubleType())])


# ---------------------------------------------------------------------------
# per-series helpers (run inside tasks on pandas frames of one series)
# ---------------------------------------------------------------------------

def _fourier(t: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2 * np.pi * np.outer(t, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(x), np.cos(x)])


def seasonal_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Trend, weekly and yearly components of one series (columns series, ds, y, split)."""
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"])
    train = (pdf["split"] == "train").to_numpy() & pdf["y"].notna().to_numpy()
    t = (ds - ds[train].min()).dt.days.to_numpy(dtype=float) if train.any() else np.zeros(len(pdf))
    span = t[train].max() if train.any() else 0.0
    scale = span if span > 0 else 1.0
    tn = t / scale
    cps = np.linspace(0, 0.8, CHANGEPOINTS + 1)[1:]
    trend_x = np.column_stack([np.ones_like(tn), tn] + [np.maximum(0.0, tn - c) for c in cps])
    weekly_x = _fourier(t, 7.0, WEEKLY_ORDER)
    yearly_x = _fourier(t, 365.25, YEARLY_ORDER) if span >= 730 else np.zeros((len(t), 2 * YEARLY_ORDER))
    x = np.hstack([trend_x, weekly_x, yearly_x])
    out = pd.DataFrame({"series": pdf["series"].to_numpy(), "ds": pdf["ds"].to_numpy()})
    if train.sum() < 3:
        for c in ["trend", "weekly", "yearly", "additive", "multiplicative"]:
            out[c] = 0.0
        return out
    y = pdf["y"].to_numpy(dtype=float)[train]
    level = np.mean(np.abs(y)) or 1.0
    penalty = np.ones(x.shape[1])
    penalty[:2] = 0.0
    xt = x[train]
    beta = np.linalg.solve(xt.T @ xt + 1e-2 * len(y) * np.diag(penalty) / 100 + 1e-9 * np.eye(x.shape[1]),
                           xt.T @ (y / level)) * level
    k1, k2 = trend_x.shape[1], trend_x.shape[1] + weekly_x.shape[1]
    out["trend"] = trend_x @ beta[:k1]
    out["weekly"] = weekly_x @ beta[k1:k2]
    out["yearly"] = yearly_x @ beta[k2:]
    out["additive"] = out["trend"] + out["weekly"] + out["yearly"]
    out["multiplicative"] = 0.0
    return out


def _lagged(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - i:len(x) - i] for i in range(1, lags + 1)]) if lags else \
        np.empty((len(x) - start, 0))


def _hannan_rissanen(w: np.ndarray, p: int, q: int, sq: int, period: int, long_ar: int, start: int):
    """Regress w on its p lags, q lags of long-AR residuals and, when ``sq``,
    the residual one season back (seasonal MA(1))."""
    n = len(w)
    e = np.zeros(n)
    if q > 0 or sq:
        xa = _lagged(w, long_ar, long_ar)
        phi, *_ = np.linalg.lstsq(xa, w[long_ar:], rcond=None)
        e[long_ar:] = w[long_ar:] - xa @ phi
    parts = [_lagged(w, p, start), _lagged(e, q, start)]
    if sq:
        parts.append(e[start - period:n - period].reshape(-1, 1))
    x = np.hstack(parts)
    target = w[start:]
    if x.shape[1]:
        beta, *_ = np.linalg.lstsq(x, target, rcond=None)
        resid = target - x @ beta
    else:
        beta, resid = np.zeros(0), target
    sigma2 = max(float(np.mean(resid ** 2)), 1e-12)
    aic = len(target) * np.log(sigma2) + 2 * (p + q + sq)
    return beta, aic, e


def _arima_forecast(y: np.ndarray, steps: int, period: int, max_order: int, d: int) -> np.ndarray:
    """ARIMA(p,d,q)(0,1,Q)_period fitted to ``y`` and run ``steps`` ahead; with
    d = 0 the seasonal differences keep their mean (a drift per season)."""
    n = len(y)
    long_ar = min(3 * period, max(1, n // 10))
    start = long_ar + max(max_order, period)
    if d:
        w = y[period + 1:] - y[period:-1] - y[1:-period] + y[:-period - 1]
        drift = 0.0
    else:
        w = y[period:] - y[:-period]
        drift = float(np.mean(w))
        w = w - drift
    best = None
    for p in range(max_order + 1):
        for q in range(max_order + 1):
            for sq in (0, 1):
                beta, aic, e = _hannan_rissanen(w, p, q, sq, period, long_ar, start)
                if best is None or aic < best[1]:
                    best = (p, q, sq, beta, e, aic)
    p, q, sq, beta, e, _ = best
    wf, ef = list(w), list(e)
    yf = list(y)
    for _ in range(steps):
        ar = sum(beta[i] * wf[-1 - i] for i in range(p))
        ma = sum(beta[p + j] * ef[-1 - j] for j in range(q))
        if sq:
            ma += beta[p + q] * ef[-period]
        wn = ar + ma
        wf.append(wn)
        ef.append(0.0)
        if d:
            yf.append(wn + yf[-1] + yf[-period] - yf[-period - 1])
        else:
            yf.append(wn + drift + yf[-period])
    return np.array(yf[n:], dtype=float)


def sarima_path(y: np.ndarray, steps: int, period: int = SEASONAL_PERIOD, max_order: int = 3) -> np.ndarray:
    """Forecast ``steps`` values after ``y`` with a seasonal ARIMA.

    The non-seasonal differencing order d (0 with drift, or 1) is chosen by
    the mean absolute error of forecasting the last ``min(steps, 4 x period)``
    values from the rows before them; the ARMA orders by AIC.  Short series
    repeat their last week.
    """
    n = len(y)
    need = 3 * period + max(max_order, period) + period + 12
    if n < need:
        base = y[-7:] if n >= 7 else y[-1:] if n else np.zeros(1)
        return np.array([base[i % len(base)] for i in range(steps)], dtype=float)
    d = 1
    v = min(max(steps, 1), 4 * period)
    if n - v >= need:
        errs = [np.mean(np.abs(_arima_forecast(y[:-v], v, period, max_order, k) - y[-v:])) for k in (0, 1)]
        d = int(np.argmin(errs))
    return _arima_forecast(y, steps, period, max_order, d)


def fill_missing_days(y: np.ndarray, period: int = SEASONAL_PERIOD) -> np.ndarray:
    """``y`` with its NaN values estimated from the days before and after them.

    A Kalman filter follows a slowly moving level and seasonal pattern, and passes
    over days without a value; a smoother then brings back what later days tell.
    """
    known = np.isfinite(y)
    if known.all() or not known.any():
        return y
    centre, scale = y[known].mean(), y[known].std() or 1.0
    size = period  # the level and the last period - 1 seasonal effects
    step = np.zeros((size, size))
    step[0, 0], step[1, 1:] = 1, -1
    step[2:, 1:-1] = np.eye(size - 2)
    moves = np.diag([LEVEL_MOVES, SEASON_MOVES] + [0.0] * (size - 2))
    seen = np.array([1.0, 1.0] + [0.0] * (size - 2))
    state, spread_of = np.zeros(size), np.eye(size) * 10
    ahead, now = [], []
    for value in (y - centre) / scale:
        state, spread_of = step @ state, step @ spread_of @ step.T + moves
        ahead.append((state, spread_of))
        if np.isfinite(value):
            gain = spread_of @ seen / (seen @ spread_of @ seen + 1)
            state = state + gain * (value - seen @ state)
            spread_of = spread_of - np.outer(gain, seen @ spread_of)
        now.append((state, spread_of))
    out = y.copy()
    for t in reversed(range(len(y))):
        if t < len(y) - 1:
            back = now[t][1] @ step.T @ np.linalg.pinv(ahead[t + 1][1])
            state = now[t][0] + back @ (state - ahead[t + 1][0])
        if not known[t]:
            out[t] = centre + scale * (seen @ state)
    return out


def sarima_series(pdf: pd.DataFrame, period: int = SEASONAL_PERIOD) -> pd.DataFrame:
    """Forecast the test and future rows of one series from its training rows.

    Days missing between them are filled first, so that each weekday keeps its place.
    """
    pdf = pdf.sort_values("ds")
    days = (pd.to_datetime(pdf["ds"]) - pd.to_datetime(pdf["ds"]).min()).dt.days.to_numpy()
    train = ((pdf["split"] == "train") & pdf["y"].notna()).to_numpy()
    ahead = (pdf["split"] != "train").to_numpy()
    y, path = np.zeros(0), np.zeros(len(pdf))
    if train.any():
        first, last = days[train].min(), days[train].max()
        y = np.full(last - first + 1, np.nan)
        y[days[train] - first] = pdf.loc[train, "y"].to_numpy(dtype=float)
        if ahead.any():
            path = sarima_path(fill_missing_days(y, period), days[ahead].max() - last, period)[days[ahead] - last - 1]
    return pdf.loc[ahead, ["series", "ds"]].assign(yhat=np.round(path if train.any() else path[ahead], 0))


# ---------------------------------------------------------------------------
# Spark operators
# ---------------------------------------------------------------------------

def seasonal_components(rows: DataFrame) -> DataFrame:
    """Seasonal components for every row.  ``rows``: series, ds, y, split
    ('train', 'test' or 'future'); only train rows with a value are fitted."""
    ship_package(rows.sparkSession)
    return (spread(rows.select("series", "ds", "y", "split"), "series")
            .groupBy("series").applyInPandas(seasonal_fit, COMPONENT_SCHEMA))


def sarima_forecast(rows: DataFrame, period: int = SEASONAL_PERIOD) -> DataFrame:
    """Seasonal ARIMA forecasts of each series' non-train rows (rounded to integers)."""
    ship_package(rows.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return sarima_series(pdf, period)

    return (spread(rows.select("series", "ds", "y", "split"), "series")
            .groupBy("series").applyInPandas(fit, FORECAST_SCHEMA))


COMPONENTS = ["trend", "weekly", "yearly"]
COVARIATES = ["previous", "active_sims", "new_sims", "avg_price", "promo"]


def with_level(rows: DataFrame) -> DataFrame:
    """Add ``level``, the trend but at least a twentieth of the series' training mean.

    A forest predicts no value beyond those it has seen, so it learns demand relative
    to this level, which goes on into the dates ahead.
    """
    known = rows.where("split = 'train' and y is not null")
    means = known.groupBy("series").agg(F.avg(F.abs("y")).alias("mean"))
    floor = F.when(F.col("mean") > 0, F.col("mean") / 20).otherwise(1.0)
    return rows.join(means, "series").withColumn("level", F.greatest("trend", floor)).drop("mean")


def forest_rows(rows: DataFrame, selection: DataFrame) -> DataFrame:
    """series, ds, split, y, level and x for the forests; x holds the features selected for the series.

    ``rows``: series, ds, y, split, the seasonal components and the covariates;
    ``selection``: series and features, names of components, covariates and date parts.
    A series without a selection is left out.
    """
    values = {"year": F.year("ds"), "month": F.month("ds"), "day": F.dayofmonth("ds"),
              **{c: F.col(c) for c in [*COMPONENTS, *COVARIATES]}}
    named = F.create_map(*[c for name, value in values.items() for c in (F.lit(name), value.cast("double"))])
    x = F.transform("features", lambda name: F.coalesce(F.try_element_at("named", name), F.lit(0.0)))
    return (with_level(rows).withColumn("named", named).join(selection.select("series", "features"), "series")
            .select("series", "ds", "split", "y", "level", x.alias("x")))


# ---------------------------------------------------------------------------
# backward feature elimination (per series, by forest importance and rolling forecast errors)
# ---------------------------------------------------------------------------

SELECTION_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())), T.StructField("cv_mae", T.DoubleType()),
    T.StructField("chosen", T.BooleanType())])

ALWAYS_KEPT = ["year", "month", "day"]
SELECTION_TREES, SELECTION_DEPTH = 20, 8


def _rolling_forecasts(x: np.ndarray, y: np.ndarray, level: np.ndarray, unseen: np.ndarray, folds: int,
                       ahead: int = 30, window: int = 60) -> tuple[float, np.ndarray]:
    """Error of forecasting ``ahead`` rows from those before them, and each column's importance.

    Averaged over the last ``folds`` such stretches.  The columns ``unseen`` are not
    known ahead and keep the mean of the ``window`` rows before, as they do in a real
    forecast.
    """
    errors, importance = [], np.zeros(x.shape[1])
    for cut in range(len(y) - ahead, max(ahead, len(y) - ahead * (folds + 1)), -ahead):
        later = x[cut:cut + ahead].copy()
        later[:, unseen] = x[max(0, cut - window):cut, unseen].mean(axis=0)
        forest = grow(x[:cut], (y / level)[:cut], SELECTION_TREES, depth=SELECTION_DEPTH, seed=cut)
        found = read(forest, later, [None])[None].mean(axis=1) * level[cut:cut + ahead]
        errors.append(np.mean(np.abs(found - y[cut:cut + ahead])))
        importance += forest.importance
    return (float(np.mean(errors)) if errors else float("nan")), importance


def select_series_features(pdf: pd.DataFrame, candidates: list[str], folds: int = 5) -> pd.DataFrame:
    """Drop the candidate that the forests use least, one at a time; keep the set that forecasts best.

    The date parts are always kept.
    """
    pdf = pdf[pdf["split"] == "train"].sort_values("ds")
    series = pdf["series"].iloc[0] if len(pdf) else None
    y, level = pdf["y"].to_numpy(dtype=float), pdf["level"].to_numpy(dtype=float)
    left, rows = list(candidates), []
    while True:
        names = ALWAYS_KEPT + left
        x, unseen = pdf[names].to_numpy(dtype=float), np.isin(names, COVARIATES)
        error, importance = _rolling_forecasts(x, y, level, unseen, folds)
        rows.append((series, len(rows), names, error))
        if not left:
            break
        least = int(np.argmin(importance[len(ALWAYS_KEPT):]))
        left = left[:least] + left[least + 1:]
    errors = [r[3] for r in rows]
    best = 0 if np.isnan(errors).all() else int(np.nanargmin(errors))
    return pd.DataFrame([(*r, r[1] == best) for r in rows], columns=["series", "step", "features", "cv_mae", "chosen"])


def select_features(rows: DataFrame, candidates: list[str], folds: int = 5) -> DataFrame:
    """Backward elimination per series.  ``rows``: series, ds, y, split, trend, year,
    month, day and the candidate columns."""
    ship_package(rows.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return select_series_features(pdf, candidates, folds)

    cols = ["series", "ds", "y", "split", "level", *ALWAYS_KEPT, *candidates]
    return (spread(with_level(rows).select(*cols), "series", per_core=TASKS_PER_CORE)
            .groupBy("series").applyInPandas(fit, SELECTION_SCHEMA))
