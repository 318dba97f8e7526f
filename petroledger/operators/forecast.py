"""Daily demand forecast per series: frame, seasonal features and model fit.

The forecast frame (observed days plus the horizon) and the Fourier terms are
built in the JVM.  Rows are then shuffled by series and each series is fitted
in one ``applyInPandas`` call with NumPy: a piecewise-linear trend with
changepoints, multiplied by yearly, weekly and 30.5-day seasonality.  A series
holds one row per calendar day, so a group is bounded by the calendar, and all
series fit in parallel.  The fit is deterministic, and a series that cannot be
fitted returns one row with its error instead of failing the job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petroledger.operators.rollups import SERIES

HORIZON_DAYS = 30
KIND_HISTORY = "historico"
KIND_FORECAST = "prediccion"

# Seasonal components: (name, period in days, Fourier order).
SEASONALITIES = [("yearly", 365.25, 10), ("weekly", 7.0, 3), ("monthly", 30.5, 5)]
# Trend: number of potential changepoints, share of history they cover, and
# the scale of the Laplace prior on slope changes.  Seasonality prior scale.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
# Central interval width and the number of alternating fit rounds.
INTERVAL_WIDTH = 0.80
FIT_ROUNDS = 8

FORECAST_SCHEMA = "station_id bigint, product_id bigint, date date, predicted double, lower double, upper double, kind string"
FIT_SCHEMA = f"{FORECAST_SCHEMA}, error string"


def forecast_frame(daily: DataFrame, eligible: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Observed days of each eligible series plus the ``horizon`` days after
    its last observed day."""
    obs = daily.join(eligible.select(*SERIES), list(SERIES), "left_semi").select(*SERIES, "date")
    hist = obs.withColumn("kind", F.lit(KIND_HISTORY))
    last = obs.groupBy(*SERIES).agg(F.max("date").alias("last"))
    future = last.select(
        *SERIES, F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date")
    ).withColumn("kind", F.lit(KIND_FORECAST))
    return hist.unionByName(future)


def fourier_terms(t, period: float, order: int):
    """sin then cos of 2*pi*k*t/period for k = 1..order, as Spark columns."""
    out = []
    for k in range(1, order + 1):
        arg = t * (2.0 * math.pi * k / period)
        out += [F.sin(arg), F.cos(arg)]
    return F.array(*out)


def seasonal_features(frame: DataFrame) -> DataFrame:
    """Fourier terms for every distinct date of a forecast frame."""
    dates = frame.select("date").distinct()
    t = F.unix_date("date").cast("double")
    return dates.select(
        "date", t.alias("t"), *[fourier_terms(t, period, order).alias(name) for name, period, order in SEASONALITIES]
    )


def _fourier_np(t: np.ndarray) -> np.ndarray:
    cols = []
    for _, period, order in SEASONALITIES:
        for k in range(1, order + 1):
            arg = 2.0 * np.pi * k * t / period
            cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols)


def _changepoint_matrix(tt: np.ndarray, hist_tt: np.ndarray) -> np.ndarray:
    n_hist = len(hist_tt)
    cut = hist_tt[: max(int(math.ceil(n_hist * CHANGEPOINT_RANGE)), 1)]
    k = min(N_CHANGEPOINTS, max(len(cut) - 1, 0))
    cps = cut[np.linspace(0, len(cut) - 1, k + 1).round().astype(int)[1:]] if k > 0 else np.array([])
    return np.column_stack([np.ones_like(tt), tt] + [np.clip(tt - c, 0, None) for c in cps])


def _weighted_ridge(design: np.ndarray, target: np.ndarray, weights: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    w = np.sqrt(weights)[:, None]
    a = design * w
    lhs = a.T @ a + np.diag(penalty)
    return np.linalg.solve(lhs, a.T @ (target * w[:, 0]))


def fit_series(t: np.ndarray, y: np.ndarray, t_future: np.ndarray):
    """Fit one series and predict history and future.

    Returns (fitted history, future estimate, lower/upper offsets for history and
    future).  Alternates a weighted ridge solve for the seasonal coefficients
    with an iteratively reweighted solve for the trend, whose slope changes
    carry an L1 (Laplace) penalty.
    """
    scale = float(np.max(np.abs(y)))
    if not np.isfinite(scale) or scale <= 0:
        raise ValueError("series has no positive value")
    ys = y / scale
    t0, t1 = float(t.min()), float(t.max())
    span = max(t1 - t0, 1.0)
    tt, tf = (t - t0) / span, (t_future - t0) / span
    a_hist = _changepoint_matrix(tt, tt)
    a_future = _changepoint_matrix(tf, tt)
    x_hist, x_future = _fourier_np(t), _fourier_np(t_future)
    n_cp = a_hist.shape[1] - 2
    theta = np.zeros(a_hist.shape[1])
    theta[:2] = np.linalg.lstsq(a_hist[:, :2], ys, rcond=None)[0]
    beta = np.zeros(x_hist.shape[1])
    seas_pen = np.full(x_hist.shape[1], 1.0 / SEASONALITY_PRIOR_SCALE**2)
    for _ in range(FIT_ROUNDS):
        trend = a_hist @ theta
        safe = np.where(np.abs(trend) < 1e-6, 1e-6, trend)
        beta = _weighted_ridge(x_hist, ys / safe - 1.0, safe**2, seas_pen)
        season = 1.0 + x_hist @ beta
        l1 = np.abs(theta[2:]) + 1e-4
        trend_pen = np.concatenate([[1e-8, 1e-8], 1.0 / (CHANGEPOINT_PRIOR_SCALE * l1) * 1e-3])[: 2 + n_cp]
        theta = _weighted_ridge(a_hist * season[:, None], ys, np.ones_like(ys), trend_pen)
    fitted = (a_hist @ theta) * (1.0 + x_hist @ beta) * scale
    future = (a_future @ theta) * (1.0 + x_future @ beta) * scale
    resid = y - fitted
    tail = (1.0 - INTERVAL_WIDTH) / 2.0
    lo_q, hi_q = np.quantile(resid, [tail, 1.0 - tail])
    lo_q, hi_q = min(lo_q, 0.0), max(hi_q, 0.0)
    # Uncertainty grows with the distance into the horizon.
    steps = np.arange(1, len(t_future) + 1)
    widen = np.sqrt(1.0 + steps / max(len(y), 1))
    return fitted, future, (lo_q, hi_q), (lo_q * widen, hi_q * widen)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    try:
        pdf = pdf.sort_values("date")
        hist = pdf[pdf["kind"] == KIND_HISTORY]
        fut = pdf[pdf["kind"] == KIND_FORECAST]
        fitted, future, (hl, hh), (fl, fh) = fit_series(
            hist["t"].to_numpy(float), hist["y"].to_numpy(float), fut["t"].to_numpy(float)
        )
        est = np.concatenate([fitted, future])
        if not np.isfinite(est).all():
            raise ValueError("the fit has no finite values")
        lower = np.concatenate([fitted + hl, future + fl])
        upper = np.concatenate([fitted + hh, future + fh])
        est, lower, upper = (np.round(np.clip(v, 0.0, None), 2) for v in (est, lower, upper))
        out = pd.concat([hist, fut])[["station_id", "product_id", "date", "kind"]]
        return out.assign(predicted=est, lower=np.minimum(lower, est), upper=np.maximum(upper, est), error=None)
    except Exception as error:  # one series never stops the others; its row says what went wrong
        row = pdf[["station_id", "product_id"]].head(1)
        return row.assign(date=None, predicted=None, lower=None, upper=None, kind=None, error=f"{type(error).__name__}: {error}")


def fit_forecasts(daily: DataFrame, eligible: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Fitted history and forecast days of each eligible series; a series that
    cannot be fitted has one row without a date that holds its ``error``."""
    frame = forecast_frame(daily, eligible, horizon)
    observed = daily.select(*SERIES, "date", F.col("litres").cast("double").alias("y"))
    rows = frame.join(observed, [*SERIES, "date"], "left").withColumn("t", F.unix_date("date").cast("double"))
    return rows.select(*SERIES, "date", "t", "y", "kind").groupBy(*SERIES).applyInPandas(_fit_group, FIT_SCHEMA)


def demand_forecast(daily: DataFrame, eligible: DataFrame, horizon: int = HORIZON_DAYS, include_history: bool = True) -> DataFrame:
    """Fitted history and ``horizon`` forecast days with an 80% interval per
    eligible series; estimates and bounds are clamped at 0 and rounded to 2.
    With ``include_history`` false only the forecast days are returned.  Series
    that cannot be fitted have no rows; ``fit_forecasts`` names them."""
    fitted = fit_forecasts(daily, eligible, horizon).filter(F.col("error").isNull()).drop("error")
    return fitted if include_history else fitted.filter(F.col("kind") == KIND_FORECAST)


def forecast_vs_actual(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Forecast rows beside the observed litres and whether they fall inside the band."""
    actual = daily.select(*SERIES, "date", F.col("litres").alias("actual"))
    j = forecast.join(actual, [*SERIES, "date"], "left")
    a = F.col("actual").cast("double")
    return j.select(
        *SERIES,
        "date",
        "actual",
        "predicted",
        "lower",
        "upper",
        "kind",
        F.when(F.col("actual").isNotNull(), (a >= F.col("lower")) & (a <= F.col("upper"))).alias("inside"),
    )


def forecast_backtest(daily: DataFrame, stations: DataFrame, products: DataFrame, holdout_days: int = HORIZON_DAYS) -> DataFrame:
    """Held-out accuracy per series: fit on history ending ``holdout_days``
    before the series' last day, forecast that window, and compare with the
    observed litres and with a seasonal-naive forecast (the latest training
    value of the same weekday).

    Returns per series the observed days scored, mean absolute error of the
    model and of the naive forecast, their ratio over the days that both
    forecast, and the share of observed days inside the model's 80% interval.
    """
    from petroledger.operators.anomalies import series_eligibility

    w = Window.partitionBy(*SERIES)
    cut = daily.withColumn("_cut", F.date_sub(F.max("date").over(w), holdout_days))
    before_cut = cut.filter(F.col("date") <= F.col("_cut"))
    train = before_cut.drop("_cut")
    held = cut.filter(F.col("date") > F.col("_cut")).select(*SERIES, "date", F.col("litres").cast("double").alias("actual"))
    eligible = series_eligibility(train, stations, products).filter("forecast_ok")
    # A series may pause before its cut; the forecast starts after its last
    # training day and has to reach the end of the held-out window.
    pauses = before_cut.groupBy(*SERIES).agg(F.min(F.date_diff("_cut", "date")).alias("days"))
    pause = pauses.join(eligible.select(*SERIES), list(SERIES), "left_semi").agg(F.max("days")).first()[0] or 0
    fitted = demand_forecast(train, eligible, holdout_days + pause, include_history=False)
    same_weekday = train.groupBy(*SERIES, F.dayofweek("date").alias("dow")).agg(
        F.max_by(F.col("litres").cast("double"), "date").alias("naive")
    )
    scored = (
        held.join(fitted, [*SERIES, "date"], "inner")
        .withColumn("dow", F.dayofweek("date"))
        .join(same_weekday, [*SERIES, "dow"], "left")
        .withColumn("error", F.abs(F.col("actual") - F.col("predicted")))
    )
    return scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("error").alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"),
        F.avg(((F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))).cast("double")).alias("coverage"),
        F.avg(F.when(F.col("naive").isNotNull(), F.col("error"))).alias("_comparable"),
    ).withColumn("skill", F.try_divide(F.col("_comparable"), F.col("naive_mae"))).drop("_comparable")
