"""Demand forecast: eligibility, laws of the output and accuracy on planted series."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from petroledger.operators import forecast
from tests.builders import tables

START = dt.date(2023, 1, 2)


def series(spark, values, station=1):
    rows = [(station, 1, START + dt.timedelta(days=i), float(v)) for i, v in enumerate(values) if v is not None]
    df = spark.createDataFrame(rows, "station_id bigint, product_id bigint, date date, litres double")
    return df.withColumn("litres", F.col("litres").cast("decimal(28,4)"))


def eligible_all(spark, daily):
    return daily.select("station_id", "product_id").distinct()


def planted(n, noise=0.05, seed=7):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    level = 1000 + 2.0 * t
    weekly = 1 + 0.2 * np.sin(2 * np.pi * t / 7)
    return level * weekly * (1 + noise * rng.standard_normal(n))


def test_frame_sizes(spark):
    from petroledger.operators import anomalies

    _, _, stations, products, _ = tables(spark)
    for n, expect in [(59, 0), (60, 90)]:
        d = series(spark, planted(n))
        ok = anomalies.series_eligibility(d, stations, products).filter("forecast_ok")
        out = forecast.demand_forecast(d, ok).collect()
        assert len(out) == expect
        if expect:
            assert sum(r.kind == "historico" for r in out) == 60
            assert sum(r.kind == "prediccion" for r in out) == 30
            assert min(r.lower for r in out) >= 0


def test_laws_and_determinism(spark):
    vals = planted(400)
    vals[::11] = np.nan  # missing days stay missing
    d = series(spark, [None if np.isnan(v) else v for v in vals])
    a = sorted(map(tuple, forecast.demand_forecast(d, eligible_all(spark, d)).collect()))
    b = sorted(map(tuple, forecast.demand_forecast(d, eligible_all(spark, d)).collect()))
    assert a == b
    assert all(0 <= r[4] <= r[3] <= r[5] for r in a)
    hist_dates = {r[2] for r in a if r[6] == "historico"}
    assert len(hist_dates) == sum(~np.isnan(vals))
    fc = forecast.forecast_vs_actual(forecast.demand_forecast(d, eligible_all(spark, d)), d)
    inside = [r.inside for r in fc.collect() if r.kind == "historico"]
    assert 0.75 <= sum(inside) / len(inside) <= 0.9


def test_beats_seasonal_naive_on_holdout(spark):
    vals = planted(430)
    train, test = vals[:400], vals[400:]
    d = series(spark, train)
    out = sorted(
        (r.date, r.predicted) for r in forecast.demand_forecast(d, eligible_all(spark, d)).collect() if r.kind == "prediccion"
    )
    pred = np.array([p for _, p in out])
    naive = np.array([train[400 - 7 + (i % 7)] for i in range(30)])
    assert np.mean(np.abs(pred - test)) < np.mean(np.abs(naive - test))


def test_failed_series_does_not_fail_others(spark):
    good = series(spark, planted(100), station=1)
    bad = series(spark, [0.0] * 100, station=2)
    d = good.unionByName(bad)
    out = forecast.demand_forecast(d, eligible_all(spark, d)).collect()
    assert {r.station_id for r in out} == {1}


def test_fourier_terms_layout(spark):
    d = series(spark, planted(60))
    ok = eligible_all(spark, d)
    feats = forecast.seasonal_features(forecast.forecast_frame(d, ok))
    r = feats.filter(feats.date == START).collect()[0]
    t = (START - dt.date(1970, 1, 1)).days
    assert r.t == float(t)
    assert len(r.yearly) == 20 and len(r.weekly) == 6 and len(r.monthly) == 10
    assert abs(r.weekly[0] - np.sin(2 * np.pi * t / 7)) < 1e-9
    assert abs(r.weekly[1] - np.cos(2 * np.pi * t / 7)) < 1e-9
    assert abs(r.yearly[2] - np.sin(2 * np.pi * 2 * t / 365.25)) < 1e-9


def test_history_is_optional(spark):
    d = series(spark, planted(80))
    only = forecast.demand_forecast(d, eligible_all(spark, d), include_history=False).collect()
    assert len(only) == 30 and {r.kind for r in only} == {"prediccion"}


def test_backtest_scores_held_out_days(spark):
    from tests.builders import tables as dims

    _, _, stations, products, _ = dims(spark)
    d = series(spark, planted(400))
    r = forecast.forecast_backtest(d, stations, products).collect()
    assert len(r) == 1
    r = r[0]
    assert r.days == 30
    assert r.skill < 1.0
    assert 0.5 <= r.coverage <= 1.0


def test_backtest_covers_the_window_after_a_pause(spark):
    from tests.builders import tables as dims

    _, _, stations, products, _ = dims(spark)
    values = planted(400)
    d = series(spark, values)
    last = d.agg(F.max("date")).first()[0]
    # Ten days without sales just before the held-out 30 days.
    paused = d.filter(~F.date_diff(F.lit(last), "date").between(30, 39))
    r = forecast.forecast_backtest(paused, stations, products).first()
    assert r.days == 30
    assert r.naive_mae is not None and r.skill < 1.5
