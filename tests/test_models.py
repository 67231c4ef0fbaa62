"""ARIMA fitting, forecasting and report alignment."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffcast.functions import arima
from staffcast.functions.columns import model_version
from staffcast.operators import models as M
from staffcast.operators import series
from staffcast.plans import forecast as fc

from conftest import assert_same_rows


def _simulate(phi, theta, n=2000, seed=7):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    x = np.zeros(n)
    for t in range(n):
        x[t] = (phi * x[t - 1] if t else 0.0) + e[t + 1] + theta * e[t]
    return x


@pytest.mark.parametrize("order,phi,theta", [((1, 0, 0), 0.6, 0.0), ((0, 0, 1), 0.0, 0.4), ((1, 0, 1), 0.6, 0.4)])
def test_parameter_recovery(order, phi, theta):
    fit = arima.fit_orders(_simulate(phi, theta) + 2.0, [order])[0]
    assert fit.status == "ok"
    if order[0]:
        assert fit.ar[0] == pytest.approx(phi, abs=0.06)
    if order[2]:
        assert fit.ma[0] == pytest.approx(theta, abs=0.06)
    assert fit.mu == pytest.approx(2.0, abs=0.2)
    assert fit.sigma2 == pytest.approx(1.0, abs=0.08)


def test_reported_loglik_is_exact_at_reported_parameters():
    z = np.cumsum(_simulate(0.3, -0.5, n=300)) * 0.1
    for fit in arima.fit_orders(z, [(2, 1, 1), (1, 1, 3), (3, 0, 2)]):
        assert fit.status == "ok"
        exact = arima.exact_loglik(z, fit.p, fit.d, fit.q, fit.mu, fit.sigma2, fit.ar, fit.ma)
        assert exact == pytest.approx(fit.loglik, rel=1e-9)
        assert fit.aic == pytest.approx(-2 * fit.loglik + 2 * (fit.p + fit.q + 2))


def test_optimum_beats_nearby_points():
    z = _simulate(0.5, 0.3, n=400)
    fit = arima.fit_orders(z, [(1, 0, 1)])[0]
    for dphi, dth in [(0.02, 0), (-0.02, 0), (0, 0.02), (0, -0.02)]:
        ll = arima.exact_loglik(z, 1, 0, 1, fit.mu, fit.sigma2, [fit.ar[0] + dphi], [fit.ma[0] + dth])
        assert ll <= fit.loglik + 1e-6


def test_closed_form_orders_and_forecasts():
    rng = np.random.default_rng(3)
    z = rng.normal(size=60)
    f000, f010 = arima.fit_orders(z, [(0, 0, 0), (0, 1, 0)])
    x = np.diff(z)
    assert f000.mu == pytest.approx(z.mean()) and f000.sigma2 == pytest.approx(z.var())
    assert f010.mu == pytest.approx(x.mean()) and f010.sigma2 == pytest.approx(x.var())
    assert f010.loglik == pytest.approx(-x.size / 2 * (math.log(2 * math.pi * x.var()) + 1))
    mean, se, lo, hi = arima.forecast(z, f010, 52)
    h = np.arange(1, 53)
    assert np.allclose(mean, z[-1] + h * x.mean())
    assert np.allclose(se, np.sqrt(h * x.var()))
    assert np.allclose(lo, mean - 1.959964 * se) and np.allclose(hi, mean + 1.959964 * se)
    mean0, se0, _, _ = arima.forecast(z, f000, 3)
    assert np.allclose(mean0, z.mean()) and np.allclose(se0, z.std())
    assert np.allclose(arima.one_step_predictions(z, f010), x.mean())


def test_failures_are_recorded_not_fatal():
    fits = arima.fit_orders(np.array([0.1, 0.2, 0.1]), [(0, 0, 0), (0, 1, 0), (3, 1, 3), (1, 1, 0)])
    assert [f.status for f in fits] == ["ok", "ok", "failed", "failed"]
    constant = arima.fit_orders(np.ones(20), [(0, 0, 0), (1, 1, 1)])
    assert [f.status for f in constant] == ["failed", "failed"]


def _rates(spark, values, segment="A"):
    start = dt.date(2019, 1, 14)
    rows = [(segment, start + dt.timedelta(days=7 * i), 100, 1, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "segment string, date date, active long, terminated long, turnover_rate double")


def test_hand_worked_aic_and_best_model(spark):
    history = series.prepare_history(_rates(spark, [1, 2, 4, 2, 8, 1]))
    board = M.search_arima(history, [(0, 0, 0), (0, 1, 0)])
    rows = {(r.p, r.d, r.q): r for r in board.collect()}
    assert round(rows[(0, 0, 0)].aic, 3) == 13.107
    assert round(rows[(0, 1, 0)].aic, 3) == 14.636
    assert rows[(0, 0, 0)].rank == 1 and rows[(0, 1, 0)].rank == 2
    best = M.best_models(board).collect()
    assert [(b.p, b.d, b.q, b.version) for b in best] == [(0, 0, 0, "1.0")]


def test_equal_series_share_one_search(spark):
    values = [1, 2, 4, 2, 8, 1, 3, 5]
    orders = [(0, 0, 0), (0, 1, 0), (1, 1, 0)]

    def files(values, orders=orders):
        return set(M.search_arima(series.prepare_history(_rates(spark, values)), orders).inputFiles())

    first = files(values)
    assert files(values) == first
    # The last week is trimmed from the fitted series, so changing it changes nothing.
    assert files(values[:-1] + [4]) == first
    assert not files(values[:3] + [6] + values[4:]) & first
    assert not files(values, orders[:2]) & first
    assert M.series_fingerprint(series.prepare_history(_rates(spark, values, "B"))) != M.series_fingerprint(
        series.prepare_history(_rates(spark, values))
    )


def test_grid_has_65_candidates_and_failures_keep_rows(spark):
    history = series.prepare_history(
        _rates(spark, [1, 2, 4, 2, 8, 1]).unionByName(_rates(spark, list(range(1, 40)), "B"))
    )
    board = M.search_arima(history)
    counts = {r.segment: r.n for r in board.groupBy("segment").agg(F.count("*").alias("n")).collect()}
    assert counts == {"A": 65, "B": 65}
    a = board.where("segment = 'A'")
    assert a.where("status = 'failed'").where("rank IS NULL AND aic IS NULL").count() == a.where("status='failed'").count()
    assert a.where("status = 'ok'").count() >= 2


def test_model_version(spark):
    df = spark.createDataFrame([(0, 0, 0), (0, 1, 0), (0, 1, 1), (2, 1, 3)], "p int, d int, q int")
    got = [r.v for r in df.select(model_version(F.col("p"), F.col("d"), F.col("q")).alias("v")).collect()]
    assert got == ["1.0", "1.10", "1.11", "1.213"]


def test_shifted_inverse_hand_case(spark):
    rows = [("A", dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), math.log(w), math.log(f))
            for i, (w, f) in enumerate(zip([1, 2, 3, 4], [5, 6, 7, 8]))]
    df = spark.createDataFrame(rows, "segment string, date date, weight double, forecast double")
    got = [round(r.predicted_value, 9) for r in fc.shifted_inverse(df).orderBy("date").collect()]
    assert got == [14.0, 24.0, 4.0]


def test_shifted_r2_hand_case(spark):
    hist = spark.createDataFrame([("A", i, float(v)) for i, v in enumerate([2, 4, 2, 8])],
                                 "segment string, pos int, value double")
    fitted = spark.createDataFrame([("A", i + 1, math.log(v)) for i, v in enumerate([9, 1, 2, 0.5])],
                                   "segment string, pos int, fitted double")
    r = fc.shifted_r2(hist, fitted).collect()[0]
    assert r.n_pairs == 3 and r.r2_score == pytest.approx(-2.0)


def test_fit_arima_matches_closed_form_sql(spark, sf_dir, duck):
    assert_same_rows(fc.fit_arima_job(spark, sf_dir), duck.sql(M.FIT_ARIMA_SQL).df())


def _dense_moments(ar, ma, sigma2, n):
    """Autocovariances from psi-weights and the dense covariance of n + extra points."""
    m = 4000
    psi = np.zeros(m)
    psi[0] = 1.0
    for j in range(1, m):
        psi[j] = (ma[j - 1] if j - 1 < len(ma) else 0.0) + sum(
            ar[i] * psi[j - 1 - i] for i in range(len(ar)) if j - 1 - i >= 0
        )
    gamma = np.array([sigma2 * np.dot(psi[: m - h], psi[h:]) for h in range(n)])
    idx = np.arange(n)
    return gamma[np.abs(idx[:, None] - idx[None, :])]


def test_filter_agrees_with_dense_gaussian_calculation():
    x = _simulate(0.5, 0.3, n=80, seed=4)[:60] + 0.2
    fit = arima.ArimaFit(2, 0, 1, x.size, "ok", 0.2, 1.3, [0.4, 0.2], [0.35])
    n, h = x.size, 5
    S = _dense_moments(fit.ar, fit.ma, fit.sigma2, n + h)
    dev = x - fit.mu
    Snn = S[:n, :n]
    sign, logdet = np.linalg.slogdet(Snn)
    dense_ll = -0.5 * (n * math.log(2 * math.pi) + logdet + dev @ np.linalg.solve(Snn, dev))
    assert arima.exact_loglik(x, 2, 0, 1, fit.mu, fit.sigma2, fit.ar, fit.ma) == pytest.approx(dense_ll, rel=1e-8)
    # One-step predictions: E[x_t | x_<t] from the dense covariance.
    preds = arima.one_step_predictions(x, fit)
    for t in (1, 7, 30, n - 1):
        want = fit.mu + S[t, :t] @ np.linalg.solve(S[:t, :t], dev[:t])
        assert preds[t - 1] == pytest.approx(want, abs=1e-8)
    # h-step forecasts and their mean squared errors.
    mean, se, _, _ = arima.forecast(x, fit, h)
    for k in range(h):
        row = S[n + k, :n]
        assert mean[k] == pytest.approx(fit.mu + row @ np.linalg.solve(Snn, dev), abs=1e-8)
        mse = S[n + k, n + k] - row @ np.linalg.solve(Snn, row)
        assert se[k] == pytest.approx(math.sqrt(mse), rel=1e-6)


def test_larger_orders_never_fit_worse_than_nested_ones():
    z = np.diff(_simulate(0.6, 0.3))[:150]  # differenced too often, so roots lie near 1
    orders = [(p, 1, q) for p in range(4) for q in range(4)]
    fits = {(f.p, f.q): f.loglik for f in arima.fit_orders(z, orders)}
    for (p, q), value in fits.items():
        assert value >= max(v for (a, b), v in fits.items() if a <= p and b <= q) - 1e-4


def test_no_start_beats_the_search():
    z = np.diff(_simulate(0.6, 0.3))[:160]
    x, orders = np.diff(z), [(p, 1, q) for p in range(4) for q in range(4) if p + q]
    found = np.array([f.loglik for f in arima.fit_orders(z, orders)])
    ps, qs = np.array([(p, q) for p, _, q in orders for _ in range(8)]).T
    start = np.random.default_rng(99).normal(size=(len(ps), 6)) * np.hstack([np.arange(3) < ps[:, None], np.arange(3) < qs[:, None]])
    _, f, _, _ = arima._bfgs_batch(x, ps, qs, U0=start, max_iter=80)
    assert (-x.size * f.reshape(-1, 8).min(axis=1) - found).max() < 0.01


def test_lone_fit_equals_the_search(spark):
    history = series.prepare_history(_rates(spark, np.exp(np.cumsum(_simulate(0.5, 0.4)[:90]) / 9)))
    search = {(r.p, r.q): r.loglik for r in M.fit_models(history, [(p, 1, q) for p in range(4) for q in range(3)]).collect()}
    lone = M.fit_models(history, [(3, 1, 2)]).collect()
    assert [(r.p, r.q) for r in lone] == [(3, 2)] and lone[0].loglik == pytest.approx(search[3, 2], abs=0.01)


def test_search_likelihood_is_exact_for_series_of_any_length():
    rng = np.random.default_rng(3)
    xs = [rng.normal(size=n) + 0.5 for n in (12, 40, 25)]
    ps, qs = np.array([(p, q) for p in range(5) for q in range(5)] * len(xs)).T
    who = np.repeat(np.arange(len(xs)), 25)
    u = rng.normal(size=(ps.size, 8)) * np.hstack([np.arange(4) < ps[:, None], np.arange(4) < qs[:, None]])
    ar, ma = arima.unpack(u, ps, qs, 4, 4)
    found = arima._objective(u, ps, qs, 4, 4, xs, who)
    for i, k in enumerate(who):
        exact = arima.kalman(ar[i : i + 1].astype(np.longdouble), ma[i : i + 1].astype(np.longdouble), xs[k])["loglik"][0]
        assert -found[i] * xs[k].size == pytest.approx(float(exact), rel=1e-8)


def test_series_fitted_together_share_passes_and_keep_their_fits(monkeypatch):
    many = [np.diff(_simulate(0.5, 0.3, n=50 + 10 * k, seed=k)) for k in range(6)] + [np.array([0.1, 0.3, 0.2])]
    orders = [(p, 1, q) for p in range(3) for q in range(2)]
    passes, quick = [], arima.quick_loglik
    monkeypatch.setattr(arima, "quick_loglik", lambda *args: passes.append(1) or quick(*args))
    alone = [arima.fit_orders(z, orders) for z in many]
    one_by_one = len(passes)
    together = arima.finish_orders(many, orders, arima.fit_starts(many, orders))
    assert len(passes) - one_by_one < one_by_one / 2
    for a, b in zip(alone, together):
        assert [f.status for f in a] == [f.status for f in b]
        assert [f.loglik for f in a if f.status == "ok"] == pytest.approx([f.loglik for f in b if f.status == "ok"], abs=1e-3)
