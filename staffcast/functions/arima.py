"""ARIMA numerics with NumPy, run inside Spark tasks on a few short series at a time.

The model for order (p, d, q) is: the series differenced d times, ``x``, is a
stationary, invertible ARMA(p, q) with mean ``mu`` and Gaussian innovations of
variance ``sigma2``::

    (x_t - mu) = sum_i ar_i (x_{t-i} - mu) + e_t + sum_j ma_j e_{t-j}

The exact likelihood comes from a Kalman filter in Harvey's state-space form
with the stationary initial covariance (Gardner, Harvey and Phillips, 1980).
``sigma2`` and ``mu`` are profiled out in closed form: the filter is run on the
data and on a column of ones at once (the gains do not depend on the data),
which yields the GLS mean, and ``sigma2`` is the mean squared standardized
innovation. The reported ``(mu, sigma2, ar, ma)`` therefore reproduce the
reported log-likelihood exactly.

Stationarity and invertibility are enforced by the partial-autocorrelation
reparameterization of Jones (1980). The optimizer is BFGS with forward
finite-difference gradients. The models of several series form one batch, and
all of them and their finite-difference points are filtered together in blocks
that fit the processor's cache, so the Python loop runs once per time step and
block. Rows of a batch don't influence each other: but for rounding, a series
gets the same fits alone as with others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

LOG_2PI = math.log(2.0 * math.pi)
Z_95 = 1.959964
_U_BOUND = 5.5
_FD_STEP = 1e-6
_BLOCK = 1600  # rows filtered together: enough to make up for the cost of each call, few enough for the processor's cache


@dataclass
class ArimaFit:
    p: int
    d: int
    q: int
    n_obs: int
    status: str = "failed"
    mu: float | None = None
    sigma2: float | None = None
    ar: list[float] | None = None
    ma: list[float] | None = None
    loglik: float | None = None
    aic: float | None = None
    extra: dict = field(default_factory=dict)


def difference(z: np.ndarray, d: int) -> np.ndarray:
    x = np.asarray(z, dtype=float)
    for _ in range(d):
        x = np.diff(x)
    return x


# --------------------------------------------------------------------------
# Parameter transforms


def pacf_to_coeffs(r: np.ndarray) -> np.ndarray:
    """Map partial autocorrelations in (-1, 1) to stationary AR coefficients (batched).

    Durbin-Levinson recursion; trailing zeros in ``r`` leave the
    coefficients of a lower order unchanged, so padded batches are exact.
    """
    b, k = r.shape
    a = np.zeros((b, k))
    for j in range(k):
        if j:
            prev = a[:, :j].copy()
            a[:, :j] = prev - r[:, j : j + 1] * prev[:, ::-1]
        a[:, j] = r[:, j]
    return a


def coeffs_to_pacf(a: np.ndarray) -> np.ndarray | None:
    """Inverse of :func:`pacf_to_coeffs` for one vector; None when not stationary."""
    a = np.array(a, dtype=float)
    k = a.size
    r = np.zeros(k)
    for j in range(k - 1, -1, -1):
        rj = a[j]
        if abs(rj) >= 1.0:
            return None
        r[j] = rj
        if j:
            prev = a[:j]
            a[:j] = (prev + rj * prev[::-1]) / (1.0 - rj * rj)
    return r


def unpack(u: np.ndarray, ps: np.ndarray, qs: np.ndarray, kp: int, kq: int):
    """Unconstrained parameters -> padded (ar, ma) arrays of widths kp and kq."""
    b = u.shape[0]
    ru = np.tanh(np.clip(u, -_U_BOUND, _U_BOUND))
    r_ar = ru[:, :kp] * (np.arange(kp)[None, :] < ps[:, None])
    r_ma = ru[:, kp : kp + kq] * (np.arange(kq)[None, :] < qs[:, None])
    ar = pacf_to_coeffs(r_ar) if kp else np.zeros((b, 0))
    ma = -pacf_to_coeffs(r_ma) if kq else np.zeros((b, 0))
    return ar, ma


# --------------------------------------------------------------------------
# Kalman filter


def _system(ar: np.ndarray, ma: np.ndarray):
    """Transition, noise and stationary start covariance for a batch of ARMA parameters.

    The covariance is the sum of all T^k Q T'^k. Doubling the number of terms
    each time adds only positive semidefinite parts, so it stays accurate close
    to a unit root, where solving the linear equation doesn't.
    """
    b, dtype = ar.shape[0], ar.dtype
    r = max(ar.shape[1], ma.shape[1] + 1, 1)
    phi = np.zeros((b, r), dtype)
    phi[:, : ar.shape[1]] = ar
    theta = np.zeros((b, r - 1), dtype)
    theta[:, : ma.shape[1]] = ma
    T = np.zeros((b, r, r), dtype)
    T[:, :, 0] = phi
    if r > 1:
        T[:, np.arange(r - 1), np.arange(1, r)] = 1.0
    R = np.concatenate([np.ones((b, 1), dtype), theta], axis=1)
    Q = R[:, :, None] * R[:, None, :]
    P0, power = Q, T
    for _ in range(60):
        P0 = P0 + power @ P0 @ power.transpose(0, 2, 1)
        power = power @ power
        if not np.abs(power).max() > 1e-20:
            break
    P0 = 0.5 * (P0 + P0.transpose(0, 2, 1))
    return T, Q, P0


def _tmul(phi: np.ndarray, M: np.ndarray) -> np.ndarray:
    """``T @ M`` for the companion transition matrix, in O(r^2) per batch row.

    Row i of ``T @ M`` is ``phi[i] * M[0] + M[i + 1]`` (the last row has no
    shifted term).
    """
    out = phi[:, :, None] * M[:, 0:1, :]
    out[:, :-1, :] += M[:, 1:, :]
    return out


def kalman(ar: np.ndarray, ma: np.ndarray, x: np.ndarray, keep_path: bool = False):
    """Run the filter for a batch of ARMA parameter sets over one series.

    Returns a dict with the profiled ``mu``, ``sigma2`` and ``loglik`` per
    batch row, and the final predicted state (for forecasting) and, with
    ``keep_path``, the one-step predictions at every time step.
    """
    b = ar.shape[0]
    n = x.shape[0]
    with np.errstate(all="ignore"):
        T, Q, P = _system(ar, ma)
        r = T.shape[1]
        phi = T[:, :, 0].copy()
        a = np.zeros((b, r, 2), ar.dtype)
        obs = np.stack([x, np.ones(n)], axis=1)
        slog, syy, s1y, s11 = np.zeros((4, b), ar.dtype)
        path = np.empty((n + 1, b, 2)) if keep_path else None
        for t in range(n):
            F = P[:, 0, 0]
            if keep_path:
                path[t] = a[:, 0, :]
            v = obs[t][None, :] - a[:, 0, :]
            TP = _tmul(phi, P)
            tpz = TP[:, :, 0]
            inv_f = 1.0 / F
            k = tpz * inv_f[:, None]
            slog += np.log(F)
            syy += v[:, 0] * v[:, 0] * inv_f
            s1y += v[:, 0] * v[:, 1] * inv_f
            s11 += v[:, 1] * v[:, 1] * inv_f
            a = _tmul(phi, a) + k[:, :, None] * v[:, None, :]
            P = _tmul(phi, TP.transpose(0, 2, 1)) + Q - k[:, :, None] * tpz[:, None, :]
        if keep_path:
            path[n] = a[:, 0, :]
        mu = s1y / s11
        ssr = syy - s1y * mu
        sigma2 = ssr / n
        loglik = -0.5 * n * (LOG_2PI + np.log(sigma2) + 1.0) - 0.5 * slog
    bad = ~np.isfinite(loglik) | ~(sigma2 > 0) | ~np.isfinite(mu)
    loglik = np.where(bad, np.nan, loglik)
    out = {"mu": mu, "sigma2": sigma2, "loglik": loglik, "a": a, "P": P, "T": T, "Q": Q}
    if keep_path:
        out["path"] = path
    return out


def _first_column(r_ar: np.ndarray, ar: np.ndarray, ma: np.ndarray, r: int) -> np.ndarray:
    """First column of the stationary state covariance, from autocovariances; the batch is the last axis.

    Those of the autoregressive part follow from its partial autocorrelations
    ``r_ar``, which stays accurate close to a unit root.
    """
    b, p, q = ar.shape[1], ar.shape[0], ma.shape[0]
    g = np.zeros((r + q + 2, b))
    var = 1.0 / np.prod(1.0 - r_ar**2, axis=0)
    g[0] = var
    a = np.zeros((0, b))
    for k in range(1, r + q + 2):
        g[k] = np.sum(a * g[k - len(a) : k][::-1], axis=0)
        if k <= p:
            g[k] += r_ar[k - 1] * var
            a = np.concatenate([a - r_ar[k - 1] * a[::-1], r_ar[k - 1 : k]])
            var = var * (1.0 - r_ar[k - 1] ** 2)
    theta, phi = np.zeros((2, r + 1, b))
    theta[0], theta[1 : q + 1] = 1.0, ma
    phi[:p] = ar
    lagged = np.array([np.sum(theta[: q + 1] * g[np.abs(k - np.arange(q + 1))], axis=0) for k in range(r + q + 1)])
    cov = np.array([np.sum(theta[: q + 1] * lagged[k : k + q + 1], axis=0) for k in range(r + 1)])
    psi = theta.copy()
    for k in range(1, r):
        psi[k] += np.sum(phi[:k] * psi[:k][::-1], axis=0)
    first = [np.sum(phi[i:r] * cov[1 : r - i + 1] + theta[i:r] * psi[: r - i], axis=0) for i in range(1, r)]
    return np.array([cov[0], *first])


def _stacked(xs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The series as columns, filled up with zeros, and their lengths."""
    lengths = np.array([x.size for x in xs])
    columns = np.zeros((lengths.max(), len(xs)))
    for i, x in enumerate(xs):
        columns[: x.size, i] = x
    return columns, lengths


def _without_lags(ar: np.ndarray, columns: np.ndarray, who: np.ndarray) -> np.ndarray:
    """The columns named by ``who``, each less its own earlier values times the coefficients in its column of ``ar``."""
    steps, p = len(columns), len(ar)
    out = np.empty((steps, who.size))
    weights = np.concatenate([np.ones((1, who.size)), -ar])
    for k in np.unique(who):
        lags = np.zeros((steps, p + 1))
        for i in range(min(p + 1, steps)):
            lags[i:, i] = columns[: steps - i, k]
        own = who == k
        out[:, own] = np.einsum("ti,ib->tb", lags, np.ascontiguousarray(weights[:, own]))
    return out


def _degree(coeffs: np.ndarray) -> np.ndarray:
    """Place of each row's last coefficient that isn't 0, counted from 1."""
    return np.max((coeffs != 0) * np.arange(1, coeffs.shape[1] + 1), axis=1, initial=0)


def quick_loglik(r_ar: np.ndarray, ar: np.ndarray, ma: np.ndarray, xs: list[np.ndarray], who: np.ndarray) -> np.ndarray:
    """The log-likelihood of :func:`kalman` for the search, with vectors in place of covariance matrices.

    Row i is that of the series ``xs[who[i]]``. Rows of like orders and series
    of like length are filtered together.
    """
    columns, lengths = _stacked(xs)
    p, q = _degree(ar), _degree(ma)
    out = np.empty(who.size)
    alike = np.lexsort((p, who, lengths[who], q))
    for rows in np.split(alike, range(_BLOCK, who.size, _BLOCK)):
        top_p, top_q = p[rows].max(), q[rows].max()
        n = lengths[who[rows]]
        own = ar[rows, :top_p].T
        x = _without_lags(own, columns[: n.max()], who[rows])
        out[rows] = _filter_block(r_ar[rows, :top_p].T, own, ma[rows, :top_q].T, x, n)
    return out


def _filter_block(r_ar, ar, ma, x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log-likelihoods of series of lengths ``n``, one model a column; ``x`` holds them without their own lags.

    From the stationary start the state covariance changes by a matrix of rank
    one each step (Morf, Sidhu and Kailath, 1974), so only its vector is
    carried. As the series' own lags are taken off beforehand, an innovation acts
    on the next values through the gain less the autoregressive coefficients,
    which is 0 beyond the moving-average part once all lags are seen.
    """
    p, q, (steps, b) = len(ar), len(ma), x.shape
    size = max(p, q + 1)
    with np.errstate(all="ignore"):
        first = _first_column(r_ar, ar, ma, size)
        f = first[0]
        gain = np.zeros((size, 1, b))
        gain[:-1, 0] = first[1:] / f
        # What is still to come, for the data, a column of ones, and the vector by which the covariance changes.
        ahead = np.zeros((steps + size, 3, b))
        ahead[:steps, 0] = x
        ahead[:steps, 1] = 1.0 - np.sum(ar, axis=0)
        for t in range(min(p, steps)):
            ahead[t, 1] = 1.0 - np.sum(ar[:t], axis=0)
        ahead[: size - 1, 2] = first[1:]
        ahead[:p, 2] += ar * f
        m = -1.0 / f
        variance = np.ones((steps, b))
        effect = np.empty((size, 3, b))
        for t in range(steps):
            variance[t] = f
            if t == size:
                gain, effect = gain[:q].copy(), effect[:q]
            if not len(gain):
                break
            now, later = ahead[t], ahead[t + 1 : t + 1 + len(gain)]
            np.multiply(gain, now, out=effect)
            later -= effect
            if t % 16 == 0:
                # Too small to change anything, and slow to reckon with.
                change = later[:, 2]
                change[np.abs(change) < 1e-70] = 0.0
            scaled = m * now[2]
            after = f + scaled * now[2]
            gain[:, 0] += scaled / after * later[:, 2]
            m, f = m * f / after, after
        over = np.arange(steps)[:, None] >= n
        variance[over] = 1.0
        slog = np.sum(np.log(variance), axis=0)
        weight = np.divide(1.0, variance, out=variance)
        weight[over] = 0.0
        data, ones = ahead[:steps, 0], ahead[:steps, 1]
        sxx, s1x, s11 = (np.einsum("tb,tb,tb->b", a, c, weight) for a, c in ((data, data), (data, ones), (ones, ones)))
        sigma2 = (sxx - s1x * s1x / s11) / n
        return -0.5 * n * (LOG_2PI + np.log(sigma2) + 1.0) - 0.5 * slog


# --------------------------------------------------------------------------
# Fitting


def _closed_form(x: np.ndarray, p: int, d: int, q: int) -> ArimaFit:
    n = x.size
    fit = ArimaFit(p, d, q, n)
    if n < 2:
        return fit
    mu = float(np.mean(x))
    sigma2 = float(np.mean((x - mu) ** 2))
    if not sigma2 > 0:
        return fit
    loglik = -0.5 * n * (LOG_2PI + math.log(sigma2) + 1.0)
    fit.status, fit.mu, fit.sigma2, fit.ar, fit.ma = "ok", mu, sigma2, [], []
    fit.loglik, fit.aic = loglik, -2.0 * loglik + 2.0 * 2
    return fit


def _objective(u, ps, qs, kp, kq, xs, who):
    ar, ma = unpack(u, ps, qs, kp, kq)
    r_ar = np.tanh(np.clip(u[:, :kp], -_U_BOUND, _U_BOUND)) * (np.arange(kp) < ps[:, None])
    f = -quick_loglik(r_ar, ar, ma, xs, who) / np.array([x.size for x in xs])[who]
    return np.where(np.isfinite(f), f, np.inf)


def _to_unconstrained(coeffs: np.ndarray, sign: float) -> np.ndarray | None:
    """Coefficients -> unconstrained parameters, shrinking toward 0 until admissible."""
    a = sign * np.asarray(coeffs, dtype=float)
    for _ in range(30):
        r = coeffs_to_pacf(a)
        if r is not None and np.all(np.abs(r) < 0.97):
            return np.arctanh(r)
        a = a * 0.8
    return None


def hannan_rissanen(x: np.ndarray, p: int, q: int) -> np.ndarray:
    """Starting values by the Hannan-Rissanen two-step regression, in unconstrained form.

    A long autoregression estimates the innovations; regressing the series
    on its own lags and the lagged innovations gives ARMA coefficients,
    which are shrunk into the admissible region when needed.
    """
    n = x.size
    xc = x - x.mean()
    zeros = np.zeros(p + q)
    e = np.zeros(n)
    lead = 0
    if q > 0:
        m = int(min(max(p + q + 2, round(math.log(max(n, 2)) ** 2)), n // 3))
        if m < 1 or n - m < p + q + 5:
            return zeros
        X = np.column_stack([xc[m - i - 1 : n - i - 1] for i in range(m)])
        beta = np.linalg.lstsq(X, xc[m:], rcond=None)[0]
        e[m:] = xc[m:] - X @ beta
        lead = m
    start = lead + max(p, q)
    if n - start < p + q + 2:
        return zeros
    cols = [xc[start - i - 1 : n - i - 1] for i in range(p)] + [e[start - j - 1 : n - j - 1] for j in range(q)]
    coef = np.linalg.lstsq(np.column_stack(cols), xc[start:], rcond=None)[0]
    u_ar = _to_unconstrained(coef[:p], 1.0) if p else np.zeros(0)
    u_ma = _to_unconstrained(coef[p:], -1.0) if q else np.zeros(0)
    if u_ar is None or u_ma is None:
        return zeros
    return np.concatenate([u_ar, u_ma])


_LS_STEPS = np.array([1.0, 0.5, 0.2, 0.05, 0.01, 0.001])


def _css_objective(u, ps, qs, kp, kq, xs, who):
    """Conditional sum of squares (log of the mean squared residual), for a cheap first phase.

    Each order conditions on its own first p values, so its result doesn't
    depend on the batch. The autoregressive part is applied to the whole series at once; only the
    moving-average recursion loops over time, on (batch, q) arrays, so a pass
    costs a small fraction of a Kalman filter pass.
    """
    ar, ma = unpack(u, ps, qs, kp, kq)
    columns, lengths = _stacked([x - x.mean() for x in xs])
    squares = np.empty(who.size)
    degree = _degree(ma)
    alike = np.lexsort((who, lengths[who], degree))
    for rows in np.split(alike, range(_BLOCK, who.size, _BLOCK)):
        n, q = lengths[who[rows]], degree[rows].max()
        steps = n.max()
        e = np.zeros((steps + q, rows.size))
        e[:steps] = _without_lags(ar[rows].T, columns[:steps], who[rows])
        for t in range(kp):
            e[t, ps[rows] > t] = 0.0
        if q:
            weights = np.ascontiguousarray(ma[rows, :q].T)
            effect = np.empty_like(weights)
            for t in range(steps):
                np.multiply(weights, e[t], out=effect)
                e[t + 1 : t + 1 + q] -= effect
        e = e[:steps]
        e[np.arange(steps)[:, None] >= n] = 0.0
        squares[rows] = np.einsum("tb,tb->b", e, e)
    with np.errstate(all="ignore"):
        f = 0.5 * np.log(squares / (lengths[who] - ps))
    return np.where(np.isfinite(f), f, np.inf)


def _start_values(xs, who, ps, qs, kp, kq):
    U = np.zeros((ps.size, kp + kq))
    for i in range(ps.size):
        u0 = hannan_rissanen(xs[who[i]], int(ps[i]), int(qs[i]))
        U[i, : ps[i]] = u0[: ps[i]]
        U[i, kp : kp + qs[i]] = u0[ps[i] :]
    return U


def _bfgs_batch(x, ps, qs, objective=None, U0=None, max_iter=60, ftol=1e-9, gtol=1e-5, who=None, widths=None):
    """Minimize an objective (default: negative mean log-likelihood) for several orders at once.

    ``x`` is one series, or a list of them with ``who`` naming each row's.
    ``widths`` are the largest p and q for which ``U0`` has room, if the rows don't tell.
    Each iteration costs two or three passes over the batch: one for the
    finite-difference gradient, one for the full step along every search
    direction, and one for several shorter steps where the full one isn't good enough.
    """
    _objective_fn = objective or _objective
    m = ps.size
    xs, who = ([x], np.zeros(m, int)) if who is None else (x, who)
    kp, kq = widths or (int(ps.max(initial=0)), int(qs.max(initial=0)))
    K = kp + kq
    mask = np.concatenate([np.arange(kp) < ps[:, None], np.arange(kq) < qs[:, None]], axis=1)
    U = _start_values(xs, who, ps, qs, kp, kq) if U0 is None else U0.copy()

    def value(at, points):
        return _objective_fn(points, ps[at], qs[at], kp, kq, xs, who[at])

    f = value(np.arange(m), U)
    bad_start = np.flatnonzero(~np.isfinite(f))
    if bad_start.size:
        U[bad_start] = 0.0
        f[bad_start] = value(bad_start, U[bad_start])

    def grad(idx, Uc, fc):
        rows, dims = np.nonzero(mask[idx])
        if rows.size == 0:
            return np.zeros((idx.size, K))
        Up = Uc[rows].copy()
        Up[np.arange(rows.size), dims] += _FD_STEP
        g = np.zeros((idx.size, K))
        g[rows, dims] = (value(idx[rows], Up) - fc[rows]) / _FD_STEP
        g[~np.isfinite(g)] = 0.0
        return g

    active = np.nonzero(np.isfinite(f))[0]
    G = np.zeros((m, K))
    if active.size:
        G[active] = grad(active, U[active], f[active])
    eye = np.eye(K)[None]
    H = np.repeat(eye, m, axis=0) * (mask[:, :, None] & mask[:, None, :])
    n_steps = _LS_STEPS.size
    for turn in range(max_iter):
        if active.size == 0:
            break
        g = G[active]
        d = -np.einsum("bij,bj->bi", H[active], g)
        slope = np.einsum("bi,bi->b", g, d)
        reset = ~(slope < 0)
        if reset.any():
            H[active[reset]] = eye * (mask[active[reset]][:, :, None] & mask[active[reset]][:, None, :])
            d[reset] = -g[reset]
            slope[reset] = -np.einsum("bi,bi->b", g[reset], g[reset])
        base = np.ones(active.size)
        big = np.abs(d).max(axis=1) > 2.0
        base[big] = 2.0 / np.abs(d[big]).max(axis=1)
        alphas = base[:, None] * _LS_STEPS[None, :]
        cand = U[active][:, None, :] + alphas[:, :, None] * d[:, None, :]
        enough = f[active][:, None] + 1e-4 * alphas * slope[:, None]
        fc = np.full((active.size, n_steps), np.inf)
        fc[:, 0] = value(active, cand[:, 0])
        short = np.flatnonzero(~(fc[:, 0] <= enough[:, 0]))
        if short.size:
            tried = value(np.repeat(active[short], n_steps - 1), cand[short, 1:].reshape(-1, K))
            fc[short, 1:] = tried.reshape(short.size, n_steps - 1)
        armijo = fc <= enough
        first_ok = np.where(armijo.any(axis=1), armijo.argmax(axis=1), -1)
        best = fc.argmin(axis=1)
        pick = np.where(first_ok >= 0, first_ok, best)
        f_pick = fc[np.arange(active.size), pick]
        moved = f_pick < f[active]
        keep = active[moved]
        U_new = cand[np.arange(active.size), pick][moved]
        s_vec = U_new - U[keep]
        f_old = f[keep]
        U[keep] = U_new
        f[keep] = f_pick[moved]
        # Only rows that go on need another gradient.
        going = ~(np.abs(f_old - f[keep]) <= ftol * (1.0 + np.abs(f[keep])))
        keep, s_vec = keep[going], s_vec[going]
        if keep.size == 0 or turn == max_iter - 1:
            break
        g_new = grad(keep, U[keep], f[keep])
        y = g_new - G[keep]
        G[keep] = g_new
        sy = np.einsum("bi,bi->b", s_vec, y)
        upd = sy > 1e-12
        if upd.any():
            Hk = H[keep[upd]]
            su, yu, rho = s_vec[upd], y[upd], 1.0 / sy[upd]
            V = eye - rho[:, None, None] * su[:, :, None] * yu[:, None, :]
            Hk = np.matmul(np.matmul(V, Hk), V.transpose(0, 2, 1)) + rho[:, None, None] * su[:, :, None] * su[:, None, :]
            H[keep[upd]] = Hk * (mask[keep[upd]][:, :, None] & mask[keep[upd]][:, None, :])
        active = keep[~(np.abs(g_new).max(axis=1) <= gtol)]
    return U, f, kp, kq


def _best_of_starts(xs, who, ps, qs, kp, kq, U0, starts, kept=3, many=10):
    """The best maximum found from ``U0`` and from further starts, of which the ``kept`` most promising go on.

    Orders with more than ``many`` coefficients start from ``U0`` only, and later
    from the orders nested in them. An order's starts depend on the order
    alone, so a lone fit has the same.
    """
    m, K = U0.shape
    U = np.zeros((m, starts, K))
    U[:, 0] = U0
    f = np.full((m, starts), np.inf)
    for i in range(m):
        spread = np.random.default_rng([int(ps[i]), int(qs[i])]).normal(size=(starts - 1, ps[i] + qs[i]))
        U[i, 1:, : ps[i]], U[i, 1:, kp : kp + qs[i]] = spread[:, : ps[i]], spread[:, ps[i] :]
    row, start = np.nonzero((np.arange(starts) == 0) | (ps + qs <= many)[:, None])
    U[row, start], f[row, start], _, _ = _bfgs_batch(xs, ps[row], qs[row], U0=U[row, start], max_iter=12, who=who[row])
    rank = np.argsort(np.argsort(f, axis=1, kind="stable"), axis=1)
    row, start = np.nonzero((rank < kept) & np.isfinite(f))
    U[row, start], f[row, start], _, _ = _bfgs_batch(
        xs, ps[row], qs[row], U0=U[row, start], max_iter=60, who=who[row], widths=(kp, kq))
    best = f.argmin(axis=1)
    return U[np.arange(m), best], f[np.arange(m), best]


def _improve_from_nested(xs, U, f, ps, qs, kp, kq, rounds=3, max_iter=20):
    """Restart every order that fits worse than a smaller one nested in it from that one's optimum.

    ``U`` and ``f`` hold each series' parameters and objective for every order.
    An order whose added parameters are 0 is the smaller order, so it can't fit
    worse. Orders that a few rounds leave behind take the nested parameters.
    """
    nested = (ps[None, :] <= ps[:, None]) & (qs[None, :] <= qs[:, None])
    # White noise is nested in every order; its parameters are all 0.
    none = np.zeros(len(xs), int)
    noise = _objective(np.zeros((len(xs), kp + kq)), none, none, kp, kq, xs, np.arange(len(xs)))[:, None]
    for turn in range(rounds + 1):
        smaller = np.where(nested, f[:, None, :], np.inf)
        source, nearest = smaller.argmin(axis=2), smaller.min(axis=2)
        least = np.minimum(nearest, noise)
        behind = np.nonzero(~(f <= least + 1e-9) & np.isfinite(least))
        who, row = behind
        if not who.size:
            break
        start = np.where((noise <= nearest)[behind][:, None], 0.0, U[who, source[behind]])
        if turn < rounds:
            V, g, _, _ = _bfgs_batch(xs, ps[row], qs[row], U0=start, max_iter=max_iter, who=who, widths=(kp, kq))
            better = g < f[behind]
            U[who[better], row[better]], f[who[better], row[better]] = V[better], g[better]
        else:
            U[behind], f[behind] = start, least[behind]
    return U


def _alike(chosen: list[list[int]]) -> dict[tuple[int, ...], list[int]]:
    """The series by the orders chosen for them, without those that have none."""
    groups: dict[tuple[int, ...], list[int]] = {}
    for k, at in enumerate(chosen):
        if at:
            groups.setdefault(tuple(at), []).append(k)
    return groups


def fit_starts(series, orders, starts: int = 12) -> list[list[tuple[np.ndarray, float] | None]]:
    """For each series, each order's best parameters found from its own starts, in unconstrained form, with their objective.

    Every order is fitted as if alone, so orders and series may be dealt to any
    number of tasks; :func:`finish_orders` then compares a series' orders. None
    stands for orders that need no search or can't be fitted.
    """
    out: list[list[tuple[np.ndarray, float] | None]] = [[None] * len(orders) for _ in series]
    for d in {d for _, d, _ in orders}:
        every = [difference(z, d) for z in series]
        chosen = [
            [i for i, (p, di, q) in enumerate(orders) if di == d and p + q and x.size >= p + q + 2 and np.ptp(x) != 0]
            for x in every
        ]
        for at, members in _alike(chosen).items():
            xs = [every[k] for k in members]
            who = np.repeat(np.arange(len(xs)), len(at))
            ps, qs = np.array([(orders[i][0], orders[i][2]) for i in at] * len(xs)).T
            # Cheap conditional-sum-of-squares phase, then exact maximum likelihood.
            U, _, kp, kq = _bfgs_batch(xs, ps, qs, objective=_css_objective, max_iter=80, ftol=1e-10, who=who)
            U, f = _best_of_starts(xs, who, ps, qs, kp, kq, U, starts)
            for k, i, u, fi, p, q in zip(np.repeat(members, len(at)), at * len(xs), U, f, ps, qs):
                out[k][i] = np.concatenate([u[:p], u[kp : kp + q]]), float(fi)
    return out


def finish_orders(series, orders, found) -> list[list[ArimaFit]]:
    """Each series' fits of all ``orders`` from what :func:`fit_starts` found; failures are recorded."""
    series = [np.asarray(z, dtype=float) for z in series]
    fits = [[ArimaFit(p, d, q, max(z.size - d, 0)) for p, d, q in orders] for z in series]
    for d in {d for _, d, _ in orders}:
        every = [difference(z, d) for z in series]
        for x, own in zip(every, fits):
            for i, (p, di, q) in enumerate(orders):
                if di == d and p == q == 0:
                    own[i] = _closed_form(x, p, d, q)
        chosen = [[i for i, (_, di, _) in enumerate(orders) if di == d and own[i] is not None] for own in found]
        for at, members in _alike(chosen).items():
            ps, qs = np.array([(orders[i][0], orders[i][2]) for i in at]).T
            kp, kq = int(ps.max()), int(qs.max())
            U = np.zeros((len(members), len(at), kp + kq))
            for k, own in zip(members, U):
                for u, i, p, q in zip(own, at, ps, qs):
                    u[:p], u[kp : kp + q] = found[k][i][0][:p], found[k][i][0][p:]
            f = np.array([[found[k][i][1] for i in at] for k in members])
            U = _improve_from_nested([every[k] for k in members], U, f, ps, qs, kp, kq)
            for k, own in zip(members, U):
                _report(every[k], own, ps, qs, kp, kq, [fits[k][i] for i in at])
    return fits


def _report(x, U, ps, qs, kp, kq, fits) -> None:
    """Fill in the fits of one series at the parameters ``U``."""
    ar, ma = unpack(U, ps, qs, kp, kq)
    # Extended precision for what is reported: near a unit root double precision loses digits.
    res = kalman(ar.astype(np.longdouble), ma.astype(np.longdouble), x.astype(np.longdouble))
    for row, fit in enumerate(fits):
        ll = res["loglik"][row]
        if np.isfinite(ll):
            fit.status = "ok"
            fit.mu = float(res["mu"][row])
            fit.sigma2 = float(res["sigma2"][row])
            fit.ar = [float(v) for v in ar[row, : fit.p]]
            fit.ma = [float(v) for v in ma[row, : fit.q]]
            fit.loglik = float(ll)
            fit.aic = -2.0 * fit.loglik + 2.0 * (fit.p + fit.q + 2)


def nested_orders(orders) -> list[tuple[int, int, int]]:
    """The orders and all smaller ones nested in them, on which their fits depend."""
    return sorted({(p, d, q) for top_p, d, top_q in orders for p in range(top_p + 1) for q in range(top_q + 1)})


def fit_orders(z, orders) -> list[ArimaFit]:
    """Fit every (p, d, q) in ``orders`` to the series ``z``; failures are recorded."""
    orders = [tuple(int(v) for v in o) for o in orders]
    every = nested_orders(orders)
    fits = dict(zip(every, finish_orders([z], every, fit_starts([z], every))[0]))
    return [fits[o] for o in orders]


def exact_loglik(z, p, d, q, mu, sigma2, ar, ma) -> float:
    """Exact Gaussian log-likelihood at given parameters (no profiling of mu or sigma2)."""
    x = difference(z, d).astype(np.longdouble) - mu
    n = x.size
    ar_a = np.array([list(ar)], np.longdouble) if p else np.zeros((1, 0), np.longdouble)
    ma_a = np.array([list(ma)], np.longdouble) if q else np.zeros((1, 0), np.longdouble)
    T, Q, P = _system(ar_a, ma_a)
    T, Q, P = T[0], Q[0], P[0]
    a = np.zeros(T.shape[0], np.longdouble)
    ll = 0.0
    for t in range(n):
        F = P[0, 0] * sigma2
        v = x[t] - a[0]
        ll += -0.5 * (LOG_2PI + np.log(F) + v * v / F)
        k = T @ P[:, 0] / P[0, 0]
        a = T @ a + k * v
        P = T @ P @ T.T + Q - np.outer(k, T @ P[:, 0])
    return float(ll)


# --------------------------------------------------------------------------
# Forecasts and in-sample predictions


def _single(fit: ArimaFit):
    ar = np.array([fit.ar or []], dtype=float).reshape(1, -1)
    ma = np.array([fit.ma or []], dtype=float).reshape(1, -1)
    return ar, ma


def forecast(z, fit: ArimaFit, horizon: int = 52, z_level: float = Z_95):
    """h-step forecasts of the undifferenced series with standard errors and bounds.

    Returns arrays (forecast, stderr, lower, upper) of length ``horizon``.
    The mean squared error is exact given the data and the fitted
    parameters: the filter's final state covariance is carried through the
    forecast recursion, and the state is augmented by d running sums that
    undo the differencing.
    """
    z = np.asarray(z, dtype=float)
    d = fit.d
    x = difference(z, d)
    ar, ma = _single(fit)
    res = kalman(ar, ma, x - fit.mu)
    a = res["a"][0, :, 0]
    P = res["P"][0]
    T, Q = res["T"][0], res["Q"][0]
    r = T.shape[0]
    m = r + d
    A = np.zeros((m, m))
    A[:r, :r] = T
    for k in range(d):
        A[r + k, 0] = 1.0
        A[r + k, r : r + k + 1] = 1.0
    Qa = np.zeros((m, m))
    Qa[:r, :r] = Q
    sa = np.concatenate([a, np.zeros(d)])
    Pa = np.zeros((m, m))
    Pa[:r, :r] = P
    x_mean = np.empty(horizon)
    var = np.empty(horizon)
    for h in range(horizon):
        x_mean[h] = fit.mu + sa[0]
        if d == 0:
            var[h] = Pa[0, 0]
        sa = A @ sa
        Pa = A @ Pa @ A.T + Qa
        if d > 0:
            var[h] = Pa[m - 1, m - 1]
    means = x_mean
    for k in range(d - 1, -1, -1):
        means = difference(z, k)[-1] + np.cumsum(means)
    stderr = np.sqrt(np.maximum(var * fit.sigma2, 0.0))
    return means, stderr, means - z_level * stderr, means + z_level * stderr


def one_step_predictions(z, fit: ArimaFit) -> np.ndarray:
    """One-step predictions of the differenced series at positions 1..n of ``z``.

    Position k predicts the d-times differenced value at index k of ``z``
    given the values before it; position n lies one step past the data.
    """
    z = np.asarray(z, dtype=float)
    n = z.size
    x = difference(z, fit.d)
    ar, ma = _single(fit)
    res = kalman(ar, ma, x - fit.mu, keep_path=True)
    preds = fit.mu + res["path"][:, 0, 0]  # predictions for x[0..len(x)]
    # x index j corresponds to z index j + d
    out = np.empty(n)
    for k in range(1, n + 1):
        j = k - fit.d
        out[k - 1] = preds[j] if 0 <= j < preds.size else fit.mu
    return out
