"""Distributed maximum-likelihood fits that MLlib lacks: beta regression, Cox, least squares.

Each iteration is one Spark job: every task folds its rows (an Arrow batch at
a time, with NumPy) into partial sums of the log-likelihood, gradient and
information matrix, and Spark adds the partials. Only these sums, whose size
is fixed by the number of inputs, reach the driver, which solves a small
linear system for the next step (step halving keeps every step uphill).
The prepared design rows are persisted for the duration of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.special import digamma, gammaln, trigamma

MU_EPS = 1e-6
Y_EPS = 1e-4
TASKS_PER_CORE = 2


@dataclass
class FitResult:
    terms: list[str]
    estimates: np.ndarray
    converged: bool
    iterations: int
    loglik: float

    def as_rows(self):
        return [(t, float(e), bool(self.converged)) for t, e in zip(self.terms, self.estimates)]


def strict_sum(column: str) -> Column:
    """Sum that is NaN if a value is missing: Arrow turns the NaN of a task's partial sum into NULL."""
    return F.when(F.count(column) == F.count(F.lit(1)), F.sum(column)).otherwise(F.lit(float("nan")))


def gathered(df: DataFrame) -> DataFrame:
    """The rows in a few partitions for each core, as a pass over them starts a Python task for each."""
    return df.coalesce(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)


def partition_sums(df: DataFrame, fold, size: int) -> np.ndarray:
    """Σ over all rows of ``fold(pandas batch) -> vector of length size``; NaN where a task's part is NaN.

    Each task folds its rows into one vector; the vectors are exploded into
    (position, value) pairs and summed by position, so the reduction is an
    ordinary partial-then-final aggregate whatever the number of tasks, and
    only ``size`` numbers reach the driver.
    """
    def run(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                acc += fold(pdf)
        yield pd.DataFrame({"pos": np.arange(size, dtype=np.int32), "value": acc})
    parts = gathered(df).mapInPandas(run, "pos int, value double")
    out = np.zeros(size)
    for r in parts.groupBy("pos").agg(strict_sum("value").alias("value")).collect():
        out[r["pos"]] = r["value"]
    return out


def require_finite(stats, inputs: list[str]) -> None:
    """Stop a fit whose first sums aren't finite: some input or outcome isn't a number."""
    if not np.all(np.isfinite(np.hstack([np.ravel(s) for s in stats]))):
        raise ValueError(f"rows with missing or infinite values reached the fit on {', '.join(inputs)}")


def _design(pdf: pd.DataFrame, inputs: list[str]) -> np.ndarray:
    x = pdf[inputs].to_numpy(dtype=float)
    return np.hstack([np.ones((len(pdf), 1)), x])


def beta_stats(pdf: pd.DataFrame, inputs: list[str], y_col: str, theta: np.ndarray) -> np.ndarray:
    """log-likelihood, score and expected information of the beta regression at theta."""
    p = len(inputs) + 1
    X = _design(pdf, inputs)
    y = np.clip(pdf[y_col].to_numpy(dtype=float), Y_EPS, 1 - Y_EPS)
    b, phi = theta[:p], float(np.exp(theta[p]))
    mu = np.clip(1.0 / (1.0 + np.exp(-(X @ b))), MU_EPS, 1 - MU_EPS)
    a1, a2 = mu * phi, (1 - mu) * phi
    ly, l1y = np.log(y), np.log1p(-y)
    ll = np.sum(gammaln(np.array([phi]))[0] - gammaln(a1) - gammaln(a2) + (a1 - 1) * ly + (a2 - 1) * l1y)
    ystar, mustar = ly - l1y, digamma(a1) - digamma(a2)
    dmu = mu * (1 - mu)
    u_b = X.T @ (phi * (ystar - mustar) * dmu)
    u_phi = np.sum(mu * (ystar - mustar) + l1y - digamma(a2) + digamma(np.array([phi]))[0])
    t1, t2 = trigamma(a1), trigamma(a2)
    w = phi * (t1 + t2) * dmu * dmu
    k_bb = phi * (X.T * w) @ X
    c = phi * (t1 * mu - t2 * (1 - mu))
    k_bphi = X.T @ (c * dmu)
    k_phiphi = np.sum(t1 * mu * mu + t2 * (1 - mu) ** 2 - trigamma(np.array([phi]))[0])
    n = p + 1
    K = np.zeros((n, n))
    K[:p, :p] = k_bb
    K[:p, p] = K[p, :p] = phi * k_bphi
    K[p, p] = phi * phi * k_phiphi
    U = np.append(u_b, phi * u_phi)
    return np.concatenate([[ll], U, K.ravel()])


def beta_loglik_and_grad(df: DataFrame, inputs: list[str], y_col: str, theta: np.ndarray):
    n = len(inputs) + 2
    s = partition_sums(df, lambda pdf: beta_stats(pdf, inputs, y_col, theta), 1 + n + n * n)
    return s[0], s[1:1 + n], s[1 + n:].reshape(n, n)


def fit_beta_regression(df: DataFrame, inputs: list[str], y_col: str, max_iter: int = 500,
                        tol: float = 1e-10) -> FitResult:
    """Maximum-likelihood beta regression with a logit mean and log precision (Fisher scoring).

    Starts at (logit(mean y), 0, ln 5), as is usual for this model.
    """
    data = df.select(*inputs, y_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ybar = data.agg(F.avg(F.least(F.greatest(F.col(y_col), F.lit(Y_EPS)), F.lit(1 - Y_EPS)))).collect()[0][0]
        if ybar is None:
            raise ValueError("no rows to fit")
        theta = np.zeros(len(inputs) + 2)
        theta[0] = np.log(ybar / (1 - ybar))
        theta[-1] = np.log(5.0)
        ll, U, K = beta_loglik_and_grad(data, inputs, y_col, theta)
        require_finite([ll, U, K], inputs)
        converged, it = False, 0
        for it in range(1, max_iter + 1):
            try:
                step = np.linalg.solve(K, U)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(K, U, rcond=None)[0]
            scale, climbed = 1.0, True
            while True:
                cand = theta + scale * step
                ll_c, U_c, K_c = beta_loglik_and_grad(data, inputs, y_col, cand)
                if np.isfinite(ll_c) and ll_c >= ll - 1e-12 * abs(ll):
                    break
                scale /= 2.0
                if scale < 1e-10:
                    climbed = False
                    break
            if not climbed:
                break  # No step improves the likelihood: keep the estimate, not converged.
            gain = ll_c - ll
            theta, ll, U, K = cand, ll_c, U_c, K_c
            if np.max(np.abs(scale * step)) < 1e-9 * (1 + np.max(np.abs(theta))) or abs(gain) < tol * (1 + abs(ll)):
                converged = np.all(np.isfinite(theta))
                break
        terms = ["intercept", *inputs, "log_phi"]
        return FitResult(terms, theta, bool(converged), it, float(ll))
    finally:
        data.unpersist()


def logistic_stats(pdf: pd.DataFrame, inputs: list[str], y_col: str, w_col: str,
                   b: np.ndarray) -> np.ndarray:
    """Weighted log-loss, its gradient and Hessian at b (b[0] is the intercept)."""
    X = _design(pdf, inputs)
    y = pdf[y_col].to_numpy(dtype=float)
    w = pdf[w_col].to_numpy(dtype=float)
    z = X @ b
    # ln(1 + e^z) − y·z is the log-loss of one row, written to stay finite for large |z|.
    loss = np.sum(w * (np.logaddexp(0.0, z) - y * z))
    p = 1.0 / (1.0 + np.exp(-z))
    grad = X.T @ (w * (p - y))
    hess = (X.T * (w * p * (1.0 - p))) @ X
    return np.concatenate([[loss], grad, hess.ravel()])


def fit_logistic(df: DataFrame, inputs: list[str], y_col: str, w_col: str, l2: float = 1.0,
                 max_iter: int = 100) -> FitResult:
    """Minimise Σ w·logloss + (l2/2)·‖b‖² (intercept unpenalised) by Newton's method.

    The objective is strictly convex, so each Newton step (with halving when
    it would not decrease the objective) moves to the unique minimum in a few
    passes over the data; each pass is one Spark job.
    """
    data = df.select(*inputs, y_col, w_col).persist(StorageLevel.MEMORY_AND_DISK)
    k = len(inputs) + 1
    penalty = np.full(k, float(l2))
    penalty[0] = 0.0

    def evaluate(b):
        s = partition_sums(data, lambda pdf: logistic_stats(pdf, inputs, y_col, w_col, b), 1 + k + k * k)
        f = s[0] + 0.5 * float(np.sum(penalty * b * b))
        return f, s[1:1 + k] + penalty * b, s[1 + k:].reshape(k, k) + np.diag(penalty)

    try:
        b = np.zeros(k)
        f, g, H = evaluate(b)
        require_finite([f, g, H], inputs)
        converged, it = False, 0
        for it in range(1, max_iter + 1):
            try:
                step = -np.linalg.solve(H, g)
            except np.linalg.LinAlgError:
                step = -np.linalg.lstsq(H, g, rcond=None)[0]
            scale, climbed = 1.0, True
            while True:
                cand = b + scale * step
                f_c, g_c, H_c = evaluate(cand)
                if np.isfinite(f_c) and f_c <= f + 1e-12 * abs(f):
                    break
                scale /= 2.0
                if scale < 1e-10:
                    climbed = False
                    break
            if not climbed:
                break  # No step lowers the objective: keep the estimate, not converged.
            b, f, g, H = cand, f_c, g_c, H_c
            if np.max(np.abs(scale * step)) < 1e-10 * (1 + np.max(np.abs(b))):
                converged = bool(np.all(np.isfinite(b)))
                break
        return FitResult(["intercept", *inputs], b, converged, it, -float(f))
    finally:
        data.unpersist()


def fit_least_squares(df: DataFrame, inputs: list[str], y_col: str) -> FitResult:
    """Ordinary least squares with an intercept; the minimum-norm solution if inputs are collinear."""
    p = len(inputs) + 1

    def fold(pdf):
        X = _design(pdf, inputs)
        y = pdf[y_col].to_numpy(dtype=float)
        return np.concatenate([(X.T @ X).ravel(), X.T @ y])
    s = partition_sums(df.select(*inputs, y_col), fold, p * p + p)
    require_finite([s], inputs)
    xtx, xty = s[:p * p].reshape(p, p), s[p * p:]
    beta = np.linalg.pinv(xtx) @ xty
    return FitResult(["intercept", *inputs], beta, True, 1, float("nan"))


def cox_stats_by_duration(df: DataFrame, inputs: list[str], beta: np.ndarray) -> pd.DataFrame:
    """Per distinct duration: events, Σe^η, Σx·e^η, Σxxᵀ·e^η and Σx over events."""
    p = len(inputs)
    size = 2 + p + p * p + p

    def run(batches):
        acc: dict[float, np.ndarray] = {}
        for pdf in batches:
            if not len(pdf):
                continue
            X = pdf[inputs].to_numpy(dtype=float)
            r = np.exp(X @ beta)
            dur = pdf["duration"].to_numpy(dtype=float)
            ev = pdf["event"].to_numpy(dtype=float)
            for u in np.unique(dur):
                m = dur == u
                Xm, rm, em = X[m], r[m], ev[m]
                vec = np.concatenate([[em.sum(), rm.sum()], Xm.T @ rm, ((Xm.T * rm) @ Xm).ravel(), Xm.T @ em])
                acc[u] = acc.get(u, 0) + vec
        if acc:
            keys = np.array(list(acc.keys()), dtype=float)
            vals = np.vstack(list(acc.values()))
            yield pd.DataFrame({"duration": np.repeat(keys, size),
                                "pos": np.tile(np.arange(size, dtype=np.int32), len(keys)),
                                "value": vals.ravel()})
    # Partial sums per (duration, position): a table of (distinct durations × size) rows.
    parts = gathered(df).mapInPandas(run, "duration double, pos int, value double")
    rows = parts.groupBy("duration", "pos").agg(strict_sum("value").alias("value")).collect()
    dur = np.array(sorted({r["duration"] for r in rows}))
    mat = np.zeros((len(dur), size))
    index = {d: i for i, d in enumerate(dur)}
    for r in rows:
        mat[index[r["duration"]], r["pos"]] = r["value"]
    return dur, mat


def cox_loglik_grad_hess(dur, mat, p, beta):
    d = mat[:, 0]
    s0 = mat[:, 1]
    s1 = mat[:, 2:2 + p]
    s2 = mat[:, 2 + p:2 + p + p * p].reshape(-1, p, p)
    xe = mat[:, 2 + p + p * p:].sum(axis=0)
    # Risk sets: totals over durations at or above each duration (rows are sorted ascending).
    S0 = np.cumsum(s0[::-1])[::-1]
    S1 = np.cumsum(s1[::-1], axis=0)[::-1]
    S2 = np.cumsum(s2[::-1], axis=0)[::-1]
    ev = d > 0
    ll = float(xe @ beta - np.sum(d[ev] * np.log(S0[ev])))
    g = xe - np.sum((d[ev] / S0[ev])[:, None] * S1[ev], axis=0)
    mean = S1[ev] / S0[ev][:, None]
    info = np.sum(d[ev][:, None, None] * (S2[ev] / S0[ev][:, None, None]
                                          - mean[:, :, None] * mean[:, None, :]), axis=0)
    return ll, g, info


def fit_cox(df: DataFrame, inputs: list[str], max_iter: int = 200, tol: float = 1e-12) -> FitResult:
    """Cox proportional hazards by Newton's method on the Breslow partial likelihood (no intercept)."""
    data = df.select(*inputs, "duration", "event").persist(StorageLevel.MEMORY_AND_DISK)
    p = len(inputs)
    try:
        beta = np.zeros(p)
        dur, mat = cox_stats_by_duration(data, inputs, beta)
        if mat.size == 0 or mat[:, 0].sum() == 0:
            return FitResult(list(inputs), beta, False, 0, float("nan"))
        ll, g, info = cox_loglik_grad_hess(dur, mat, p, beta)
        require_finite([ll, g, info], inputs)
        converged, it = False, 0
        for it in range(1, max_iter + 1):
            try:
                step = np.linalg.solve(info, g)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(info, g, rcond=None)[0]
            scale, climbed = 1.0, True
            while True:
                cand = beta + scale * step
                dur, mat = cox_stats_by_duration(data, inputs, cand)
                ll_c, g_c, info_c = cox_loglik_grad_hess(dur, mat, p, cand)
                if np.isfinite(ll_c) and ll_c >= ll - 1e-12 * abs(ll):
                    break
                scale /= 2.0
                if scale < 1e-10:
                    climbed = False
                    break
            if not climbed:
                break  # No step improves the likelihood: keep the estimate, not converged.
            gain = ll_c - ll
            beta, ll, g, info = cand, ll_c, g_c, info_c
            if np.max(np.abs(scale * step)) < 1e-10 * (1 + np.max(np.abs(beta))) or abs(gain) < tol * (1 + abs(ll)):
                converged = bool(np.all(np.isfinite(beta)))
                break
        return FitResult(list(inputs), beta, converged, it, ll)
    finally:
        data.unpersist()
