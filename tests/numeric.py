"""Independent NumPy solutions used to check Spark fits."""

from __future__ import annotations

import numpy as np


def ols(x: np.ndarray, y: np.ndarray, intercept: bool = True) -> tuple[np.ndarray, float]:
    a = np.column_stack([x, np.ones(len(y))]) if intercept else x
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    return (sol[:-1], float(sol[-1])) if intercept else (sol, 0.0)


def ridge(x: np.ndarray, y: np.ndarray, lam: float) -> tuple[np.ndarray, float]:
    """min SSE/(2n) + lam/(2 sd_y) sum (sd_j b_j)^2, population sds, free intercept."""
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    n = len(y)
    sd = xc.std(axis=0)
    sd_y = yc.std()
    a = xc.T @ xc / n + (lam / sd_y) * np.diag(sd**2)
    b = np.linalg.solve(a, xc.T @ yc / n)
    return b, float(y.mean() - x.mean(axis=0) @ b)


def elastic_net_kkt(x, y, beta, intercept, lam, alpha, fit_intercept=True) -> float:
    """Largest violation of the optimality conditions, relative to the L1 scale."""
    n = len(y)
    if fit_intercept:
        xc, yc = x - x.mean(axis=0), y - y.mean()
        sd, sd_y = xc.std(axis=0), yc.std()
    else:
        xc, yc = x, y
        sd, sd_y = (x - x.mean(axis=0)).std(axis=0), (y - y.mean()).std()
    resid = yc - xc @ beta
    grad = -(xc.T @ resid) / n + lam * (1 - alpha) / sd_y * sd**2 * beta
    worst = 0.0
    for j in range(len(beta)):
        t = lam * alpha * sd[j]
        if sd[j] == 0:
            continue
        if beta[j] != 0:
            v = abs(grad[j] + t * np.sign(beta[j]))
        else:
            v = max(abs(grad[j]) - t, 0.0)
        worst = max(worst, v / max(t, 1e-12) if t else v)
    return worst


def logistic_newton(x: np.ndarray, y: np.ndarray, iters: int = 50) -> tuple[np.ndarray, float]:
    a = np.column_stack([x, np.ones(len(y))])
    mu, sd = a.mean(axis=0), a.std(axis=0)
    sd[-1] = 1.0
    mu[-1] = 0.0
    z = (a - mu) / sd
    b = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ b))
        g = z.T @ (y - p)
        h = (z * (p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(h, g)
        b += step
        if np.max(np.abs(step)) < 1e-13:
            break
    coef = b / sd
    coef[-1] = b[-1] - np.sum(b[:-1] * mu[:-1] / sd[:-1])
    return coef[:-1], float(coef[-1])


def lloyd(x: np.ndarray, centers: np.ndarray, rounds: int) -> np.ndarray:
    c = centers.copy()
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(len(c)):
            if (lab == j).any():
                c[j] = x[lab == j].mean(axis=0)
    return c


def assign(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, float]:
    d = ((x[:, None, :] - np.asarray(centers)[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), float(d.min(axis=1).sum())


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a + m2 - 1) * (a + m2)), -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return h


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    import math

    if t == 0.0:
        return 1.0
    x, one_minus_x = df / (df + t * t), t * t / (df + t * t)
    a, b = df / 2.0, 0.5
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(one_minus_x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, one_minus_x) / b


def squared_silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per-row squared Euclidean silhouette by comparing every pair of rows."""
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    out = np.zeros(len(x))
    clusters = np.unique(labels)
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in clusters if c != labels[i])
        out[i] = 0.0 if a == b else (1 - a / b if a < b else b / a - 1)
    return out
