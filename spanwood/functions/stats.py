"""Student-t critical values as a vectorized column function.

Spark SQL has no t distribution, so the two-sided 95% critical value is
computed inside the executors: the t CDF comes from the regularized
incomplete beta function (continued fraction), and the quantile from
bisection, all on NumPy arrays of degrees of freedom.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a, b, x, iters: int = 300):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        # Stop once every fraction has converged to double precision.
        if np.all(np.abs(step - 1.0) < 1e-15):
            break
    return h


def _betainc(a, b, x):
    """Regularized incomplete beta I_x(a, b) for arrays."""
    lg = np.vectorize(math.lgamma)
    x = np.clip(x, 0.0, 1.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        front = np.exp(lg(a + b) - lg(a) - lg(b)
                       + a * np.log(np.where(x > 0, x, 1.0))
                       + b * np.log(np.where(x < 1, 1.0 - x, 1.0)))
        direct = x < (a + 1.0) / (a + b + 2.0)
        res = np.where(direct,
                       front * _betacf(a, b, x) / a,
                       1.0 - front * _betacf(b, a, 1.0 - x) / b)
    res = np.where(x <= 0, 0.0, res)
    return np.where(x >= 1, 1.0, res)


# Standard normal 0.975 quantile, used by the large-df expansion.
Z_975 = 1.959963984540054


def _t975_asymptotic(v):
    """Cornish-Fisher expansion of t(0.975, v); error below 1e-12 for v > 200."""
    z = Z_975
    return (z + (z**3 + z) / (4 * v)
            + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * v**2)
            + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * v**3)
            + (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / (92160 * v**4))


def t_quantile(p: float, df) -> np.ndarray:
    """Quantile of Student's t at probability ``p`` (> 0.5) for each df."""
    df = np.asarray(df, dtype=float)
    lo = np.zeros_like(df)
    hi = np.full_like(df, 1.0e3)
    tail = 1.0 - p
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        upper = 0.5 * _betainc(df / 2.0, np.full_like(df, 0.5), df / (df + mid * mid))
        above = upper > tail          # still left of the quantile
        lo = np.where(above, mid, lo)
        hi = np.where(above, hi, mid)
    return 0.5 * (lo + hi)


# Critical values already solved in this worker, by degrees of freedom.
_T975_SOLVED: dict[float, float] = {}


@F.pandas_udf(T.DoubleType())
def _t975(dof: pd.Series) -> pd.Series:
    vals = dof.to_numpy(dtype=float, na_value=np.nan)
    out = np.full(vals.shape, np.nan)
    ok = np.isfinite(vals) & (vals >= 1)
    small = ok & (vals <= 200)
    large = ok & (vals > 200)
    if small.any():
        # Degrees of freedom repeat across rows: solve each distinct value once.
        uniq, inverse = np.unique(vals[small], return_inverse=True)
        missing = [u for u in uniq.tolist() if u not in _T975_SOLVED]
        if missing:
            _T975_SOLVED.update(zip(missing, t_quantile(0.975, missing).tolist()))
        out[small] = np.array([_T975_SOLVED[u] for u in uniq.tolist()])[inverse]
    if large.any():
        out[large] = _t975_asymptotic(vals[large])
    return pd.Series(out).where(ok, None)


# Marked non-deterministic only so that the optimizer never copies the call
# into a pushed-down filter, which would run the Python worker twice.
_t975_once = _t975.asNondeterministic()


def t_critical_975(dof) -> Column:
    """t(0.975, dof): the two-sided 95% critical value; NULL when dof < 1."""
    c = F.col(dof) if isinstance(dof, str) else dof
    return F.when(c >= 1, _t975_once(c.cast("double")))


# Ship this module's code with the UDF so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
