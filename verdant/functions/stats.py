"""Tail probabilities of test statistics.

Spark has no error function or incomplete gamma, so these run as vectorised
pandas UDFs; they are applied to one aggregated row per column, never to raw rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def kolmogorov_tail(lam: float) -> float:
    """P(K > lam) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lam^2), 1 at lam 0, clipped to [0, 1]."""
    if lam is None or (isinstance(lam, float) and math.isnan(lam)):
        return float("nan")
    if lam <= 0:
        return 1.0
    total = 0.0
    for k in range(1, 201):
        term = math.exp(-2.0 * k * k * lam * lam)
        total += term if k % 2 == 1 else -term
        if term < 1e-300:
            break
    return min(1.0, max(0.0, 2.0 * total))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        p = total * math.exp(-x + a * math.log(x) - gln)
        return max(0.0, 1.0 - p)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, h * math.exp(-x + a * math.log(x) - gln))


def chi2_sf(stat: float, dof: int) -> float:
    """Upper tail of the chi-square distribution; 1 when there are no degrees of freedom."""
    if stat is None or dof is None:
        return None
    if dof <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, stat / 2.0)


def normal_two_sided(z: float) -> float:
    """2 (1 - Phi(|z|))."""
    if z is None:
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _maybe(fn, *cols):
    return [None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in row) else fn(*row)
            for row in zip(*cols)]


def _series(fn, *cols: pd.Series) -> pd.Series:
    return pd.Series(_maybe(fn, *[c.tolist() for c in cols]), dtype="float64")


_UDFS: dict = {}


def _udf(name: str, fn):
    """Create the vectorised UDF on first use, once a session exists."""
    if name not in _UDFS:
        _UDFS[name] = F.pandas_udf(fn, "double")
    return _UDFS[name]


def _chi2_series(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _series(lambda s, d: chi2_sf(float(s), int(d)), stat, dof)


def _normal_series(z: pd.Series) -> pd.Series:
    return _series(normal_two_sided, z)


def _erf_series(x: pd.Series) -> pd.Series:
    return _series(math.erf, x)


def ks_pvalue(lam: Column) -> Column:
    """Kolmogorov tail as a JVM expression.

    The usual series converges slowly near 0, where its transformed twin is exact after a few terms.
    """
    x = lam.cast("double")
    terms = F.sequence(F.lit(1), F.lit(20))
    high = 2 * F.aggregate(terms, F.lit(0.0), lambda acc, k: acc + F.when(k % 2 == 1, 1.0).otherwise(-1.0)
                           * F.exp(-2.0 * k * k * x * x))
    odd = lambda k: (2 * k - 1) * (2 * k - 1)
    low = 1 - math.sqrt(2 * math.pi) / x * F.aggregate(
        terms, F.lit(0.0), lambda acc, k: acc + F.exp(-odd(k) * (math.pi ** 2 / 8) / (x * x)))
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
            .when(x <= 1e-6, F.lit(1.0))
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(x < 1, low).otherwise(high)))))


def chi2_pvalue(stat: Column, dof: Column) -> Column:
    """Chi-square upper tail as a column."""
    return _udf("chi2", _chi2_series)(stat.cast("double"), dof.cast("bigint"))


def normal_pvalue(z: Column) -> Column:
    """Two-sided normal p-value as a column."""
    return _udf("normal", _normal_series)(z.cast("double"))


def erf(x: Column) -> Column:
    """The error function as a column."""
    return _udf("erf", _erf_series)(x.cast("double"))
