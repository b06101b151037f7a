"""Scoring kernels of the purchase (BG/NBD) and spend (Gamma-Gamma) models.

Notation: x = repeat-purchase count used by the model (here: distinct invoices),
t_x = weeks from first to last purchase, T = weeks from first purchase to the
analysis date, all per customer.

Expected purchases in the next t weeks (Fader, Hardie and Lee 2005):

    E(t) = (a+b+x-1)/(a-1) * (1 - G) / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+t_x))^(r+x))
    G    = (1-z)^(a-1) * 2F1(a+b-1-r, a-1; a+b+x-1; z),  z = t/(alpha+T+t)

The Gauss series is summed with Euler's transformation, which stays finite for
customers with thousands of purchases; the ratio in the denominator is taken in
log space.  The series runs, vectorised over a batch of customers, until every
row's next term is negligible, so it is exact to double precision rather than
cut at a fixed term count.

Spend per purchase (Gamma-Gamma): V = p (gamma + x m) / (p x + q - 1).
Lifetime value over H months: sum over i = 1..H of V (E(i w) - E((i-1) w)) / (1+d)^i.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weeks per month used to turn monthly horizons into weeks.
WEEKS_PER_MONTH = 4.345
# Monthly discount rate of future revenue.
MONTHLY_DISCOUNT = 0.01
_EPS = 1e-17
# Safety stop for the series; z < 1 always converges long before this.
_MAX_TERMS = 5_000_000


class SeriesDidNotConverge(ArithmeticError):
    pass


def hyp2f1_minus_one(A, B, C, z):
    """2F1(A, B; C; z) - 1 by its power series, elementwise over equally shaped arrays."""
    term = np.ones_like(z)
    total = np.zeros_like(z)
    active = np.ones(z.shape, dtype=bool)
    j = 0
    while active.any():
        term = np.where(active, term * (A + j) * (B + j) / ((C + j) * (j + 1.0)) * z, 0.0)
        total = total + term
        j += 1
        if j > 3:
            active = np.abs(term) > _EPS * np.maximum(np.abs(total), 1e-300)
            active &= term != 0.0
        if j > _MAX_TERMS:
            raise SeriesDidNotConverge("hypergeometric series did not converge")
    return total


def expected_purchases_np(t, x, t_x, T_, r, alpha, a, b):
    """E(t) elementwise (NumPy broadcasting)."""
    t, x, t_x, T_, r, alpha, a, b = np.broadcast_arrays(
        *[np.asarray(v, dtype="float64") for v in (t, x, t_x, T_, r, alpha, a, b)]
    )
    z = t / (alpha + T_ + t)
    s = hyp2f1_minus_one(a + b - 1.0 - r, a - 1.0, a + b + x - 1.0, z)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        log_g = (a - 1.0) * np.log1p(-z) + np.log1p(s)
        one_minus_g = -np.expm1(log_g)
        lead = (a + b + x - 1.0) / (a - 1.0)
        pos = x > 0
        log_ratio = np.where(
            pos,
            np.log(a) - np.log(np.where(pos, b + x - 1.0, 1.0)) + (r + x) * (np.log(alpha + T_) - np.log(alpha + t_x)),
            -np.inf,
        )
        softplus = np.maximum(log_ratio, 0.0) + np.log1p(np.exp(-np.abs(log_ratio)))
        softplus = np.where(pos, softplus, 0.0)
        out = lead * one_minus_g * np.exp(-softplus)
    return np.where(t == 0, 0.0, out)


def order_value_np(x, m, p, q, gamma):
    """Expected spend per future purchase; NaN where p x + q <= 1."""
    x, m, p, q, gamma = [np.asarray(v, dtype="float64") for v in (x, m, p, q, gamma)]
    denom = p * x + q - 1.0
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(denom > 0, p * (gamma + x * m) / denom, np.nan)


def clv_curve_np(x, t_x, T_, r, alpha, a, b, value, horizon, weeks_per_month, discount):
    """Cumulative discounted value for every month 1..horizon: shape (rows, horizon)."""
    n = len(x)
    months = np.arange(0, horizon + 1, dtype="float64")

    def col(v):
        return np.asarray(v, dtype="float64").reshape(n, 1)

    e = expected_purchases_np(
        months.reshape(1, -1) * weeks_per_month, col(x), col(t_x), col(T_), col(r), col(alpha), col(a), col(b)
    )
    increments = np.diff(e, axis=1) / (1.0 + discount) ** months[1:].reshape(1, -1)
    return col(value) * np.cumsum(increments, axis=1)


def _series(v: pd.Series) -> np.ndarray:
    return v.astype("float64").to_numpy()


def expected_purchases_col(times: list[float], x, t_x, T_, r, alpha, a, b) -> Column:
    """Array column of E(t) for each t in ``times`` (weeks)."""
    times = [float(t) for t in times]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def expected(x, t_x, T_, r, alpha, a, b):
        cols = [_series(v).reshape(-1, 1) for v in (x, t_x, T_, r, alpha, a, b)]
        grid = np.asarray(times).reshape(1, -1)
        out = expected_purchases_np(grid, *cols)
        out = np.where(np.isfinite(out), out, np.nan)
        return pd.Series(list(out))

    return expected(x, t_x, T_, r, alpha, a, b)


def clv_curve_col(
    horizon: int, x, t_x, T_, r, alpha, a, b, value, weeks_per_month=WEEKS_PER_MONTH, discount=MONTHLY_DISCOUNT
) -> Column:
    """Array column of lifetime value at months 1..horizon (null where the value per purchase is null)."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def curve(x, t_x, T_, r, alpha, a, b, value):
        out = clv_curve_np(
            _series(x), _series(t_x), _series(T_), _series(r), _series(alpha), _series(a), _series(b),
            _series(value), horizon, weeks_per_month, discount,
        )
        rows = [None if not np.isfinite(row).all() else row for row in out]
        return pd.Series(rows, dtype=object)

    return curve(x, t_x, T_, r, alpha, a, b, value)


def order_value_col(x: Column, m: Column, p: Column, q: Column, gamma: Column) -> Column:
    """Expected spend per purchase as a JVM-side expression; null where p x + q <= 1."""
    denom = p * x + q - 1
    return F.when(denom > 0, p * (gamma + x * m) / denom)


def alive_probability_col(x: Column, t_x: Column, T_: Column, r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Probability that a customer has not dropped out, given x purchases up to t_x within T_.

    The odds are taken in logarithms; beyond the range of a double the probability is 0.
    """
    odds_against = F.log(a / (b + x - 1)) + (r + x) * (F.log(alpha + T_) - F.log(alpha + t_x))
    return 1 / (1 + F.exp(odds_against))
