"""Log-gamma and digamma as Spark column expressions.

Spark SQL has neither function.  Both are evaluated JVM-side with the
recurrence lnG(z) = lnG(z+8) - sum(ln(z+i), i=0..7) and an asymptotic series at
w = z + 8 >= 8, where the truncated series is accurate to about 1e-15; they stay
inside whole-stage code generation.

The expressions are kept short on purpose: the JVM only compiles generated
methods below about 8 KB of bytecode to machine code, so a projection that
holds several long special-function trees runs interpreted and many times
slower.  Log-gamma takes the eight shift terms as one product of factors
(z+i)/w in (0, 1], which cannot overflow, so it needs two logarithms instead
of nine.  Callers should give each special-function value its own column in
its own projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 8
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z > 0."""
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv * (
        F.lit(1.0 / 12)
        + inv2
        * (
            F.lit(-1.0 / 360)
            + inv2
            * (
                F.lit(1.0 / 1260)
                + inv2 * (F.lit(-1.0 / 1680) + inv2 * (F.lit(1.0 / 1188) + inv2 * (F.lit(-691.0 / 360360) + inv2 * F.lit(1.0 / 156))))
            )
        )
    )
    # lnG(w) - sum ln(z+i) = (w - 1/2 - 8) ln w - w + ln(2 pi)/2 + series - ln prod((z+i)/w)
    ratio = z * inv
    for i in range(1, _SHIFT):
        ratio = ratio * ((z + F.lit(float(i))) * inv)
    return (w - F.lit(0.5 + _SHIFT)) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + series - F.log(ratio)


def digamma(z: Column) -> Column:
    """psi(z) = d/dz ln Gamma(z) for z > 0."""
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv2 * (
        F.lit(-1.0 / 12)
        + inv2
        * (
            F.lit(1.0 / 120)
            + inv2
            * (
                F.lit(-1.0 / 252)
                + inv2 * (F.lit(1.0 / 240) + inv2 * (F.lit(-1.0 / 132) + inv2 * (F.lit(691.0 / 32760) + inv2 * F.lit(-1.0 / 12))))
            )
        )
    )
    asym = F.log(w) - F.lit(0.5) * inv + series
    shift = F.lit(1.0) / z
    for i in range(1, _SHIFT):
        shift = shift + F.lit(1.0) / (z + F.lit(float(i)))
    return asym - shift


def digamma_value(z: float) -> float:
    """psi(z) for one positive number, by the same recurrence and series."""
    shift = 0.0
    while z < _SHIFT:
        shift += 1.0 / z
        z += 1.0
    inv2 = 1.0 / (z * z)
    series = inv2 * (-1 / 12 + inv2 * (1 / 120 + inv2 * (-1 / 252 + inv2 * (1 / 240 + inv2 * (-1 / 132 + inv2 * (691 / 32760 - inv2 / 12))))))
    return math.log(z) - 0.5 / z + series - shift
