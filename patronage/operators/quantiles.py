"""Exact quantiles and quantile bins that scale with the data.

A quantile at probability p is the linear interpolation between the sorted
values at zero-based positions floor((n-1)p) and ceil((n-1)p).  Values are
first reduced to a histogram (value, count) with a map-side combined
aggregation, so a column with few distinct values costs almost nothing to
shuffle; the histogram is then numbered with :func:`with_positions` and only
the histogram rows that hold a target position are kept.  No buffer of all
values is ever built in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.positions import join_small, with_positions

# Probabilities are taken as fractions up to this denominator, so positions are exact.
MAX_DENOMINATOR = 1_000_000


class CoincidingEdges(ValueError):
    """Raised when two quantile bin edges are equal, so the bins are not well defined."""


def quantile_names(probs: Sequence[float], prefix: str = "q") -> list[str]:
    return [f"{prefix}{round(p * 100):03d}" for p in probs]


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    *,
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per ``by`` group with ``n`` (values counted) and one double column per probability.

    Nulls and NaN are ignored; repeated values count each time, and a row counts as often
    as its ``weight`` says, if one is named.
    """
    by = list(by)
    names = list(names) if names else quantile_names(probs)
    v = F.col(value) if isinstance(value, str) else value
    times = F.col(weight) if weight else F.lit(1)
    base = df.select(*by, v.cast("double").alias("_v"), times.cast("bigint").alias("_w"))
    base = base.filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    hist = base.groupBy(*by, "_v").agg(F.sum("_w").alias("_c"))
    pos = with_positions(hist, ["_v"], weight="_c", by=by)
    first, last = F.col("_pos"), F.col("_pos") + F.col("_c") - 1
    any_cover = F.lit(False)
    aggs = [F.max("_n").alias("n")]
    for p, name in zip(probs, names):
        part = Fraction(p).limit_denominator(MAX_DENOMINATOR)
        scaled = (F.col("_n") - 1).cast("bigint") * F.lit(part.numerator)
        rest = scaled % F.lit(part.denominator)
        lo = F.call_function("div", scaled, F.lit(part.denominator))
        hi = lo + (rest > 0).cast("int")
        in_lo = (lo >= first) & (lo <= last)
        in_hi = (hi >= first) & (hi <= last)
        any_cover = any_cover | in_lo | in_hi
        aggs += [
            F.max(F.when(in_lo, F.col("_v"))).alias(f"{name}__lo"),
            F.max(F.when(in_hi, F.col("_v"))).alias(f"{name}__hi"),
            F.max(rest / F.lit(part.denominator)).alias(f"{name}__frac"),
        ]
    picked = pos.filter(any_cover).groupBy(*by).agg(*aggs)
    out = [*by, "n"]
    for name in names:
        lo, hi, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)


def edges_coincide(edges: Column) -> Column:
    """True when any two consecutive edges of a sorted edge array are equal."""
    return F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(edges) - 1, F.lit(1))),
        lambda i: (F.size(edges) > 1) & (F.element_at(edges, i) == F.element_at(edges, i + 1)),
    )


def bin_from_edges(value: Column, edges: Sequence[float]) -> Column:
    """1 plus the number of edges strictly below the value (null stays null)."""
    out = F.lit(1)
    for e in edges:
        out = out + (value > F.lit(float(e))).cast("int")
    return F.when(value.isNull(), F.lit(None)).otherwise(out).cast("int")


def inner_edges(k: int) -> list[float]:
    return [j / k for j in range(1, k)]


def global_edges(df: DataFrame, value: str | Column, k: int, *, what: str = "value") -> list[float]:
    """Inner quantile edges j/k (j = 1..k-1) over the whole table; raises when two coincide."""
    probs = inner_edges(k)
    row = exact_quantiles(df, value, probs, names=[f"e{j}" for j in range(1, k)]).collect()
    if not row or row[0]["n"] == 0:
        raise CoincidingEdges(f"no {what} values to cut into {k} bins")
    edges = [row[0][f"e{j}"] for j in range(1, k)]
    if any(a == b for a, b in zip(edges, edges[1:])):
        raise CoincidingEdges(f"bin edges of {what} coincide: {edges}")
    return edges


def quantile_bins(
    df: DataFrame, value: str, k: int, *, name: str = "bin", what: str | None = None
) -> DataFrame:
    """Cut ``value`` into ``k`` bins at its exact inner quantiles over the whole table.

    Equal values share a bin and bins may be uneven or empty (this is not ``ntile``).
    Raises :class:`CoincidingEdges` when two edges are equal.
    """
    edges = global_edges(df, value, k, what=what or value)
    return df.withColumn(name, bin_from_edges(F.col(value), edges))


def grouped_quantile_bins(
    df: DataFrame, value: str, k: int, by: Sequence[str], *, name: str = "bin"
) -> tuple[DataFrame, DataFrame]:
    """Quantile bins computed separately inside each ``by`` group.

    Returns the binned rows of groups with well-defined edges and a report of the
    groups left out (``reason`` = 'coinciding edges').
    """
    by = list(by)
    q = exact_quantiles(df, value, inner_edges(k), by=by, names=[f"e{j}" for j in range(1, k)])
    edges = q.select(*by, F.array(*[F.col(f"e{j}") for j in range(1, k)]).alias("_edges"))
    edges = edges.withColumn("_dup", edges_coincide(F.col("_edges")))
    good = edges.filter(~F.col("_dup")).drop("_dup")
    dropped = edges.filter(F.col("_dup")).select(*by, F.lit("coinciding edges").alias("reason"))
    binned = join_small(df, good, by).withColumn(
        name, (F.lit(1) + F.size(F.filter("_edges", lambda e: e < F.col(value)))).cast("int")
    )
    return binned.drop("_edges"), dropped
