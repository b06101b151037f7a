"""One-pass approximate aggregates with stated error bounds, for very large tables.

- distinct counts: HyperLogLog (``approx_count_distinct``), relative standard error ``rsd``;
- quantiles: Greenwald-Khanna summaries (``percentile_approx``); the returned value is an
  actual value whose rank is within n / accuracy of the target;
- frequent items: a mergeable frequent-items sketch (``approx_top_k``) whose count error is
  at most about 3.5 N / tracked items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.profiling import stack_numeric
from patronage.operators.quantiles import quantile_names

QUANTILE_ACCURACY = 10_000
TRACKED_ITEMS = 16_384


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], *, accuracy: int = QUANTILE_ACCURACY,
    exact_ends: bool = True, names: Sequence[str] | None = None,
) -> DataFrame:
    """Approximate quantiles of each column, one row per column; probabilities 0 and 1 exactly."""
    names = list(names or quantile_names(probs))
    stacked = stack_numeric(df, columns)
    approx = F.percentile_approx("value", [float(p) for p in probs], accuracy)
    out = stacked.groupBy("column_name").agg(
        approx.alias("_q"), F.min("value").alias("_min"), F.max("value").alias("_max")
    )
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        value: Column = F.col("_q")[i]
        if exact_ends and p == 0:
            value = F.col("_min")
        elif exact_ends and p == 1:
            value = F.col("_max")
        cols.append(value.cast("double").alias(name))
    return out.select("column_name", *cols)


def approx_fences(
    lines: DataFrame, columns: Sequence[str] = ("quantity", "price"), *, accuracy: int = QUANTILE_ACCURACY, factor: float = 1.5
) -> DataFrame:
    q = approx_quantiles(lines, columns, [0.01, 0.99], accuracy=accuracy, exact_ends=False, names=["p01", "p99"])
    d = F.col("p99") - F.col("p01")
    return q.select(
        "column_name", "p01", "p99", (F.col("p01") - factor * d).alias("lower"), (F.col("p99") + factor * d).alias("upper")
    )


def approx_top(df: DataFrame, column: str, k: int, *, tracked: int = TRACKED_ITEMS, name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values estimated in one pass, with rank 1..k."""
    sketch = F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})")
    top = df.filter(F.col(column).isNotNull()).agg(sketch.alias("_top"))
    items = top.select(F.posexplode("_top").alias("_i", "_t"))
    return items.select(
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_t.item").alias(column),
        F.col("_t.count").cast("bigint").alias(name),
    )


def approx_edges(df: DataFrame, column: str, k: int, *, accuracy: int = QUANTILE_ACCURACY) -> list[float]:
    """Approximate inner quantile edges j/k of a column (actual values within n/accuracy in rank)."""
    probs = [j / k for j in range(1, k)]
    return list(df.agg(F.percentile_approx(column, probs, accuracy)).collect()[0][0])
