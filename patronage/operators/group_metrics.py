"""Caller-written reducers per group and column.

A specification maps each column to one reducer or a list of them.  A reducer
is the name of a Spark SQL aggregate (``"sum"``, ``"max"``, ``"count_distinct"``,
...), a function from a column to an aggregate column (e.g.
``lambda c: F.max(c) - F.min(c)``), or a grouped-aggregate pandas UDF for logic
Spark lacks.  Built-in reducers are combined map-side before the shuffle;
pandas UDF reducers see each group whole, so keep them for groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Reducer = str | Callable[[Column], Column]


def _name(reducer: Reducer, i: int) -> str:
    if isinstance(reducer, str):
        return reducer
    name = getattr(reducer, "__name__", "<lambda>")
    return f"r{i}" if name == "<lambda>" else name


def group_metrics(df: DataFrame, by: Sequence[str], spec: Mapping[str, Reducer | Sequence[Reducer]]) -> DataFrame:
    """One row per group with a column ``<column>_<reducer>`` for every reducer of every column."""
    aggs, pandas_aggs = [], []
    for column, reducers in spec.items():
        if isinstance(reducers, str) or callable(reducers):
            reducers = [reducers]
        for i, reducer in enumerate(reducers):
            if isinstance(reducer, str):
                fn = getattr(F, reducer, None)
                agg = fn(F.col(column)) if callable(fn) else F.call_function(reducer, F.col(column))
            else:
                agg = reducer(F.col(column))
            target = pandas_aggs if hasattr(reducer, "evalType") else aggs
            target.append(agg.alias(f"{column}_{_name(reducer, i)}"))
    # Spark evaluates pandas aggregate UDFs apart from built-in aggregates.
    parts = [df.groupBy(*by).agg(*group) for group in (aggs, pandas_aggs) if group]
    if len(parts) == 1:
        return parts[0]
    return parts[0].join(parts[1], [parts[0][k].eqNullSafe(parts[1][k]) for k in by]).drop(*[parts[1][k] for k in by])
