"""Table profiling: shape, missing values, quantiles, summaries, first and last rows.

Every per-column statistic is computed for all columns in one aggregation (or,
for quantiles, one histogram pass over the columns stacked as
(column_name, value)), never one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.positions import join_small
from patronage.operators.quantiles import exact_quantiles, quantile_names

PROFILE_QUANTILES = [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    cond = F.col(name).isNull()
    if _is_double(df, name):
        cond = cond | F.isnan(name)
    return cond


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _unpivot_rows(values: dict[str, Column], fields: dict[str, str]) -> Column:
    """An array of structs, one per column, for ``inline`` after a one-row aggregate."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), *[v.alias(k) for k, v in cols.items()])
            for name, cols in values.items()
        ]
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Per column: its Spark SQL type name, the table's row count and the non-missing count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(~is_missing(df, f.name)).alias(f"_nm_{f.name}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.col(f"_nm_{f.name}").alias("non_missing"),
            )
            for f in df.schema.fields
        ]
    )
    return one.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating-point columns) per column."""
    one = df.agg(*[F.count_if(is_missing(df, f.name)).alias(f.name) for f in df.schema.fields])
    rows = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing")) for f in df.schema.fields]
    )
    return one.select(F.inline(rows))


def stack_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value double) rows for the given columns, nulls and NaN dropped."""
    stacked = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    return stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def column_quantiles(
    df: DataFrame, columns: Sequence[str] | None = None, probs: Sequence[float] = PROFILE_QUANTILES
) -> DataFrame:
    """Exact, linearly interpolated quantiles of each numeric column; one row per column."""
    columns = list(columns or numeric_columns(df))
    names = quantile_names(probs)
    q = exact_quantiles(stack_numeric(df, columns), "value", probs, by=["column_name"], names=names)
    return q.select("column_name", *names)


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    by: Sequence[str] = (),
    percentiles: Sequence[float] = (0.25, 0.5, 0.75),
) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, exact percentiles and maximum per column
    (and per ``by`` group), one row per column; nulls and NaN ignored."""
    by = list(by)
    columns = list(columns or [c for c in numeric_columns(df) if c not in by])
    stacked = df.select(
        *by,
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
            )
        ).alias("_kv"),
    ).select(*by, "_kv.column_name", "_kv.value")
    stacked = stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    keys = [*by, "column_name"]
    moments = stacked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    pnames = [f"p{round(p * 100):02d}" for p in percentiles]
    q = exact_quantiles(stacked, "value", percentiles, by=keys, names=pnames).drop("n")
    joined = join_small(moments, q, keys)
    return joined.select(*keys, "count", "mean", "std", "min", *pnames, "max")


def value_counts(df: DataFrame, column: str, *, name: str = "count") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by ascending value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.desc(name), F.asc(column))


def top_values(df: DataFrame, column: str, n: int, *, name: str = "count") -> DataFrame:
    """The ``n`` most frequent non-null values with rank 1..n (ties by ascending value)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    top = counts.orderBy(F.desc(name), F.asc(column)).limit(n)
    w = Window.orderBy(F.desc(name), F.asc(column))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, name)


def _sort_keys(order: Sequence[str], descending: bool = False) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def first_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given total order, numbered from 1 (a top-k, not a full sort)."""
    top = df.orderBy(*_sort_keys(order)).limit(n)
    w = Window.orderBy(*_sort_keys(order))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def last_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in the given order, kept in that order and numbered from 1."""
    tail = df.orderBy(*_sort_keys(order, descending=True)).limit(n)
    w = Window.orderBy(*_sort_keys(order))
    return tail.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def latest_value(df: DataFrame, column: str) -> DataFrame:
    """The largest value of a column and the number of rows holding it."""
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return per_value.orderBy(F.desc(column)).limit(1).select(F.col(column).alias("latest"), "rows")


def group_counts(df: DataFrame, key: str, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per key: rows and the non-missing count of each listed column."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c, name in zip(columns, names):
        aggs.append(F.count_if(~is_missing(df, c)).alias(name))
    return df.groupBy(key).agg(*aggs)


def profile(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """One report of shape, types, missing values, quantiles and the first and last rows.

    Long format: ``section``, ``position`` (row number within first/last rows),
    ``column_name``, ``metric`` and ``value`` as text.
    """
    # Shape and missing values come from the same one-row aggregate (one scan):
    # missing = rows - non-missing, as both count the same null-or-NaN test.
    def metric(section: str, name: str, value: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"), F.lit(name).alias("metric"), value.cast("string").alias("value")
        )

    shape = table_shape(df).select(
        F.lit(None).cast("int").alias("position"),
        "column_name",
        F.explode(
            F.array(
                metric("shape", "data_type", F.col("data_type")),
                metric("shape", "row_count", F.col("row_count")),
                metric("shape", "non_missing", F.col("non_missing")),
                metric("missing", "missing", F.col("row_count") - F.col("non_missing")),
            )
        ).alias("_m"),
    ).select("_m.section", "position", "column_name", "_m.metric", "_m.value")
    names = quantile_names(PROFILE_QUANTILES)
    quant = column_quantiles(df).select(
        F.lit("quantiles").alias("section"),
        F.lit(None).cast("int").alias("position"),
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(n_).alias("metric"), F.col(n_).cast("string").alias("value")) for n_ in names])).alias("_m"),
    ).select("section", "position", "column_name", "_m.metric", "_m.value")

    def rows_section(rows: DataFrame, label: str) -> DataFrame:
        return rows.select(
            F.lit(label).alias("section"),
            "position",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
            ).alias("_m"),
        ).select("section", "position", "_m.column_name", F.lit("value").alias("metric"), "_m.value")

    return (
        shape.unionByName(quant)
        .unionByName(rows_section(first_rows(df, order, n), "first_rows"))
        .unionByName(rows_section(last_rows(df, order, n), "last_rows"))
    )
