"""Line cleaning: complete and non-cancelled lines, outlier limits and capping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.lines import is_cancelled, is_complete, line_total
from patronage.operators.positions import join_small
from patronage.operators.quantiles import exact_quantiles
from patronage.sources.tables import SOURCE_COLUMNS


def complete_lines(lines: DataFrame) -> DataFrame:
    """Lines whose eight source fields are all present and whose price is a number."""
    return lines.filter(is_complete())


def scoring_lines(lines: DataFrame) -> DataFrame:
    """Complete, non-cancelled lines with their ``total_price``: the input of customer scoring.

    Negative quantities and prices, zero prices and repeated rows are kept; only the
    cancelling line goes, the purchase it reverses still counts.
    """
    kept = lines.filter(is_complete() & ~is_cancelled("invoice"))
    return kept.select(*SOURCE_COLUMNS, line_total().alias("total_price"))


def lifetime_lines(lines: DataFrame, country: str | None) -> DataFrame:
    """Lines used for lifetime value: one country (exact text; ``None`` keeps all),
    complete, not cancelled and with a positive quantity."""
    cond = is_complete() & ~is_cancelled("invoice") & (F.col("quantity") > 0)
    if country is not None:
        cond = (F.col("country") == F.lit(country)) & cond
    return lines.filter(cond).select(*SOURCE_COLUMNS)


def outlier_fences(
    lines: DataFrame,
    columns: Sequence[str] = ("quantity", "price"),
    *,
    by: Sequence[str] = (),
    lower_q: float = 0.01,
    upper_q: float = 0.99,
    factor: float = 1.5,
) -> DataFrame:
    """Limits ``p_lo - factor*d`` and ``p_hi + factor*d`` with ``d = p_hi - p_lo``, one row per column.

    All columns are stacked into (column_name, value) first, so their exact
    percentiles come from a single histogram pass.
    """
    by = list(by)
    stacked = stack_columns(lines, columns, by)
    return limits_of(stacked, by, lower_q=lower_q, upper_q=upper_q, factor=factor)


def stack_columns(lines: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One row (column_name, value) for each of the columns of a line, after its ``by`` columns."""
    return lines.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv"),
    ).select(*by, "_kv.column_name", "_kv.value")


def limits_of(
    stacked: DataFrame,
    by: Sequence[str],
    *,
    weight: str | None = None,
    lower_q: float = 0.01,
    upper_q: float = 0.99,
    factor: float = 1.5,
) -> DataFrame:
    """The limits of ``outlier_fences`` from stacked values, each counted ``weight`` times."""
    q = exact_quantiles(
        stacked, "value", [lower_q, upper_q], by=[*by, "column_name"], names=["p01", "p99"], weight=weight
    )
    d = F.col("p99") - F.col("p01")
    return q.select(
        *by,
        "column_name",
        "p01",
        "p99",
        (F.col("p01") - F.lit(factor) * d).alias("lower"),
        (F.col("p99") + F.lit(factor) * d).alias("upper"),
    )


def clamp(value, lower, upper):
    """Clamp into [lower, upper]; nulls stay null (``least(greatest(..))`` would not keep them)."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def cap_outliers(
    lines: DataFrame, fences: DataFrame, columns: Sequence[str] = ("quantity", "price"), *, by: Sequence[str] = ()
) -> DataFrame:
    """Clamp each column into its fences (as double); no line is removed."""
    by = list(by)
    if not by:
        rows = {r["column_name"]: (r["lower"], r["upper"]) for r in fences.collect()}
        out = lines
        for c in columns:
            if c not in rows:
                out = out.withColumn(c, F.col(c).cast("double"))
                continue
            lo, hi = rows[c]
            out = out.withColumn(c, clamp(F.col(c).cast("double"), F.lit(lo), F.lit(hi)))
        return out
    wide = fences.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("column_name") == c, F.col(bound))).alias(f"_{c}_{bound}")
            for c in columns
            for bound in ("lower", "upper")
        ]
    )
    out = join_small(lines, wide, by)
    for c in columns:
        out = out.withColumn(c, clamp(F.col(c).cast("double"), F.col(f"_{c}_lower"), F.col(f"_{c}_upper")))
    return out.drop(*[f"_{c}_{bound}" for c in columns for bound in ("lower", "upper")])


def capped_lines(lines: DataFrame, country: str | None = "United Kingdom") -> DataFrame:
    """Lifetime lines with quantity and price clamped to their outlier limits, plus ``total_price``."""
    kept = lifetime_lines(lines, country)
    fences = outlier_fences(kept)
    capped = cap_outliers(kept, fences)
    return capped.withColumn("total_price", F.col("quantity") * F.col("price"))
