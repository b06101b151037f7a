"""Scoring customers with purchase and spend model parameters.

Parameter sets are a small configuration table; each customer row is expanded
to one row per set with ``explode`` over literal structs, so no join against
the customer table is needed.  The series-based purchase expectation runs in
Arrow-batched pandas UDFs; closed forms stay JVM-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.clv import (
    alive_probability_col,
    MONTHLY_DISCOUNT,
    WEEKS_PER_MONTH,
    clv_curve_col,
    expected_purchases_col,
    order_value_col,
)
from patronage.operators.positions import join_small, with_positions
from patronage.session import checkpoint_root
from patronage.operators.quantiles import CoincidingEdges, edges_coincide, exact_quantiles, inner_edges

PURCHASE_PARAMS = ["r", "alpha", "a", "b"]
SPEND_PARAMS = ["p", "q", "gamma"]
MAX_PARAM_SETS = 10_000
TIER_LABELS = ["D", "C", "B", "A"]


def param_sets(params: DataFrame | Sequence[Mapping]) -> list[dict]:
    """Parameter sets as dictionaries, from a small table or a list of mappings."""
    if isinstance(params, DataFrame):
        rows = params.limit(MAX_PARAM_SETS + 1).collect()
        if len(rows) > MAX_PARAM_SETS:
            raise ValueError(f"more than {MAX_PARAM_SETS} parameter sets")
        return [r.asDict() for r in rows]
    return [dict(p) for p in params]


def with_param_sets(customers: DataFrame, params: DataFrame | Sequence[Mapping], names: Sequence[str]) -> DataFrame:
    """One row per customer and parameter set, carrying ``param_set`` and the named parameters."""
    sets = param_sets(params)
    structs = [
        F.struct(
            F.lit(s["param_set"]).alias("param_set"),
            *[F.lit(None if s.get(n) is None else float(s[n])).cast("double").alias(n) for n in names],
        )
        for s in sets
    ]
    return customers.withColumn("_ps", F.explode(F.array(*structs))).select("*", "_ps.*").drop("_ps")


def expected_purchases(
    summary: DataFrame,
    params: DataFrame | Sequence[Mapping],
    weeks: Mapping[str, float] | None = None,
) -> DataFrame:
    """Expected purchases over each horizon (weeks) per customer and parameter set."""
    weeks = dict(weeks or {"expected_purc_1_week": 1.0, "expected_purc_1_month": 4.0})
    rows = with_param_sets(summary, params, PURCHASE_PARAMS)
    e = expected_purchases_col(
        list(weeks.values()), F.col("frequency"), F.col("recency"), F.col("tenure"), *[F.col(c) for c in PURCHASE_PARAMS]
    )
    rows = rows.withColumn("_e", e)
    return rows.select(
        "customer_id", "param_set", *[F.col("_e")[i].alias(name) for i, name in enumerate(weeks)]
    )


def alive_probability(summary: DataFrame, params: DataFrame | Sequence[Mapping]) -> DataFrame:
    """Probability per customer and parameter set that the customer has not dropped out (``p_alive``)."""
    rows = with_param_sets(summary, params, PURCHASE_PARAMS)
    alive = alive_probability_col(
        F.col("frequency"), F.col("recency"), F.col("tenure"), *[F.col(c) for c in PURCHASE_PARAMS]
    )
    return rows.select("customer_id", "param_set", alive.alias("p_alive"))


def expected_order_value(summary: DataFrame, params: DataFrame | Sequence[Mapping]) -> DataFrame:
    """Expected spend per future purchase per customer and parameter set (null where undefined)."""
    rows = with_param_sets(summary, params, SPEND_PARAMS)
    value = order_value_col(F.col("frequency"), F.col("monetary"), F.col("p"), F.col("q"), F.col("gamma"))
    return rows.select("customer_id", "param_set", value.alias("expected_average_profit"))


def _value_curves(
    summary: DataFrame, params, horizon: int, weeks_per_month: float, discount: float
) -> DataFrame:
    rows = with_param_sets(summary, params, PURCHASE_PARAMS + SPEND_PARAMS)
    value = order_value_col(F.col("frequency"), F.col("monetary"), F.col("p"), F.col("q"), F.col("gamma"))
    curve = clv_curve_col(
        horizon,
        F.col("frequency"),
        F.col("recency"),
        F.col("tenure"),
        *[F.col(c) for c in PURCHASE_PARAMS],
        value,
        weeks_per_month,
        discount,
    )
    return rows.withColumn("_value", value).withColumn(
        "_curve", F.when(F.col("_value").isNotNull(), curve)
    )


def lifetime_values(
    summary: DataFrame,
    params: DataFrame | Sequence[Mapping],
    horizons: Sequence[int] = (1, 6, 12),
    *,
    weeks_per_month: float = WEEKS_PER_MONTH,
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Discounted expected revenue at each monthly horizon (columns ``clv_<h>m``)."""
    curves = _value_curves(summary, params, max(horizons), weeks_per_month, discount)
    return curves.select(
        "customer_id", "param_set", *[F.col("_curve")[h - 1].alias(f"clv_{h}m") for h in horizons]
    )


def lifetime_value_grid(
    summary: DataFrame,
    params: DataFrame | Sequence[Mapping],
    max_horizon: int = 24,
    *,
    weeks_per_month: float = WEEKS_PER_MONTH,
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Lifetime value at every monthly horizon 1..max_horizon: one row per customer, set and horizon."""
    curves = _value_curves(summary, params, max_horizon, weeks_per_month, discount)
    months = F.sequence(F.lit(1), F.lit(max_horizon))
    grid = curves.select(
        "customer_id",
        "param_set",
        F.explode(
            F.transform(
                months,
                lambda h: F.struct(
                    h.cast("int").alias("horizon_months"),
                    F.when(F.col("_curve").isNotNull(), F.element_at("_curve", h)).alias("clv"),
                ),
            )
        ).alias("_h"),
    )
    return grid.select("customer_id", "param_set", "_h.horizon_months", "_h.clv")


def scale_min_max(df: DataFrame, value: str, by: Sequence[str], name: str = "scaled") -> DataFrame:
    """(value - min) / (max - min) within each group; 0 for every row when max = min."""
    by = list(by)
    bounds = df.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    if by:
        joined = join_small(df, bounds, by)
    else:
        lo, hi = bounds.collect()[0]
        joined = df.withColumn("_lo", F.lit(lo).cast("double")).withColumn("_hi", F.lit(hi).cast("double"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return joined.withColumn(name, scaled).drop("_lo", "_hi")


def tiers(
    df: DataFrame, value: str, by: Sequence[str], labels: Sequence[str] = TIER_LABELS, name: str = "segment"
) -> DataFrame:
    """Label rows by the quantile bin of ``value`` within each group (lowest bin first label).

    Raises :class:`CoincidingEdges` when a group's edges coincide.
    """
    by = list(by)
    k = len(labels)
    q = exact_quantiles(df, value, inner_edges(k), by=by, names=[f"e{j}" for j in range(1, k)])
    edges = q.select(*by, F.array(*[F.col(f"e{j}") for j in range(1, k)]).alias("_edges"))
    bad = edges.filter(edges_coincide(F.col("_edges"))).limit(5).collect()
    if bad:
        raise CoincidingEdges(f"tier edges coincide for {[r.asDict() for r in bad]}")
    label_arr = F.array(*[F.lit(lbl) for lbl in labels])
    binned = join_small(df, edges, by)
    bin_no = F.lit(1) + F.size(F.filter("_edges", lambda e: e < F.col(value)))
    return binned.withColumn(name, F.element_at(label_arr, bin_no.cast("int"))).drop("_edges")


def value_tiers(clv: DataFrame, value: str = "clv_6m") -> DataFrame:
    """Scaled six-month value and tiers D..A per parameter set, over customers with a value."""
    rows = clv.filter(F.col(value).isNotNull()).select("customer_id", "param_set", value)
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    scaled = scale_min_max(rows, value, ["param_set"], name="scaled_clv")
    return tiers(scaled, "scaled_clv", ["param_set"]).select(
        "customer_id", "param_set", value, "scaled_clv", "segment"
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], value: str, n: int, tie_break: str = "customer_id", name: str = "rank"
) -> DataFrame:
    """The ``n`` rows with the largest ``value`` per group (ties by ascending ``tie_break``),
    nulls never ranked.  ``row_number() <= n`` lets Spark cut each task's rows to
    ``n`` per group before the shuffle, so a large group never lands whole in one task."""
    w = Window.partitionBy(*by).orderBy(F.desc(value), F.asc(tie_break))
    ranked = df.filter(F.col(value).isNotNull()).withColumn(name, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(name) <= n)


def calibration_groups(
    df: DataFrame, predicted: str, actual: str, key: str, k: int = 10, *, name: str = "decile"
) -> DataFrame:
    """Predicted against actual per ``k`` equal-count groups of the predicted value.

    Rows are ordered by ``predicted`` (nulls first), ties by ``key``; group g (1..k)
    holds positions [n(g-1)/k, ng/k), so group sizes differ by at most one and a run
    of tied predictions may straddle two groups.  Per group: rows, the smallest and
    largest prediction, and mean and total of both columns.  The positions come from
    range-partitioned slices (no single-task window), and the grouping is a partial
    aggregation over ``k`` keys.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pos = with_positions(df.select(key, predicted, actual), [predicted, key])
    group = (F.floor(F.col("_pos") * F.lit(k) / F.col("_n")) + 1).cast("int")
    return (
        pos.withColumn(name, group)
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.min(predicted).alias(f"{predicted}_min"),
            F.max(predicted).alias(f"{predicted}_max"),
            F.avg(predicted).alias(f"{predicted}_mean"),
            F.avg(actual).cast("double").alias(f"{actual}_mean"),
            F.sum(predicted).alias(f"{predicted}_total"),
            F.sum(actual).cast("bigint").alias(f"{actual}_total"),
        )
    )
