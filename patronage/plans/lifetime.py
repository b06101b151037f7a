"""Lifetime-value jobs: line capping, the lifetime summary, model scoring, tiers and top lists.

Scoring jobs use the stored parameter sets of ``model_params``; the published
value table (see :mod:`patronage.plans.publish`) uses freshly fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import scoring
from patronage.operators.cleaning import capped_lines, lifetime_lines, outlier_fences
from patronage.operators.customers import DEFAULT_AS_OF, DEFAULT_COUNTRY, lifetime_summary
from patronage.plans.sql_fragments import COMPLETE_SQL
from patronage.session import checkpoint_root
from patronage.sources.tables import read_invoice_lines, read_model_params

CAPPED_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country",
    "total_price",
]


def summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UK lifetime summary at the default analysis date, materialised for reuse."""
    checkpoint_root(spark)
    summary = lifetime_summary(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF, DEFAULT_COUNTRY)
    return summary.checkpoint(eager=True)


def outlier_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier limits of quantity and price over UK lines used for lifetime value."""
    return outlier_fences(lifetime_lines(read_invoice_lines(spark, data_dir), DEFAULT_COUNTRY))


def capped_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """UK lifetime lines with quantity and price clamped to their limits, and the line total."""
    return capped_lines(read_invoice_lines(spark, data_dir), DEFAULT_COUNTRY).select(*CAPPED_COLUMNS)


def lifetime_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat UK customer: recency and tenure in weeks, invoices and spend per invoice."""
    return lifetime_summary(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF, DEFAULT_COUNTRY)


def expected_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchases in the next week and four weeks, per customer and stored parameter set."""
    return scoring.expected_purchases(summary_of(spark, data_dir), read_model_params(spark, data_dir))


def expected_order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected spend per future purchase, per customer and stored parameter set."""
    summary = lifetime_summary(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF, DEFAULT_COUNTRY)
    return scoring.expected_order_value(summary, read_model_params(spark, data_dir))


def lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted expected revenue at 1, 6 and 12 months, per customer and stored parameter set."""
    return scoring.lifetime_values(summary_of(spark, data_dir), read_model_params(spark, data_dir))


def alive_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a repeat UK customer still buys, per stored parameter set."""
    summary = lifetime_summary(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF, DEFAULT_COUNTRY)
    return scoring.alive_probability(summary, read_model_params(spark, data_dir))


def clv_horizon_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value at every monthly horizon 1..24, per customer and stored parameter set."""
    return scoring.lifetime_value_grid(summary_of(spark, data_dir), read_model_params(spark, data_dir), 24)


def value_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month value scaled to [0, 1] and cut into tiers D..A, per stored parameter set."""
    clv = scoring.lifetime_values(summary_of(spark, data_dir), read_model_params(spark, data_dir), (6,))
    return scoring.value_tiers(clv)


def value_tier_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean six-month value, spend, frequency, recency and tenure per tier and parameter set."""
    summary = summary_of(spark, data_dir)
    clv = scoring.lifetime_values(summary, read_model_params(spark, data_dir), (6,))
    tiered = scoring.value_tiers(clv)
    joined = tiered.join(summary, "customer_id")
    return joined.groupBy("param_set", "segment").agg(
        F.avg("clv_6m").alias("clv_6m_mean"),
        F.avg("monetary").alias("monetary_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("recency").alias("recency_mean"),
        F.avg("tenure").alias("tenure_mean"),
    )


def top_expected_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers expected to buy most in the next four weeks, per parameter set."""
    e = scoring.expected_purchases(
        summary_of(spark, data_dir), read_model_params(spark, data_dir), {"expected_purc_1_month": 4.0}
    )
    top = scoring.top_per_group(e, ["param_set"], "expected_purc_1_month", 20)
    return top.select("param_set", "rank", "customer_id", "expected_purc_1_month")


def _top_values(spark: SparkSession, data_dir: str, horizons=(1, 6, 12), n: int = 10) -> DataFrame:
    clv = scoring.lifetime_values(summary_of(spark, data_dir), read_model_params(spark, data_dir), horizons)
    stacked = clv.select(
        "customer_id",
        "param_set",
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon_months"), F.col(f"clv_{h}m").alias("clv")) for h in horizons])
        ).alias("_h"),
    ).select("customer_id", "param_set", "_h.horizon_months", "_h.clv")
    top = scoring.top_per_group(stacked, ["param_set", "horizon_months"], "clv", n)
    return top.select("param_set", "horizon_months", "rank", "customer_id", "clv")


def top_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most valuable customers at 1, 6 and 12 months, per parameter set."""
    return _top_values(spark, data_dir)


def top_value_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is in the one-month top ten, the twelve-month top ten, or both, per parameter set."""
    top = _top_values(spark, data_dir, (1, 12))
    one = top.filter(F.col("horizon_months") == 1).select("param_set", "customer_id", F.col("rank").alias("rank_1m"))
    twelve = top.filter(F.col("horizon_months") == 12).select(
        "param_set", "customer_id", F.col("rank").alias("rank_12m")
    )
    both = one.join(twelve, ["param_set", "customer_id"], "full")
    return both.select(
        "param_set",
        "customer_id",
        "rank_1m",
        "rank_12m",
        (F.col("rank_1m").isNotNull() & F.col("rank_12m").isNotNull()).alias("in_both"),
    )


# ---------------------------------------------------------------------------
# DuckDB references.

LIFETIME_LINES_SQL = f"""
SELECT * FROM invoice_lines
WHERE country = 'United Kingdom' AND {COMPLETE_SQL} AND NOT contains(invoice, 'C') AND quantity > 0
"""

OUTLIER_FENCES_SQL = f"""
WITH kept AS ({LIFETIME_LINES_SQL}),
q AS (
  SELECT 'quantity' AS column_name, quantile_cont(CAST(quantity AS DOUBLE), 0.01) AS p01,
         quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS p99 FROM kept
  UNION ALL
  SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM kept
)
SELECT column_name, p01, p99, p01 - 1.5 * (p99 - p01) AS lower, p99 + 1.5 * (p99 - p01) AS upper FROM q
"""

CAPPED_LINES_SQL = f"""
WITH kept AS ({LIFETIME_LINES_SQL}),
f AS (
  SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.01) AS q1, quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS q99,
         quantile_cont(price, 0.01) AS p1, quantile_cont(price, 0.99) AS p99 FROM kept
), lim AS (
  SELECT q1 - 1.5 * (q99 - q1) AS qlo, q99 + 1.5 * (q99 - q1) AS qhi,
         p1 - 1.5 * (p99 - p1) AS plo, p99 + 1.5 * (p99 - p1) AS phi FROM f
), capped AS (
  SELECT invoice, stock_code, description,
    CASE WHEN quantity < qlo THEN qlo WHEN quantity > qhi THEN qhi ELSE CAST(quantity AS DOUBLE) END AS quantity,
    invoice_date,
    CASE WHEN price < plo THEN plo WHEN price > phi THEN phi ELSE price END AS price,
    customer_id, country
  FROM kept, lim
)
SELECT *, quantity * price AS total_price FROM capped
"""

LIFETIME_SUMMARY_SQL = f"""
WITH capped AS ({CAPPED_LINES_SQL}),
agg AS (
  SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
         count(DISTINCT invoice) AS frequency,
         CAST(sum(TRY_CAST(quantity * price AS DECIMAL(18,6))) AS DOUBLE) AS total
  FROM capped GROUP BY customer_id
)
SELECT customer_id,
  floor((epoch_us(last_date) - epoch_us(first_date)) / 86400000000.0) / 7.0 AS recency,
  floor((epoch_us(TIMESTAMP '2023-12-10 00:00:00') - epoch_us(first_date)) / 86400000000.0) / 7.0 AS tenure,
  CAST(frequency AS BIGINT) AS frequency,
  total / frequency AS monetary
FROM agg WHERE total / frequency > 0 AND frequency > 1
"""

EXPECTED_ORDER_VALUE_SQL = f"""
WITH s AS ({LIFETIME_SUMMARY_SQL})
SELECT s.customer_id, m.param_set,
  CASE WHEN m.p * s.frequency + m.q - 1 > 0
       THEN m.p * (m.gamma + s.frequency * s.monetary) / (m.p * s.frequency + m.q - 1) END AS expected_average_profit
FROM s, model_params m
"""

ALIVE_PROBABILITY_SQL = f"""
WITH summary AS ({LIFETIME_SUMMARY_SQL})
SELECT customer_id, param_set, 1 / (1 + exp(least(700,
    ln(a / (b + frequency - 1)) + (r + frequency) * ln((alpha + tenure) / (alpha + recency))
))) AS p_alive
FROM summary, model_params
"""
