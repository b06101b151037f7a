"""Approximate counterparts of profiling and scoring jobs for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import approx
from patronage.operators.cleaning import complete_lines, lifetime_lines
from patronage.operators.customers import DEFAULT_AS_OF, DEFAULT_COUNTRY, rfm_metrics
from patronage.operators.positions import rank_bin, with_positions
from patronage.operators.quantiles import CoincidingEdges, bin_from_edges
from patronage.operators.segments import load_rules, rfm_code, segment_label
from patronage.operators.summaries import period_figures, read_month_summaries, store_month_summaries
from patronage.plans.profile import NUMERIC_COLUMNS, PROFILE_QUANTILES_FOR_APPROX
from patronage.session import checkpoint_root, table_dir
from patronage.sources.tables import read_invoice_lines, read_segment_rules

# Rank error of approximate score edges: n / accuracy.
SCORE_EDGE_ACCURACY = 10_000


def approx_distinct_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct descriptions among complete lines (HyperLogLog, about 1% error)."""
    return approx.approx_distinct(complete_lines(read_invoice_lines(spark, data_dir)), "description")


def approx_column_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0/5/50/95/99/100 percent quantiles of the numeric columns, ends exact."""
    return approx.approx_quantiles(read_invoice_lines(spark, data_dir), NUMERIC_COLUMNS, PROFILE_QUANTILES_FOR_APPROX)


def approx_outlier_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier limits of UK quantity and price from approximate percentiles."""
    return approx.approx_fences(lifetime_lines(read_invoice_lines(spark, data_dir), DEFAULT_COUNTRY))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five descriptions with the most complete lines, estimated in one pass."""
    return approx.approx_top(complete_lines(read_invoice_lines(spark, data_dir)), "description", 5, name="lines")


def approx_rfm_scores(metrics: DataFrame, rules, k: int = 5, accuracy: int = SCORE_EDGE_ACCURACY) -> DataFrame:
    """RFM scores with approximate recency and spend edges and exact frequency ranks."""
    spark = metrics.sparkSession
    checkpoint_root(spark)
    metrics = metrics.checkpoint(eager=True)
    r_edges = approx.approx_edges(metrics, "recency", k, accuracy=accuracy)
    m_edges = approx.approx_edges(metrics, "monetary", k, accuracy=accuracy)
    for what, edges in (("recency", r_edges), ("monetary", m_edges)):
        if any(a == b for a, b in zip(edges, edges[1:])):
            raise CoincidingEdges(f"approximate {what} edges coincide: {edges}")
    ranked = with_positions(metrics, ["frequency", "customer_id"])
    scored = ranked.select(
        *metrics.columns,
        (F.lit(k + 1) - bin_from_edges(F.col("recency"), r_edges)).cast("int").alias("recency_score"),
        rank_bin(F.col("_pos") + 1, F.col("_n"), k).alias("frequency_score"),
        bin_from_edges(F.col("monetary"), m_edges).alias("monetary_score"),
    )
    code = rfm_code(F.col("recency_score"), F.col("frequency_score"))
    return scored.withColumn("segment", segment_label(code, rules))


def approx_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and segments from approximate quantile edges."""
    metrics = rfm_metrics(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF)
    rules = load_rules(read_segment_rules(spark, data_dir))
    return approx_rfm_scores(metrics, rules).select(
        "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score", "segment"
    )


def monthly_sketches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, customers, prices and quantities of every period, from one stored summary per month."""
    path = table_dir(spark, data_dir, "month_summaries")
    store_month_summaries(read_invoice_lines(spark, data_dir), path)
    return period_figures(read_month_summaries(spark, path))
