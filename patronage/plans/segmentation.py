"""RFM jobs: customer metrics, scores, segments and the reports built on them.

Each ``*_job(spark, data_dir)`` reads the tables it needs from a folder of
Parquet tables and returns a DataFrame; the functions they compose take and
return DataFrames so they can run on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.cleaning import scoring_lines
from patronage.operators.customers import DEFAULT_AS_OF, rfm_metrics
from patronage.operators.group_metrics import group_metrics
from patronage.operators.positions import ordinal_rank
from patronage.operators.quantiles import bin_from_edges, global_edges
from patronage.operators.segments import load_rules, score_rfm, segment_stats
from patronage.plans.sql_fragments import COMPLETE_SQL
from patronage.sources.tables import read_invoice_lines, read_segment_rules

SEGMENT_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "segment",
]


def segment_customers(lines: DataFrame, rules: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoice lines to scored, named customers."""
    return score_rfm(rfm_metrics(lines, as_of), load_rules(rules)).select(*SEGMENT_COLUMNS)


def clean_invoice_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, non-cancelled lines with their line total."""
    return scoring_lines(read_invoice_lines(spark, data_dir))


def rfm_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency (days), frequency (distinct invoices) and spend per customer with positive spend."""
    return rfm_metrics(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF)


def rfm_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with RFM scores and segment name (the flagship job)."""
    return segment_customers(read_invoice_lines(spark, data_dir), read_segment_rules(spark, data_dir))


def frequency_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rank by invoice count, ties by customer id, as the frequency score uses."""
    metrics = rfm_metrics(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF).select("customer_id", "frequency")
    return ordinal_rank(metrics, "frequency", "customer_id", name="frequency_rank")


def spend_deciles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' total spend cut at its exact deciles; equal values share a decile."""
    metrics = rfm_metrics(read_invoice_lines(spark, data_dir), DEFAULT_AS_OF).select("customer_id", "monetary")
    metrics = metrics.checkpoint(eager=True)
    edges = global_edges(metrics, "monetary", 10, what="monetary")
    return metrics.select("customer_id", "monetary", bin_from_edges(F.col("monetary"), edges).alias("decile"))


def rfm_segment_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer count and mean recency, frequency and spend per segment."""
    return segment_stats(rfm_segmentation_job(spark, data_dir))


def custom_group_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, reducers chosen per column: first-to-last purchase span in days, distinct
    invoices, total and approximate median line value, and the number of distinct products.

    Every reducer here keeps bounded memory per group, so a customer holding a large share
    of all lines is still combined map-side across tasks."""

    def median(c):
        return F.percentile_approx(c, 0.5, 10_000)

    def span_days(c):
        return F.datediff(F.max(c), F.min(c))

    lines = scoring_lines(read_invoice_lines(spark, data_dir))
    return group_metrics(
        lines,
        ["customer_id"],
        {
            "invoice_date": [span_days],
            "invoice": ["count_distinct"],
            "total_price": ["sum", median],
            "stock_code": [lambda c: F.approx_count_distinct(c)],
        },
    )


def segment_members_job(spark: SparkSession, data_dir: str, segment: str = "cant_loose") -> DataFrame:
    """Customer ids of one named segment."""
    segmented = rfm_segmentation_job(spark, data_dir)
    return segmented.filter(F.col("segment") == F.lit(segment)).select("customer_id")


# DuckDB reference of the flagship: exact quantile edges, rank-based frequency bins,
# and the rules table matched in full.


def rfm_metrics_sql(as_of: str = DEFAULT_AS_OF, before: str | None = None) -> str:
    """RFM metrics at ``as_of`` over lines dated before ``before`` (all lines when None)."""
    cutoff = f"AND invoice_date < TIMESTAMP '{before}'" if before else ""
    return f"""
WITH kept AS (
  SELECT * FROM invoice_lines
  WHERE {COMPLETE_SQL}
    AND NOT contains(invoice, 'C') {cutoff}
), agg AS (
  SELECT customer_id, max(invoice_date) AS last_date, count(DISTINCT invoice) AS frequency,
         CAST(sum(TRY_CAST(quantity * price AS DECIMAL(18,6))) AS DOUBLE) AS monetary
  FROM kept GROUP BY customer_id
)
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(last_date)) / 86400000000.0) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency, monetary
FROM agg WHERE monetary > 0
"""


def rfm_segmentation_sql(as_of: str = DEFAULT_AS_OF, before: str | None = None) -> str:
    """The scored and named customers at ``as_of``."""
    return (
        "WITH m AS ("
        + rfm_metrics_sql(as_of, before)
        + """),
e AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM m
), ranked AS (
  SELECT m.*, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM m
), scored AS (
  SELECT r.customer_id, r.recency, r.frequency, r.monetary,
         CAST(6 - (1 + (r.recency > e.re[1])::INT + (r.recency > e.re[2])::INT
                     + (r.recency > e.re[3])::INT + (r.recency > e.re[4])::INT) AS INTEGER) AS recency_score,
         CAST(greatest(1, ceil(5.0 * (r.rk - 1) / (e.n - 1))) AS INTEGER) AS frequency_score,
         CAST(1 + (r.monetary > e.me[1])::INT + (r.monetary > e.me[2])::INT
                + (r.monetary > e.me[3])::INT + (r.monetary > e.me[4])::INT AS INTEGER) AS monetary_score
  FROM ranked r, e
), coded AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_score FROM scored
)
SELECT c.customer_id, c.recency, c.frequency, c.monetary, c.recency_score, c.frequency_score,
       c.monetary_score, c.rfm_score,
       (SELECT s.segment FROM segment_rules s WHERE regexp_full_match(c.rfm_score, s.pattern)
        ORDER BY s.rule_order LIMIT 1) AS segment
FROM coded c
"""
    )


RFM_METRICS_SQL = rfm_metrics_sql()
RFM_SEGMENTATION_SQL = rfm_segmentation_sql()

FREQUENCY_RANK_SQL = f"""
SELECT customer_id, frequency,
       CAST(row_number() OVER (ORDER BY frequency, customer_id) AS BIGINT) AS frequency_rank
FROM ({RFM_METRICS_SQL})
"""

SPEND_DECILES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
e AS (SELECT quantile_cont(monetary, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM m)
SELECT customer_id, monetary,
       CAST(1 + len(list_filter(e.q, lambda x: x < monetary)) AS INTEGER) AS decile
FROM m, e
"""

RFM_SEGMENT_STATS_SQL = f"""
SELECT segment, CAST(count(*) AS BIGINT) AS customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM ({RFM_SEGMENTATION_SQL}) GROUP BY segment
"""

SEGMENT_MEMBERS_SQL = f"""
SELECT customer_id FROM ({RFM_SEGMENTATION_SQL}) WHERE segment = 'cant_loose'
"""

CLEAN_INVOICE_LINES_SQL = f"""
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       quantity * price AS total_price
FROM invoice_lines WHERE {COMPLETE_SQL} AND NOT contains(invoice, 'C')
"""
