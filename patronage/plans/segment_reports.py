"""Reports and exports built on the RFM segmentation."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.lines import micros_between, money, ts_literal, whole_days_between
from patronage.operators import profiling, scoring
from patronage.operators.cleaning import scoring_lines
from patronage.operators.customers import DEFAULT_AS_OF
from patronage.operators.positions import with_positions
from patronage.operators.segments import load_rules, rfm_code, score_rfm_by, segment_label
from patronage.plans.lifetime import summary_of
from patronage.plans.segmentation import rfm_segmentation_sql, segment_customers
from patronage.plans.sql_fragments import COMPLETE_SQL
from patronage.session import checkpoint_root
from patronage.sources.exports import read_id_list, write_id_list
from patronage.sources.tables import read_invoice_lines, read_model_params, read_segment_rules

log = logging.getLogger("patronage")

MIGRATION_CUTOFF = "2023-06-01 00:00:00"
SNAPSHOT_FIRST = dt.date(2022, 3, 1)
SNAPSHOT_LAST = dt.date(2023, 12, 1)
LOYAL_SEGMENT = "loyal_customers"


def default_export_folder(spark: SparkSession) -> str:
    """Shared folder for CSV exports when the caller names none."""
    return f"{checkpoint_root(spark)}/patronage/exports"


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    seg = segment_customers(read_invoice_lines(spark, data_dir), read_segment_rules(spark, data_dir))
    return seg.checkpoint(eager=True)


# --------------------------------------------------------------------------- reports


def segment_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of recency, frequency and spend per segment."""
    seg = _segmented(spark, data_dir)
    desc = profiling.describe(seg, ["recency", "frequency", "monetary"], by=["segment"])
    return desc.withColumnRenamed("column_name", "metric")


def rfm_code_grid(segmented: DataFrame, rules) -> DataFrame:
    """All 25 recency-by-frequency cells with customers, share, mean spend and segment name."""
    spark = segmented.sparkSession
    total = segmented.count()
    cells = segmented.groupBy("recency_score", "frequency_score").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("monetary").alias("monetary_mean")
    )
    grid = spark.createDataFrame(
        [(r, f) for r in range(1, 6) for f in range(1, 6)], "recency_score int, frequency_score int"
    )
    code = rfm_code(F.col("recency_score"), F.col("frequency_score"))
    out = grid.join(F.broadcast(cells), ["recency_score", "frequency_score"], "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    return out.select(
        "recency_score",
        "frequency_score",
        code.alias("rfm_score"),
        segment_label(code, rules).alias("segment"),
        customers.alias("customers"),
        (customers / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("share"),
        "monetary_mean",
    )


def rfm_code_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, share and mean spend in each of the 25 score cells, with the cell's segment."""
    return rfm_code_grid(_segmented(spark, data_dir), load_rules(read_segment_rules(spark, data_dir)))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (segment before, segment after); 'none' where a customer is absent on one side."""
    b = before.select("customer_id", F.col("segment").alias("segment_before"))
    a = after.select("customer_id", F.col("segment").alias("segment_after"))
    both = b.join(a, "customer_id", "full")
    return both.groupBy(
        F.coalesce("segment_before", F.lit("none")).alias("segment_before"),
        F.coalesce("segment_after", F.lit("none")).alias("segment_after"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer moves between segments from mid-2023 to the end of the data."""
    lines = read_invoice_lines(spark, data_dir)
    rules = read_segment_rules(spark, data_dir)
    before = segment_customers(lines.filter(F.col("invoice_date") < ts_literal(MIGRATION_CUTOFF)), rules, MIGRATION_CUTOFF)
    after = segment_customers(lines, rules, DEFAULT_AS_OF)
    return segment_migration(before, after)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def score_snapshots(lines: DataFrame, rules, as_ofs: list[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Scored customers at midnight of each given month start, over lines dated before it.

    Lines are reduced once to (customer, month) and (customer, invoice) rows; each
    reduced row then feeds every later snapshot, so all snapshots are scored in one
    grouped pass (edges and ranks computed per snapshot).  Returns the customers and a
    report of snapshots left out.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    kept = scoring_lines(lines)
    month = F.trunc("invoice_date", "month")
    per_month = kept.groupBy("customer_id", month.alias("month")).agg(
        F.max("invoice_date").alias("last_date"), F.sum(money(F.col("total_price"))).alias("spend")
    )
    per_invoice = kept.groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("first_date")).select(
        "customer_id", F.trunc("first_date", "month").alias("month"), F.lit(1).alias("_inv")
    )
    snaps = F.array(*[F.lit(d) for d in as_ofs])

    def spread(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of", F.explode(F.filter(snaps, lambda s: s > F.col("month"))))

    spend = spread(per_month).groupBy("as_of", "customer_id").agg(
        F.max("last_date").alias("last_date"), F.sum("spend").cast("double").alias("monetary")
    )
    freq = spread(per_invoice).groupBy("as_of", "customer_id").agg(F.sum("_inv").cast("bigint").alias("frequency"))
    metrics = spend.join(freq, ["as_of", "customer_id"]).filter(F.col("monetary") > 0)
    as_of_ts = F.to_timestamp_ntz(F.col("as_of").cast("string"))
    metrics = metrics.select(
        as_of_ts.alias("as_of"),
        "customer_id",
        whole_days_between(F.col("last_date"), as_of_ts).alias("recency"),
        "frequency",
        "monetary",
    )
    return score_rfm_by(metrics, rules, ["as_of"], min_customers=2)


def monthly_snapshots(lines: DataFrame, rules, as_ofs: list[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Segment sizes and spend at each given month start, and a report of snapshots left out."""
    scored, report = score_snapshots(lines, rules, as_ofs)
    counts = scored.groupBy("as_of", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary_sum")
    )
    return counts, report


def rfm_monthly_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and spend at the start of every month from March 2022 to December 2023."""
    counts, report = monthly_snapshots(
        read_invoice_lines(spark, data_dir),
        load_rules(read_segment_rules(spark, data_dir)),
        month_starts(SNAPSHOT_FIRST, SNAPSHOT_LAST),
    )
    for row in report.collect():
        log.warning("snapshot %s left out: %s", row["as_of"], row["reason"])
    return counts


def customer_country(lines: DataFrame) -> DataFrame:
    """RFM metrics per customer plus the country text of the customer's latest kept line
    (ties by ascending country)."""
    kept = scoring_lines(lines)
    order_key = F.struct(
        (-micros_between(ts_literal("2000-01-01 00:00:00"), F.col("invoice_date"))).alias("t"), F.col("country")
    )
    agg = kept.groupBy("customer_id").agg(
        F.min_by("country", order_key).alias("country"),
        F.max("invoice_date").alias("last_date"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum(money(F.col("total_price"))).cast("double").alias("monetary"),
    )
    return agg.filter(F.col("monetary") > 0).select(
        "country",
        "customer_id",
        whole_days_between(F.col("last_date"), ts_literal(DEFAULT_AS_OF)).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def rfm_segmentation_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and segments with edges and ranks computed inside each customer's country."""
    metrics = customer_country(read_invoice_lines(spark, data_dir))
    rules = load_rules(read_segment_rules(spark, data_dir))
    scored, report = score_rfm_by(metrics, rules, ["country"])
    for row in report.collect():
        log.warning("country %r left out: %s", row["country"], row["reason"])
    return scored.select(
        "country", "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score",
        "monetary_score", "segment",
    )


# --------------------------------------------------------------------------- value crossovers


def _base_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    params = read_model_params(spark, data_dir).filter(F.col("param_set") == "base")
    clv = scoring.lifetime_values(summary_of(spark, data_dir), params, (6,))
    return scoring.value_tiers(clv)


def customer_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored customer with RFM segment and, where available, six-month value and tier."""
    seg = _segmented(spark, data_dir)
    tiers = _base_value_tiers(spark, data_dir).select(
        "customer_id", "clv_6m", "scaled_clv", F.col("segment").alias("value_tier")
    )
    return seg.join(tiers, "customer_id", "left").select(
        "customer_id", "recency", "frequency", "monetary", "rfm_score", "segment", "clv_6m", "scaled_clv", "value_tier"
    )


def segment_value_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat UK customers by RFM segment and value tier, with mean six-month value."""
    seg = _segmented(spark, data_dir).select("customer_id", F.col("segment").alias("rfm_segment"))
    tiers = _base_value_tiers(spark, data_dir).select("customer_id", "clv_6m", F.col("segment").alias("value_tier"))
    return seg.join(tiers, "customer_id").groupBy("rfm_segment", "value_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("clv_6m").alias("clv_6m_mean")
    )


def segment_top_products(lines: DataFrame, segmented: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` descriptions with the most kept lines among each segment's customers.

    Lines are first reduced to (customer, description) counts, so a customer with a
    very large share of all lines reaches the join as a bounded number of rows.
    """
    per_customer = scoring_lines(lines).groupBy("customer_id", "description").agg(F.count(F.lit(1)).alias("_lines"))
    members = segmented.select("customer_id", "segment")
    joined = per_customer.join(members, "customer_id")
    counts = joined.groupBy("segment", "description").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("customers")
    )
    top = scoring.top_per_group(counts, ["segment"], "lines", n, tie_break="description")
    return top.select("segment", "rank", "description", "lines", "customers")


def segment_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products each RFM segment buys most, by kept lines, with how many of its customers bought them."""
    return segment_top_products(read_invoice_lines(spark, data_dir), _segmented(spark, data_dir))


# --------------------------------------------------------------------------- exports


def numbered_members(segmented: DataFrame) -> DataFrame:
    """Customers numbered from 0 by ascending id within their segment."""
    pos = with_positions(segmented.select("segment", "customer_id"), ["customer_id"], by=["segment"])
    return pos.select("segment", F.col("_pos").alias("position"), "customer_id")


def export_segment(segmented: DataFrame, segment: str, folder: str) -> DataFrame:
    """Write one segment's id list and return the file read back."""
    spark = segmented.sparkSession
    members = numbered_members(segmented.filter(F.col("segment") == F.lit(segment)))
    path = write_id_list(members, folder, segment)
    return read_id_list(spark, path, segment)


def loyal_customer_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loyal segment's customer ids written to one CSV for the marketing team, read back."""
    back = export_segment(_segmented(spark, data_dir), LOYAL_SEGMENT, default_export_folder(spark))
    return back.select("position", F.col("customer_id").alias("loyal_customers_id"))


def export_all_segments(segmented: DataFrame, labels: list[str], folder: str) -> DataFrame:
    """One id-list CSV per segment label (header-only when empty); returns all files read back."""
    spark = segmented.sparkSession
    numbered = numbered_members(segmented).checkpoint(eager=True)
    out = None
    for label in labels:
        path = write_id_list(numbered.filter(F.col("segment") == F.lit(label)), folder, label)
        back = read_id_list(spark, path, label).select(F.lit(label).alias("segment"), "position", "customer_id")
        out = back if out is None else out.unionByName(back)
    return out


def segment_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CSV of customer ids per segment label, in the loyal export's layout, read back."""
    rules = load_rules(read_segment_rules(spark, data_dir))
    labels = list(dict.fromkeys(label for _, label in rules))
    return export_all_segments(_segmented(spark, data_dir), labels, default_export_folder(spark) + "/segments")


# --------------------------------------------------------------------------- DuckDB references

_SEG = rfm_segmentation_sql()

SEGMENT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT segment, '{m}' AS metric, CAST(count(*) AS BIGINT) AS count, avg(CAST({m} AS DOUBLE)) AS mean,
  stddev_samp(CAST({m} AS DOUBLE)) AS std, CAST(min({m}) AS DOUBLE) AS min,
  quantile_cont(CAST({m} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({m} AS DOUBLE), 0.5) AS p50,
  quantile_cont(CAST({m} AS DOUBLE), 0.75) AS p75, CAST(max({m}) AS DOUBLE) AS max
FROM ({_SEG}) GROUP BY segment"""
    for m in ("recency", "frequency", "monetary")
)

RFM_CODE_GRID_SQL = f"""
WITH s AS ({_SEG}),
g AS (SELECT r.r AS recency_score, f.f AS frequency_score FROM range(1, 6) r(r), range(1, 6) f(f)),
c AS (SELECT recency_score, frequency_score, count(*) AS customers, avg(monetary) AS monetary_mean
      FROM s GROUP BY ALL)
SELECT CAST(g.recency_score AS INTEGER) AS recency_score, CAST(g.frequency_score AS INTEGER) AS frequency_score,
  CAST(g.recency_score AS VARCHAR) || CAST(g.frequency_score AS VARCHAR) AS rfm_score,
  (SELECT r.segment FROM segment_rules r
   WHERE regexp_full_match(CAST(g.recency_score AS VARCHAR) || CAST(g.frequency_score AS VARCHAR), r.pattern)
   ORDER BY r.rule_order LIMIT 1) AS segment,
  CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
  coalesce(c.customers, 0) / (SELECT count(*) FROM s)::DOUBLE AS share,
  c.monetary_mean
FROM g LEFT JOIN c ON g.recency_score = c.recency_score AND g.frequency_score = c.frequency_score
"""

SEGMENT_MIGRATION_SQL = f"""
WITH b AS ({rfm_segmentation_sql(MIGRATION_CUTOFF, MIGRATION_CUTOFF)}),
a AS ({_SEG})
SELECT coalesce(b.segment, 'none') AS segment_before, coalesce(a.segment, 'none') AS segment_after,
       CAST(count(*) AS BIGINT) AS customers
FROM b FULL OUTER JOIN a ON a.customer_id = b.customer_id
GROUP BY ALL
"""

LOYAL_CUSTOMER_EXPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS position,
       customer_id AS loyal_customers_id
FROM ({_SEG}) WHERE segment = 'loyal_customers'
"""

SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH s AS ({_SEG}),
k AS (
  SELECT customer_id, description FROM invoice_lines
  WHERE {COMPLETE_SQL} AND NOT contains(invoice, 'C')
),
c AS (
  SELECT s.segment, k.description, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(DISTINCT k.customer_id) AS BIGINT) AS customers
  FROM k JOIN s ON k.customer_id = s.customer_id GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY lines DESC, description) AS INTEGER) AS rank FROM c)
SELECT segment, rank, description, lines, customers FROM r WHERE rank <= 5
"""

SEGMENT_EXPORTS_SQL = f"""
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY customer_id) - 1 AS BIGINT) AS position,
       customer_id
FROM ({_SEG})
"""

