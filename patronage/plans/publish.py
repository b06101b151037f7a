"""The lifetime-value publication job: fit both models, score, tier and replace the published table."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.clv import clv_curve_col, expected_purchases_col, order_value_col
from patronage.operators import models, scoring
from patronage.operators.customers import DEFAULT_AS_OF, DEFAULT_COUNTRY, lifetime_summary
from patronage.session import checkpoint_root
from patronage.sources.published import publish_table, read_published
from patronage.sources.tables import read_invoice_lines

log = logging.getLogger("patronage")

PUBLISHED_NAME = "customer_lifetime_value"
PUBLISHED_COLUMNS = [
    "customer_id", "recency", "tenure", "frequency", "monetary", "expected_purc_1_week",
    "expected_purc_1_month", "expected_average_profit", "scaled_clv", "segment",
]


def default_publish_root(spark: SparkSession, data_dir: str) -> str:
    """Shared folder for the tables published from one input folder, when the caller names none."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/patronage/published/{source}"


def score_customers(summary: DataFrame, purchase: dict, spend: dict) -> DataFrame:
    """Expected purchases, spend per purchase, six-month value and tier of every summary customer
    under one fitted parameter set, in a single pass over the customers (no self-joins)."""
    params = [dict(param_set="fitted", **{k: purchase[k] for k in models.PURCHASE_MODEL}, **{k: spend[k] for k in models.SPEND_MODEL})]
    rows = scoring.with_param_sets(summary, params, models.PURCHASE_MODEL + models.SPEND_MODEL)
    x, tx, tt = F.col("frequency"), F.col("recency"), F.col("tenure")
    theta = [F.col(c) for c in models.PURCHASE_MODEL]
    value = order_value_col(x, F.col("monetary"), F.col("p"), F.col("q"), F.col("gamma"))
    rows = rows.withColumn("_e", expected_purchases_col([1.0, 4.0], x, tx, tt, *theta)).withColumn(
        "expected_average_profit", value
    )
    rows = rows.withColumn("clv_6m", F.when(value.isNotNull(), clv_curve_col(6, x, tx, tt, *theta, value))[5])
    rows = rows.select(
        "customer_id", "param_set", "recency", "tenure", "frequency", "monetary",
        F.col("_e")[0].alias("expected_purc_1_week"), F.col("_e")[1].alias("expected_purc_1_month"),
        "expected_average_profit", "clv_6m",
    )
    checkpoint_root(summary.sparkSession)
    rows = rows.checkpoint(eager=True)
    scaled = scoring.scale_min_max(rows.filter(F.col("clv_6m").isNotNull()), "clv_6m", ["param_set"], name="scaled_clv")
    tiered = scoring.tiers(scaled, "scaled_clv", ["param_set"])
    missing = rows.filter(F.col("clv_6m").isNull()).withColumn("scaled_clv", F.lit(None).cast("double")).withColumn(
        "segment", F.lit(None).cast("string")
    )
    return tiered.unionByName(missing).select(*PUBLISHED_COLUMNS)


def publish_lifetime_value(
    lines: DataFrame,
    root: str,
    name: str = PUBLISHED_NAME,
    *,
    as_of=DEFAULT_AS_OF,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Fit, score and replace the published table; returns the table as read back after the switch.

    Fails when a fit does not converge and warns when the fitted q is at most 1.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    summary = lifetime_summary(lines, as_of, country).checkpoint(eager=True)
    purchase = models.fit_purchase_model(summary)
    spend = models.fit_spend_model(summary)
    log.info("published model parameters: purchase %s, spend %s", purchase, spend)
    table = score_customers(summary, purchase, spend)
    publish_table(table, root, name)
    published = read_published(spark, root, name)
    expected_rows, read_rows = summary.count(), published.count()
    if read_rows != expected_rows:
        raise RuntimeError(f"published {read_rows} rows, expected {expected_rows}")
    return published


def lifetime_value_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models on repeat UK customers, score them and replace the published value table."""
    return publish_lifetime_value(read_invoice_lines(spark, data_dir), default_publish_root(spark, data_dir))


def value_table_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value table published from the same input, read back (published first when it does not exist yet)."""
    root = default_publish_root(spark, data_dir)
    try:
        return read_published(spark, root, PUBLISHED_NAME)
    except FileNotFoundError:
        return publish_lifetime_value(read_invoice_lines(spark, data_dir), root)
