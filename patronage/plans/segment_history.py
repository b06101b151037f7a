"""Segments over time: each customer's periods, and the value of segments month by month."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.lines import money_sum
from patronage.operators import scoring
from patronage.operators.cleaning import clamp, lifetime_lines, limits_of, stack_columns
from patronage.operators.customers import DEFAULT_COUNTRY, summarise_lifetime
from patronage.operators.segments import load_rules
from patronage.plans.segment_reports import SNAPSHOT_FIRST, SNAPSHOT_LAST, month_starts, score_snapshots
from patronage.session import checkpoint_root
from patronage.sources.tables import read_invoice_lines, read_model_params, read_segment_rules

log = logging.getLogger("patronage")

SNAPSHOTS = month_starts(SNAPSHOT_FIRST, SNAPSHOT_LAST)


def scored_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[dt.datetime]]:
    """Customers scored at every month start, and the month starts that could be scored; the others are logged."""
    checkpoint_root(spark)
    rules = load_rules(read_segment_rules(spark, data_dir))
    scored, report = score_snapshots(read_invoice_lines(spark, data_dir), rules, SNAPSHOTS)
    left_out = {row["as_of"]: row["reason"] for row in report.collect()}
    for as_of, reason in sorted(left_out.items()):
        log.warning("snapshot %s left out: %s", as_of, reason)
    kept = [dt.datetime.combine(day, dt.time()) for day in SNAPSHOTS]
    return scored.checkpoint(), [as_of for as_of in kept if as_of not in left_out]


def segment_periods(scored: DataFrame, as_ofs: list[dt.datetime]) -> DataFrame:
    """Unbroken runs of snapshots in which a customer held one segment.

    A period ends at the first snapshot after its run; the end is null for runs that reach the
    last snapshot.  A snapshot without the customer ends the run.
    """
    times = F.array(*[F.lit(as_of).cast("timestamp_ntz") for as_of in as_ofs]).cast("array<timestamp_ntz>")
    numbered = scored.select("customer_id", "segment", (F.array_position(times, F.col("as_of")) - 1).cast("int").alias("number"))
    held = Window.partitionBy("customer_id", "segment").orderBy("number")
    runs = numbered.withColumn("run", F.col("number") - F.row_number().over(held))
    return (
        runs.groupBy("customer_id", "segment", "run")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"), F.count("*").alias("snapshots"))
        .select(
            "customer_id",
            "segment",
            F.get(times, "first").alias("valid_from"),
            F.get(times, F.col("last") + 1).alias("valid_to"),
            "snapshots",
        )
    )


def customer_segment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's RFM segment over time, as periods with start and end."""
    return segment_periods(*scored_snapshots(spark, data_dir))


def lifetime_summaries(lines: DataFrame, country: str | None, as_ofs: list[dt.date]) -> DataFrame:
    """The lifetime summary at each month start, over lines dated before it, with a column ``as_of``.

    Outlier limits differ from date to date.  They come from one histogram of values per month,
    which every later date adds up.  Lines within the limits of all dates, nearly all of them, are
    summed once per invoice; only the others are capped and summed for each date.
    """
    checkpoint_root(lines.sparkSession)
    starts = F.array(*[F.lit(day) for day in as_ofs])
    kept = lifetime_lines(lines, country).withColumn("month", F.trunc("invoice_date", "month").cast("date"))
    monthly = stack_columns(kept, ["quantity", "price"], ["month"]).groupBy("month", "column_name", "value").count()
    later = F.explode(F.filter(starts, lambda day: day > F.col("month"))).alias("as_of")
    histogram = monthly.select(later, "column_name", "value", "count")
    limits = {
        (row["as_of"], row["column_name"]): (F.lit(row["lower"]), F.lit(row["upper"]))
        for row in limits_of(histogram, ["as_of"], weight="count").collect()
    }

    def capped_total(day: dt.date):
        capped = [clamp(F.col(name).cast("double"), *limits[day, name]) for name in ("quantity", "price")]
        return money_sum(F.when(F.col("month") < F.lit(day), capped[0] * capped[1]))

    known = [day for day in as_ofs if (day, "price") in limits]
    within = F.lit(True)
    for name in ("quantity", "price") if known else ():
        lower, upper = (F.array(*[limits[day, name][bound] for day in known]) for bound in (0, 1))
        within &= F.col(name).cast("double").between(F.array_max(lower), F.array_min(upper))
    key = ["customer_id", "invoice", "invoice_date"]
    amount = F.col("quantity").cast("double") * F.col("price")
    later = F.filter(F.array(*[F.lit(day) for day in known]).cast("array<date>"), lambda day: day > F.col("month"))
    at_date = kept.filter(within).groupBy(*key, "month").agg(money_sum(amount).alias("total")).select(*key, F.explode(later).alias("day"), "total")
    if known:
        totals = F.array(*[F.struct(F.lit(day).alias("day"), capped_total(day).alias("total")) for day in known])
        outside = kept.filter(~within).groupBy(*key).agg(totals.alias("totals")).select(*key, F.inline("totals"))
        at_date = at_date.unionByName(outside.filter("total IS NOT NULL"))
    capped = at_date.select(
        F.to_timestamp_ntz(F.col("day").cast("string")).alias("as_of"),
        *key,
        F.lit(1.0).alias("quantity"),
        F.col("total").alias("price"),
    )
    return summarise_lifetime(capped, F.col("as_of"), by=["as_of"])


def segment_value_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean six-month value per RFM segment at every month start; customers without a value don't count as 0."""
    scored, _ = scored_snapshots(spark, data_dir)
    summaries = lifetime_summaries(read_invoice_lines(spark, data_dir), DEFAULT_COUNTRY, SNAPSHOTS)
    base = read_model_params(spark, data_dir).filter("param_set = 'base'")
    by_date = summaries.withColumn("customer_id", F.struct("as_of", "customer_id"))
    values = scoring.lifetime_values(by_date, base, (6,)).select("customer_id.*", "clv_6m")
    return (
        scored.select("as_of", "customer_id", "segment")
        .join(values, ["as_of", "customer_id"], "left")
        .groupBy("as_of", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count("clv_6m").alias("valued_customers"),
            F.avg("clv_6m").alias("clv_6m_mean"),
        )
    )
