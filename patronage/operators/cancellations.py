"""Cancelled units matched to the purchases they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.lines import is_cancelled, money
from patronage.operators.cleaning import complete_lines

# A cancellation reverses units of the same customer, product and price.
GOODS = ["customer_id", "stock_code", "price"]


def matched_units(lines: DataFrame) -> DataFrame:
    """Per customer, product and price: units ``bought``, ``cancelled`` and ``unmatched``.

    Each cancelled unit reverses one unit bought at the same time or earlier, and as many as
    possible are matched.  Up to any moment, the cancelled units that exceed all units bought so
    far can't have a purchase; the largest such excess is what stays unmatched.  It is found
    within each month first, then over the months, so goods that sell all the time are
    not ordered in one task.
    """
    kept = complete_lines(lines)
    bought = F.when(~is_cancelled() & (F.col("quantity") > 0), F.col("quantity")).otherwise(0)
    cancelled = F.when(is_cancelled() & (F.col("quantity") < 0), -F.col("quantity")).otherwise(0)
    at_time = (
        kept.select(*GOODS, "invoice_date", bought.alias("bought"), cancelled.alias("cancelled"))
        .filter("bought > 0 OR cancelled > 0")
        .groupBy(*GOODS, F.trunc("invoice_date", "month").alias("month"), "invoice_date")
        .agg(F.sum("bought").alias("bought"), F.sum("cancelled").alias("cancelled"))
    )
    excess = F.col("cancelled") - F.col("bought")
    within = Window.partitionBy(*GOODS, "month").orderBy("invoice_date")
    monthly = (
        at_time.withColumn("excess", F.sum(excess).over(within))
        .groupBy(*GOODS, "month")
        .agg(F.sum("bought").alias("bought"), F.sum("cancelled").alias("cancelled"), F.max("excess").alias("most"))
    )
    earlier = Window.partitionBy(*GOODS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(excess).over(earlier), F.lit(0))
    return (
        monthly.withColumn("most", F.col("most") + carried)
        .groupBy(*GOODS)
        .agg(
            F.sum("bought").alias("bought"),
            F.sum("cancelled").alias("cancelled"),
            F.greatest(F.max("most"), F.lit(0)).cast("bigint").alias("unmatched"),
        )
    )


def net_customer_spend(lines: DataFrame) -> DataFrame:
    """Per customer: spend before and after taking off cancelled purchases, and the cancelled
    units that reverse nothing.  Amounts have two decimals."""
    reversed_units = F.col("cancelled") - F.col("unmatched")
    gross = F.sum(money(F.col("bought") * F.col("price")))
    reversed_spend = F.sum(money(reversed_units * F.col("price")))
    return matched_units(lines).groupBy("customer_id").agg(
        F.round(gross, 2).cast("double").alias("gross_spend"),
        F.round(reversed_spend, 2).cast("double").alias("reversed_spend"),
        F.round(gross - reversed_spend, 2).cast("double").alias("net_spend"),
        F.sum("unmatched").cast("bigint").alias("unmatched_units"),
    )
