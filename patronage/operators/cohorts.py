"""Customers grouped by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.lines import line_total, money
from patronage.operators.cleaning import lifetime_lines
from patronage.session import checkpoint_root


def months_between(first: Column, last: Column) -> Column:
    return ((F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)).cast("int")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per first-purchase month and every month since: customers who bought, and what they spent.

    Months run to the latest purchase of all customers; those without buyers are there with zeros.
    """
    checkpoint_root(lines.sparkSession)
    monthly = (
        lifetime_lines(lines, None)
        .groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"))
        .agg(F.sum(money(line_total())).alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").cast("double").alias("revenue"))
        .withColumn("month_number", months_between(F.col("cohort_month"), F.col("month")))
        .checkpoint()
    )
    latest = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    numbers = F.explode(F.sequence(F.lit(0), months_between(F.col("cohort_month"), latest)))
    cohorts = active.filter("month_number = 0").select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"), numbers.alias("month_number")
    )
    customers = F.coalesce("active_customers", F.lit(0))
    return cohorts.join(active.drop("month"), ["cohort_month", "month_number"], "left").select(
        "cohort_month",
        "month_number",
        "cohort_customers",
        customers.alias("active_customers"),
        (customers / F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
