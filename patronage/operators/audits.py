"""Load checks over raw invoice lines: rule violations, repeated rows, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.lines import is_cancelled, is_complete, whole_hours_between
from patronage.operators.key_filter import mark_possible
from patronage.session import checkpoint_root
from patronage.sources.tables import SOURCE_COLUMNS

TARGET_COUNTRY = "United Kingdom"


def validation_rules(country: str = TARGET_COUNTRY) -> dict:
    """Data rules as (name -> condition that marks a breaking row), in report order."""
    cancelled = is_cancelled("invoice")
    return {
        "null_customer": F.col("customer_id").isNull(),
        "null_description": F.col("description").isNull(),
        "null_invoice": F.col("invoice").isNull(),
        "nan_or_null_price": F.col("price").isNull() | F.isnan("price"),
        "cancelled": cancelled,
        "non_positive_quantity_not_cancelled": (F.col("quantity") <= 0) & ~cancelled,
        "zero_price": F.col("price") == 0,
        "negative_price": F.col("price") < 0,
        "uk_variant": (F.lower(F.trim(F.col("country"))) == F.lit(country.lower()))
        & (F.col("country") != F.lit(country)),
        "incomplete": ~is_complete(),
    }


def validation_report(lines: DataFrame, country: str = TARGET_COUNTRY) -> DataFrame:
    """Rows breaking each rule and their share of all rows; a row counts under every rule it breaks."""
    rules = validation_rules(country)
    one = lines.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
    )
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in rules])
    return one.select("_all", F.inline(rows)).select(
        "rule", "rows", (F.col("rows") / F.col("_all")).alias("share")
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of rows equal in the eight source fields (nulls equal, NaN equal) that occur more
    than once, with how often and over how many distinct load times they arrived.

    Hashes of the rows are counted first, so that only rows whose hash repeats are shuffled whole."""
    checkpoint_root(lines.sparkSession)
    hashed = lines.withColumn("_hash", F.xxhash64(*SOURCE_COLUMNS))
    repeated = hashed.groupBy("_hash").count().filter("count > 1").select("_hash").checkpoint()
    likely = mark_possible(hashed, ["_hash"], repeated, "_likely").filter("_likely")
    grouped = likely.groupBy(*SOURCE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("loaded_at").alias("distinct_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return grouped.filter(F.col("copies") > 1)


def late_lines(lines: DataFrame) -> DataFrame:
    """Per invoicing month: rows, rows loaded a day or a week late or more, and the largest delay in hours."""
    delay = whole_hours_between(F.col("invoice_date"), F.col("loaded_at"))
    return (
        lines.select(F.trunc("invoice_date", "month").alias("invoice_month"), delay.alias("_delay"))
        .groupBy("invoice_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") >= 24).alias("late_1d"),
            F.count_if(F.col("_delay") >= 168).alias("late_7d"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )
