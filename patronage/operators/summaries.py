"""One small summary per month, from which any period is answered without its lines.

Sketches that can be merged stand for the distinct products and customers of a
month and for the distribution of its prices and quantities.  Distinct counts
are within 5 % and ranks within 0.5 % of the exact ones, for any number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.cleaning import complete_lines

#: Distinct counts use 2^14 registers, for a standard error below 1 %.
REGISTERS = 14
#: Values kept by a quantile sketch; this many give a rank error of about 0.15 %.
KEPT_VALUES = 2000


def store_month_summaries(lines: DataFrame, path: str) -> None:
    """Summarise the complete lines of each calendar month into a table with one partition a month.

    Months that are loaded again replace their summary and leave all others alone.
    """
    summaries = (
        complete_lines(lines)
        .groupBy(F.trunc("invoice_date", "month").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("description", F.lit(REGISTERS)).alias("products"),
            F.hll_sketch_agg("customer_id", F.lit(REGISTERS)).alias("customers"),
            F.kll_sketch_agg_double("price", F.lit(KEPT_VALUES)).alias("prices"),
            F.kll_sketch_agg_bigint("quantity", F.lit(KEPT_VALUES)).alias("quantities"),
        )
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_month_summaries(spark: SparkSession, path: str) -> DataFrame:
    schema = "lines bigint, products binary, customers binary, prices binary, quantities binary, month date"
    return spark.read.schema(schema).parquet(path)


def period_figures(summaries: DataFrame) -> DataFrame:
    """Figures of every period from one stored month through another.

    Per first month, the summaries are merged in order of time, each into those before it.
    The months that are broadcast are dates, one for each calendar month of the table.
    """
    firsts = summaries.select(F.col("month").alias("first_month"))
    periods = summaries.join(F.broadcast(firsts), F.col("first_month") <= F.col("month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = periods.select(
        "first_month",
        F.col("month").alias("last_month"),
        F.sum("lines").over(so_far).alias("lines"),
        F.hll_union_agg("products").over(so_far).alias("products"),
        F.hll_union_agg("customers").over(so_far).alias("customers"),
        F.kll_merge_agg_double("prices").over(so_far).alias("prices"),
        F.kll_merge_agg_bigint("quantities").over(so_far).alias("quantities"),
    )
    return merged.select(
        "first_month",
        "last_month",
        "lines",
        *[F.hll_sketch_estimate(name).cast("double").alias(name) for name in ("products", "customers")],
        F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("price_q050"),
        F.kll_sketch_get_quantile_double("prices", F.lit(0.95)).alias("price_q095"),
        F.kll_sketch_get_quantile_bigint("quantities", F.lit(0.5)).alias("quantity_q050"),
        F.kll_sketch_get_quantile_bigint("quantities", F.lit(0.95)).alias("quantity_q095"),
    )
