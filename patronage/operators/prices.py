"""Prices of sales against what the product usually cost shortly before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 30


def usual_prices(lines: DataFrame, days: int = DAYS) -> DataFrame:
    """Median price per product and day of sale over the ``days`` calendar days before that day.

    Every line counts once.  Days are dealt to spans of ``days`` days; the prices a span needs lie
    in itself and the one before, so they are sent twice at most and a popular product is split
    by its spans.  Days without earlier sales in reach have no row.
    """
    day = F.to_date("invoice_date")
    span = F.floor(F.unix_date("day") / days)
    sold = lines.groupBy("stock_code", day.alias("day"), "price").agg(F.count("*").alias("lines"))
    needed = sold.withColumn("span", F.explode(F.array(span, span + 1))).withColumnRenamed("day", "sold_on")
    wanted = lines.select("stock_code", day.alias("day")).distinct().withColumn("span", span)
    in_reach = (F.col("sold_on") < F.col("day")) & (F.col("sold_on") >= F.date_sub("day", days))
    return (
        wanted.join(needed, ["stock_code", "span"])
        .filter(in_reach)
        .groupBy("stock_code", "span", "day")
        .agg(F.percentile("price", F.lit(0.5), F.col("lines")).alias("usual_price"))
        .drop("span")
    )


def with_discount(lines: DataFrame, days: int = DAYS) -> DataFrame:
    """Lines with the product's ``usual_price`` and the ``discount`` on it; a surcharge is negative.

    The discount is null where the usual price is unknown or not above zero.
    """
    usual = usual_prices(lines, days)
    priced = lines.withColumn("day", F.to_date("invoice_date")).join(usual, ["stock_code", "day"], "left").drop("day")
    return priced.withColumn("discount", F.when(F.col("usual_price") > 0, 1 - F.col("price") / F.col("usual_price")))
