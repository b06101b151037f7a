"""Rows set apart by a bit set of keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from patronage.operators.key_filter import mark_possible


def test_no_row_with_a_key_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(-5000, 15000).select(F.when(F.col("id") != 7, F.col("id")).alias("id"), F.lit("x").alias("b c"))
    keys = spark.range(-500, 1500).filter("id % 2 = 0").unionAll(spark.range(1).select(F.lit(None).cast("bigint")))
    marked = mark_possible(rows, ["id"], keys, "likely")
    assert marked.columns == ["id", "b c", "likely"] and marked.count() == 20000
    found = {row.id for row in marked.filter("likely").collect()}
    expected = {row.id for row in keys.collect()}
    assert found >= expected and len(found - expected) < 2000
    assert mark_possible(rows, ["id"], keys.limit(0), "likely").filter("likely").count() == 0
