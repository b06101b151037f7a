"""Quantile bins, ranks and exact quantiles on small hand-made columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.operators.positions import ordinal_rank, rank_bin, with_positions
from patronage.operators.quantiles import CoincidingEdges, exact_quantiles, grouped_quantile_bins, quantile_bins


def _bins(spark, values, k=5):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    out = quantile_bins(df, "v", k, name="b").orderBy("id").collect()
    return [r["b"] for r in out]


def test_bins_are_not_ntile(spark):
    assert _bins(spark, [1, 2, 3, 4, 5, 6, 7]) == [1, 1, 2, 3, 4, 5, 5]


def test_equal_values_share_a_bin_and_bins_may_be_empty(spark):
    assert _bins(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]) == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]


def test_coinciding_edges_fail(spark):
    with pytest.raises(CoincidingEdges):
        _bins(spark, [1, 1, 1, 1, 2])


def test_frequency_rank_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(c, 1) for c in (20, 3, 1, 10, 2)], "customer_id long, frequency long")
    ranked = ordinal_rank(df, "frequency", "customer_id").orderBy("customer_id").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]


def test_rank_bins_match_quantile_bins_of_ranks(spark):
    for n in (2, 3, 5, 7, 11, 40):
        df = spark.createDataFrame([(i,) for i in range(1, n + 1)], "r long")
        got = [r["b"] for r in df.select(rank_bin(F.col("r"), F.lit(n), 5).alias("b")).orderBy("r").collect()]
        ranks = np.arange(1, n + 1, dtype=float)
        edges = [np.quantile(ranks, j / 5) for j in range(1, 5)]
        expected = [1 + sum(e < r for e in edges) for r in ranks]
        assert got == expected, n


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)] + [(None,), (float("nan"),)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5]).collect()[0]
    assert row["n"] == 4 and row["q025"] == pytest.approx(1.75) and row["q050"] == pytest.approx(2.5)


def test_grouped_bins_report_groups_with_coinciding_edges(spark):
    rows = [("a", float(v)) for v in range(1, 8)] + [("b", 1.0)] * 4 + [("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    binned, dropped = grouped_quantile_bins(df, "v", 5, ["g"], name="b")
    assert [r["b"] for r in binned.orderBy("v").collect()] == [1, 1, 2, 3, 4, 5, 5]
    assert [r["g"] for r in dropped.collect()] == ["b"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=2, max_size=60), st.integers(min_value=1, max_value=7))
def test_positions_do_not_depend_on_partitioning(spark, values, parts):
    pdf = pd.DataFrame({"v": values, "id": range(len(values))})
    df = spark.createDataFrame(pdf).repartition(parts)
    got = with_positions(df, ["v", "id"], partitions=parts).select("id", "_pos", "_n").toPandas().sort_values("id")
    expected = pdf.sort_values(["v", "id"]).reset_index(drop=True).reset_index().sort_values("id")["index"]
    assert list(got["_pos"]) == list(expected)
    assert set(got["_n"]) == {len(values)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-100, max_value=100, allow_nan=False), min_size=1, max_size=50))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    probs = [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]
    row = exact_quantiles(df, "v", probs, names=[f"p{i}" for i in range(6)]).collect()[0]
    for i, p in enumerate(probs):
        assert row[f"p{i}"] == pytest.approx(float(np.quantile(np.array(values), p)), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize(("n", "value", "decile"), [(91, 63, 7), (171, 119, 7), (91, 64, 8)])
def test_value_on_a_decile_edge_belongs_to_the_lower_bin(spark, n, value, decile):
    """Of the values 0 to n - 1, the edge j/10 is (n - 1) * j / 10."""
    rows = quantile_bins(spark.range(n).withColumnRenamed("id", "v"), "v", 10)
    assert rows.filter(F.col("v") == value).first()["bin"] == decile


def test_few_rows_are_numbered_in_one_task(spark):
    numbered = with_positions(spark.range(0, 100, 1, 8), ["id"])
    assert [r["_pos"] for r in numbered.orderBy("id").collect()] == list(range(100))
    assert numbered.select(F.spark_partition_id()).distinct().count() == 1
