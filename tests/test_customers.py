"""Cleaning rules and customer metrics on a hand-made table of invoice lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.functions.lines import whole_days_between
from patronage.operators.cleaning import cap_outliers, outlier_fences, scoring_lines
from patronage.operators.customers import SUMMARY_COLUMNS, lifetime_summary, rfm_metrics
from patronage.operators.scoring import scale_min_max
from patronage.operators.segments import load_rules, segment_label
from patronage.sources.tables import INVOICE_LINE_SCHEMA, SchemaMismatch, conform
from patronage.streaming.customers import lifetime_line_stream, lifetime_summary_from_staged
from patronage.streaming.lines import line_stream

AS_OF = "2011-12-11 00:00:00"
# Invented lines: cancellations (also with C mid-string), a null description and customer,
# zero and negative prices, same-day invoices and another country.
ROWS = """1001,A1,MUG,2,2011-01-01 10:00:00,5.0,1,UK
1001,B2,LAMP,1,2011-01-01 10:00:00,20.0,1,UK
1002,A1,MUG,4,2011-12-09 09:00:00,5.0,1,UK
C1003,A1,MUG,-2,2011-12-10 09:00:00,5.0,1,UK
10C4,A1,MUG,1,2011-12-01 12:00:00,5.0,2,UK
1005,B2,LAMP,3,2011-11-11 00:00:00,20.0,2,UK
1006,B2,,1,2011-12-05 12:00:00,20.0,2,UK
1007,A1,MUG,1,2011-06-01 12:00:00,5.0,,UK
1008,A1,MUG,1,2011-03-01 08:00:00,0.0,3,UK
1009,C3,VASE,2,2011-10-01 09:00:00,7.5,4,FR
1010,C3,VASE,1,2011-10-02 09:00:00,-5.0,4,FR
1011,C3,VASE,2,2011-10-01 09:00:00,7.5,5,UK
1012,C3,VASE,4,2011-10-01 15:00:00,7.5,5,UK
1013,C3,VASE,-1,2011-10-05 15:00:00,7.5,5,UK"""


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for text in ROWS.splitlines():
        inv, code, desc, qty, date, price, cust, country = text.split(",")
        ts = dt.datetime.fromisoformat(date)
        rows.append(
            (inv, code, desc or None, int(qty), ts, float(price), int(cust) if cust else None, country, ts)
        )
    return spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)


def test_rfm_metrics(spark, lines):
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in rfm_metrics(lines, AS_OF).collect()}
    assert got == {1: (1, 2, 50.0), 2: (30, 1, 60.0), 4: (69, 2, 10.0), 5: (66, 3, 37.5)}


def test_lifetime_summary(spark, lines):
    got = {r["customer_id"]: r for r in lifetime_summary(lines, AS_OF, "UK").collect()}
    assert set(got) == {1, 5}
    assert (got[1]["recency"], got[1]["tenure"], got[1]["frequency"], got[1]["monetary"]) == pytest.approx(
        (341 / 7, 343 / 7, 2, 25.0)
    )
    assert (got[5]["recency"], got[5]["tenure"], got[5]["frequency"], got[5]["monetary"]) == pytest.approx(
        (0.0, 70 / 7, 2, 22.5)
    )


def test_streamed_lines_keep_only_what_the_summary_reads(spark, lines, tmp_path):
    lines.repartition(3).write.parquet(f"{tmp_path}/landing")
    staged = f"{tmp_path}/staged"
    lifetime_line_stream(line_stream(spark, f"{tmp_path}/landing"), staged, f"{tmp_path}/checkpoint", None).awaitTermination()
    assert set(spark.read.parquet(staged).columns) == {*SUMMARY_COLUMNS, "country", "batch_id"}
    for country in ("UK", None):
        got = lifetime_summary_from_staged(spark, staged, AS_OF, country).orderBy("customer_id").collect()
        assert got and got == lifetime_summary(lines, AS_OF, country).orderBy("customer_id").collect()


def test_cancellation_is_a_capital_c_anywhere(spark):
    df = spark.createDataFrame(
        [(inv, "A", "X", 1, dt.datetime(2020, 1, 1), 1.0, 1, "UK", dt.datetime(2020, 1, 1)) for inv in ["C1", "1C", "c1"]],
        INVOICE_LINE_SCHEMA,
    )
    assert sorted(r["invoice"] for r in scoring_lines(df).collect()) == ["c1"]


def test_nan_price_is_incomplete(spark):
    df = spark.createDataFrame(
        [("1", "A", "X", 1, dt.datetime(2020, 1, 1), p, 1, "UK", dt.datetime(2020, 1, 1)) for p in [1.0, float("nan"), None]],
        INVOICE_LINE_SCHEMA,
    )
    assert [r["price"] for r in scoring_lines(df).collect()] == [1.0]


def test_elapsed_days_are_floored(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 12, 9, 12, 50), dt.datetime(2011, 12, 11))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(whole_days_between(F.col("a"), F.col("b")).alias("f"), whole_days_between(F.col("b"), F.col("a")).alias("r")).collect()[0]
    assert (row["f"], row["r"]) == (1, -2)


def test_fences_and_capping_keep_nulls(spark):
    values = [-1000.0] + [float(v) for v in range(1, 100)] + [1000.0, None]
    df = spark.createDataFrame([(v,) for v in values], "quantity double")
    fences = outlier_fences(df, ["quantity"])
    row = fences.collect()[0]
    assert (row["lower"], row["upper"]) == pytest.approx((-146.0, 246.0))
    capped = [r["quantity"] for r in cap_outliers(df, fences, ["quantity"]).collect()]
    assert capped[0] == pytest.approx(-146.0) and capped[-2] == pytest.approx(246.0) and capped[-1] is None


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0)], "id long, v double")
    assert [r["s"] for r in scale_min_max(df, "v", [], name="s").collect()] == [0.0, 0.0]


def test_segment_grid(spark, data_root):
    rules = load_rules(spark.read.parquet(f"{data_root}/sf0.001/segment_rules.parquet"))
    codes = spark.createDataFrame([(f"{r}{f}",) for r in range(1, 6) for f in range(1, 6)], "code string")
    got = {r["code"]: r["s"] for r in codes.select("code", segment_label(F.col("code"), rules).alias("s")).collect()}
    grid = {
        1: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
        2: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
        3: ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
        4: ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
        5: ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"],
    }
    assert got == {f"{r}{f}": grid[r][f - 1] for r in range(1, 6) for f in range(1, 6)}


def test_schema_check_rejects_wrong_types(spark):
    df = spark.createDataFrame([("1", 2)], "invoice string, quantity int")
    with pytest.raises(SchemaMismatch):
        conform(df, INVOICE_LINE_SCHEMA)
