"""Segment periods by hand, and monthly figures against one run of the batch jobs per month."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.functions.clv import alive_probability_col
from patronage.functions.lines import ts_literal
from patronage.operators import scoring
from patronage.operators.customers import lifetime_summary
from patronage.plans import segment_history, segment_reports
from patronage.plans.segmentation import segment_customers
from patronage.sources.tables import INVOICE_LINE_SCHEMA, read_invoice_lines, read_model_params, read_segment_rules

DAYS = [dt.datetime(2023, month, 1) for month in range(1, 6)]


def test_absence_and_change_end_a_period(spark):
    held = {1: "aabba", 2: "a-aa-", 3: "----b"}
    rows = [(c, s, day) for c, segments in held.items() for day, s in zip(DAYS, segments, strict=True) if s != "-"]
    scored = spark.createDataFrame(rows, "customer_id bigint, segment string, as_of timestamp_ntz")
    got = {tuple(row) for row in segment_history.segment_periods(scored, DAYS).collect()}
    assert got == {
        (1, "a", DAYS[0], DAYS[2], 2), (1, "b", DAYS[2], DAYS[4], 2), (1, "a", DAYS[4], None, 1),
        (2, "a", DAYS[0], DAYS[1], 1), (2, "a", DAYS[2], DAYS[4], 2), (3, "b", DAYS[4], None, 1),
    }


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return segment_history.customer_segment_history_job(spark, small_dir).collect()


def test_periods_cover_the_monthly_snapshots(spark, small_dir, history):
    for row in segment_reports.rfm_monthly_snapshots_job(spark, small_dir).collect():
        covered = [p for p in history if p.valid_from <= row.as_of and (p.valid_to is None or row.as_of < p.valid_to)]
        assert sum(p.segment == row.segment for p in covered) == row.customers


def test_one_month_equals_the_batch_jobs(spark, small_dir, history):
    as_of = dt.datetime(2023, 6, 1)
    lines = read_invoice_lines(spark, small_dir).filter(F.col("invoice_date") < ts_literal(as_of))
    segments = {r.customer_id: r.segment for r in segment_customers(lines, read_segment_rules(spark, small_dir), as_of).collect()}
    covered = {p.customer_id: p.segment for p in history if p.valid_from <= as_of and (p.valid_to is None or as_of < p.valid_to)}
    assert covered == segments

    params = read_model_params(spark, small_dir).filter("param_set = 'base'")
    values = {r.customer_id: r.clv_6m for r in scoring.lifetime_values(lifetime_summary(lines, as_of), params, (6,)).collect()}
    trend = segment_history.segment_value_trend_job(spark, small_dir).filter(F.col("as_of") == ts_literal(as_of)).collect()
    assert {row.segment for row in trend} == set(segments.values())
    for row in trend:
        valued = [values[c] for c, s in segments.items() if s == row.segment and values.get(c) is not None]
        assert (row.customers, row.valued_customers) == (list(segments.values()).count(row.segment), len(valued))
        assert row.clv_6m_mean == (pytest.approx(sum(valued) / len(valued)) if valued else None)


def test_lines_beyond_the_limits_of_some_dates_are_capped_for_each_date(spark):
    rows = [
        (f"{month}-{n}", "1", "X", 500 if n == 7 else 1 + n % (3 * month), dt.datetime(2023, month, 1 + n % 20), 90.0 if n == 9 else 2.5, n % 5, "France", None)
        for month in range(1, 4)
        for n in [*range(60), 7, 9, 12]
    ]
    lines = spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)
    as_ofs = [dt.date(2023, month, 1) for month in range(1, 5)]
    got = segment_history.lifetime_summaries(lines, "France", as_ofs).collect()
    assert {row.as_of.date() for row in got} == set(as_ofs[1:])
    for as_of in as_ofs[1:]:
        before = lines.filter(F.col("invoice_date") < F.lit(as_of).cast("timestamp_ntz"))
        expected = lifetime_summary(before, f"{as_of} 00:00:00", "France").collect()
        assert sorted(tuple(row)[1:] for row in got if row.as_of.date() == as_of) == sorted(map(tuple, expected))


def test_many_purchases_do_not_overflow(spark):
    rows = spark.createDataFrame([(5000.0, 1.0, 90.0), (5000.0, 90.0, 90.0), (2.0, 0.0, 0.0)], "x double, t double, n double")
    params = [F.lit(value) for value in (0.5, 4.0, 0.8, 2.5)]
    alive = [row[0] for row in rows.select(alive_probability_col(F.col("x"), F.col("t"), F.col("n"), *params)).collect()]
    assert alive == [0.0, pytest.approx(1 / (1 + 0.8 / 5001.5)), pytest.approx(1 / (1 + 0.8 / 3.5))]
