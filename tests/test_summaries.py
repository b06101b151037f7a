"""Stored monthly summaries against exact figures of every period."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from patronage.operators.cleaning import complete_lines
from patronage.operators.summaries import period_figures, read_month_summaries, store_month_summaries
from patronage.sources.tables import read_invoice_lines


def test_periods_stay_within_the_stated_errors(spark, mid_dir, tmp_path):
    lines = read_invoice_lines(spark, mid_dir)
    store_month_summaries(lines, str(tmp_path / "months"))
    rows = complete_lines(lines).withColumn("month", F.trunc("invoice_date", "month")).toPandas()
    months = sorted(rows["month"].unique())
    got = period_figures(read_month_summaries(spark, str(tmp_path / "months"))).collect()
    assert len(got) == len(months) * (len(months) + 1) // 2
    for period in got:
        held = rows[(rows["month"] >= period.first_month) & (rows["month"] <= period.last_month)]
        assert period.lines == len(held)
        assert abs(period.products / held["description"].nunique() - 1) <= 0.05
        assert abs(period.customers / held["customer_id"].nunique() - 1) <= 0.05
        for column, name in (("price", "price"), ("quantity", "quantity")):
            values = np.sort(held[column].to_numpy())
            for p, value in ((0.5, period[f"{name}_q050"]), (0.95, period[f"{name}_q095"])):
                low, high = np.searchsorted(values, value), np.searchsorted(values, value, side="right") - 1
                wanted = (len(values) - 1) * p
                assert low <= high and max(low - wanted, wanted - high, 0) <= max(1, 0.005 * len(values))


def test_a_month_loaded_again_replaces_only_itself(spark, small_dir, tmp_path):
    lines, path = read_invoice_lines(spark, small_dir), str(tmp_path / "months")
    store_month_summaries(lines, path)
    before = {row.month: row.lines for row in read_month_summaries(spark, path).collect()}
    may = lines.filter("invoice_date >= '2023-05-01' AND invoice_date < '2023-06-01'")
    store_month_summaries(may.unionAll(may), path)
    after = {row.month: row.lines for row in read_month_summaries(spark, path).collect()}
    assert after == before | {dt.date(2023, 5, 1): 2 * before[dt.date(2023, 5, 1)]}
