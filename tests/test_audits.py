"""Repeated lines among those that only look alike."""

from __future__ import annotations

import datetime as dt

from patronage.operators.audits import duplicate_lines
from patronage.sources.tables import INVOICE_LINE_SCHEMA


def test_repeats_with_missing_values_are_found_and_little_else_is_shuffled(spark):
    def line(invoice, price, description, code="A", day=1):
        at = dt.datetime(2023, 5, day)
        return (invoice, code, description, 1, dt.datetime(2023, 5, 1), price, None, "France", at)

    rows = [line("1", float("nan"), None), line("1", float("nan"), None, day=2), line("2", 0.0, "x"), line("2", -0.0, "x")]
    rows += [line(None, 1.0, "3"), line("3", 1.0, None)] + [line(str(n), 1.0, "single") for n in range(10, 60)]
    found = duplicate_lines(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA))
    got = {r.invoice: (r.copies, r.distinct_loads, r.first_loaded_at.day, r.last_loaded_at.day) for r in found.collect()}
    assert got == {"1": (2, 2, 1, 2), "2": (2, 1, 1, 1)}
    assert "_likely" in found._jdf.queryExecution().analyzed().toString()
