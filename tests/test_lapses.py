"""Lapses against a plain search, and reports over restarts and late lines."""

from __future__ import annotations

import datetime as dt
import random

from patronage.sources.tables import INVOICE_LINE_SCHEMA
from patronage.streaming.lapses import GROUPS, add_purchase, current_lapses, lapse_stream, lapses
from patronage.streaming.lines import line_stream

START = dt.datetime(2023, 1, 1)


def test_spells_do_not_depend_on_the_order_of_purchases():
    draw = random.Random(4)
    for _ in range(500):
        times, gap = [draw.randrange(60) for _ in range(draw.randint(1, 15))], draw.randint(1, 9)
        starts, ends = [], []
        for at in times:
            add_purchase(starts, ends, at, gap)
        ordered = sorted(set(times))
        expected = {a: b for a, b in zip(ordered, ordered[1:]) if b > a + gap}
        assert lapses(starts, ends, last_too=False) == expected
        assert lapses(starts, ends, last_too=True) == expected | {ordered[-1]: None}


def test_reports_are_made_once_and_withdrawn(spark, tmp_path):
    def load(*days):
        rows = [
            ("1", "1", "X", 1, START + dt.timedelta(days=bought), 1.0, customer, "France", START + dt.timedelta(days=loaded))
            for customer, bought, loaded in days
        ]
        spark.createDataFrame(rows, INVOICE_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        lapse_stream(line_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
        changes = spark.read.parquet(str(tmp_path / "out"))
        current = current_lapses(changes, "2024-01-01 00:00:00").collect()
        return changes.count(), sorted(((r.customer_id, (r.last_purchase_at - START).days, r.returned_at) for r in current), key=str)

    assert load((1, 0, 0), (2, 0, 0), (1, 10, 10)) == (0, [])
    # Only the clock moves for both: a line without customer is loaded.
    assert load((None, 95, 95)) == (1, [(2, 0, None)])
    assert load((None, 101, 101)) == (2, [(1, 10, None), (2, 0, None)])
    assert load((None, 102, 102)) == (2, [(1, 10, None), (2, 0, None)])
    # A late line refutes the first lapse of customer 2; customer 1 comes back.
    returned = START + dt.timedelta(days=103)
    assert load((2, 60, 103), (1, 103, 103)) == (4, [(1, 10, returned)])
    # A file that was held up holds lines loaded long before.
    assert load((1, 60, 61)) == (5, [])


def test_many_customers_share_a_bounded_number_of_states(spark, tmp_path):
    lines = spark.range(3 * GROUPS).selectExpr(
        "string(id) AS invoice", "'1' AS stock_code", "'X' AS description", "1L AS quantity", "timestamp_ntz'2023-01-01' AS invoice_date",
        "1D AS price", "id AS customer_id", "'France' AS country", "timestamp_ntz'2023-06-01' AS loaded_at",
    )
    lines.coalesce(1).write.parquet(str(tmp_path / "in"))
    lapse_stream(line_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    assert spark.read.format("statestore").load(str(tmp_path / "state")).count() <= GROUPS
    assert current_lapses(spark.read.parquet(str(tmp_path / "out")), "2024-01-01 00:00:00").count() == 3 * GROUPS
