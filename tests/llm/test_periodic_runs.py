"""Runs against a search over all periods, and texts collapsed to one period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from patronage.llm.periodic_runs import GROUP_BYTES, collapse_runs, find_runs, run_report


def all_runs(symbols: list, min_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs by comparing the sequence with itself at every period."""
    n, found = len(symbols), []
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and symbols[end] == symbols[end + period]:
                end += 1
            length = end - start + period
            shorter = any(
                all(symbols[i] == symbols[i + q] for i in range(start, start + length - q)) for q in range(1, period)
            )
            if length >= max(min_length, repeats * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_equal_a_search_over_all_periods(repeats):
    draw = random.Random(repeats)
    for _ in range(400):
        symbols = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randint(0, 50))]
        period, start = draw.randint(1, 8), draw.randint(0, 30)
        for i in range(start + period, len(symbols)):
            symbols[i] = symbols[i - period]
        got = find_runs(np.array(symbols, np.int64), 6, repeats)
        assert [tuple(row) for row in got.tolist()] == all_runs(symbols, 6, repeats)


def test_a_very_long_repetition_is_one_run():
    assert find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_texts_keep_one_period_and_all_else(spark, documents):
    long_text = "one two three " * (GROUP_BYTES // 10)
    texts = [
        None, "", " \n\t ", "no no no no no", "no  no\nno no no no", "a b a b a b a b c", "x y z " * 3,
        "start " + "go on " * 5 + "end", long_text, "start " + "go on " * 5 + "end",
    ]
    docs = documents(texts).withColumnRenamed("secrets", "runs")
    rows = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert len(rows) == len(texts) and rows[0].source == "s0" and rows[0].text is None
    assert [rows[i].collapsed for i in range(8)] == [
        "", "", "", "no no no no no", "no", "a b c", "x y z x y z x y z", "start go on end",
    ]
    assert rows[8].collapsed == "one two three" and rows[9].runs == rows[7].runs
    assert [tuple(run) for run in rows[5].runs] == [(0, 8, 2)]


def test_report_names_the_strongest_run(spark, documents):
    texts = ["a a a a a a b c b c b c b c b c b c b c", "plain text", None]
    rows = {row.doc_id: row for row in run_report(documents(texts)).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 6, 14, 2, 7000)
    assert (rows[1].n_runs, rows[1].start, rows[1].exponent_milli) == (0, None, None)
    assert rows[1].runs_sha256 == rows[2].runs_sha256 == rows[2].collapsed_sha256


def test_empty_table(spark, documents):
    assert run_report(documents([])).count() == 0
