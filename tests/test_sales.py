"""Cancellations, product pairs, cohorts and prices against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from patronage.operators import baskets, cancellations, cohorts, prices

LINE = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price double, customer_id bigint, country string, loaded_at timestamp_ntz"
)
START = dt.datetime(2023, 1, 1, 9)


def line(invoice, code, quantity, day, price=1.0, customer=1, **other):
    at = START + dt.timedelta(days=day)
    row = {"description": "THING", "country": "France"} | other
    return (invoice, code, row["description"], quantity, at, price, customer, row["country"], at)


@pytest.fixture
def lines(spark):
    return lambda rows: spark.createDataFrame(rows, LINE)


def reversed_by_units(rows) -> Counter:
    """Units reversed per goods: each cancelled unit, oldest first, takes any unit bought by then."""
    left, taken = Counter(), Counter()
    for row in sorted(rows, key=lambda row: (row[4], row[3] < 0)):
        goods = row[6], row[1], row[5]
        if row[3] > 0:
            left[goods] += row[3]
        else:
            units = min(left[goods], -row[3])
            left[goods] -= units
            taken[goods] += units
    return taken


def test_cancelled_units_take_earlier_purchases(lines):
    draw = random.Random(1)
    rows = []
    for n in range(600):
        quantity = draw.choice([-3, -2, -1, 1, 2, 3])
        rows.append(line(f"{'C' * (quantity < 0)}{n}", draw.choice("12"), quantity, draw.randrange(120), draw.choice([0.5, 2.0]), draw.randrange(5)))
    got = {(r.customer_id, r.stock_code, r.price): r.cancelled - r.unmatched for r in cancellations.matched_units(lines(rows)).collect()}
    assert {goods: units for goods, units in got.items() if units} == dict(reversed_by_units(rows))


def test_net_spend_ignores_lines_that_are_neither(lines):
    rows = [
        line("1", "A", 3, 1, 2.0), line("C2", "A", -2, 1, 2.0), line("C3", "A", -1, 0, 2.0),
        line("C4", "A", 5, 2, 2.0), line("5", "A", -5, 2, 2.0), line("6", "A", 1, 3, float("nan")),
        line("7", "A", 1, 3, description=None), line("C8", "B", -4, 1, 1.0, customer=2),
    ]
    got = {tuple(row) for row in cancellations.net_customer_spend(lines(rows)).collect()}
    assert got == {(1, 6.0, 4.0, 2.0, 1), (2, 0.0, 0.0, 0.0, 4)}


@pytest.mark.parametrize("block", [2, 5, 64])
def test_pairs_do_not_depend_on_blocks(spark, block):
    draw = random.Random(2)
    invoices = {f"i{n}": set(draw.sample("abcdefghijklmnop", draw.randint(1, 16))) for n in range(40)}
    items = spark.createDataFrame([(i, p) for i, held in invoices.items() for p in held], "invoice string, stock_code string")
    expected = Counter(pair for held in invoices.values() for pair in combinations(sorted(held), 2))
    assert {(r.a, r.b): r.invoices_both for r in baskets.pairs_on_invoices(items, block).collect()} == expected


def test_recommendations_are_new_to_the_customer(lines):
    draw = random.Random(3)
    rows = [line(f"{n}", str(draw.randrange(12)), 1, n, customer=n % 7) for n in range(40) for _ in range(4)]
    rows += [line("900", "SHIP", 1, 3), line("C901", "5", 1, 3, customer=8), line("902", "5", 1, 3, customer=9)]
    table = lines(rows)
    held, owned = defaultdict(set), defaultdict(set)
    for row in rows:
        if row[1].isdigit() and "C" not in row[0]:
            held[row[0]].add(row[1])
            owned[row[6]].add(row[1])
    with_product = Counter(code for codes in held.values() for code in codes)
    both = Counter(pair for codes in held.values() for pair in permutations(codes, 2))
    expected = set()
    for customer, codes in owned.items():
        best = {}
        for (a, b), n in both.items():
            if a in codes and b not in codes and n * 20 >= len(held):
                best[b] = min(best.get(b, (0, "")), (-n / with_product[a], a))
        for rank, (score, code, because) in enumerate(sorted((s, b, a) for b, (s, a) in best.items())[:5], 1):
            expected.add((customer, rank, code, -score, because))
    pairs = baskets.product_affinity(table, one_in=20)
    got = {tuple(row) for row in baskets.recommend(baskets.product_lines(table), pairs).collect()}
    assert got == expected and any(row[0] == 9 for row in got)


def test_only_bought_products_are_shuffled_for_recommendations(spark):
    bought = spark.createDataFrame([(1, "1"), (1, "2"), (2, "9"), (None, "1")], "customer_id bigint, stock_code string")
    pairs = spark.createDataFrame([("1", "3", 0.5), ("2", "3", 0.5), ("1", "2", 0.9)], "stock_code string, other_stock_code string, confidence double")
    found = baskets.recommend(bought, pairs)
    assert [tuple(row) for row in found.collect()] == [(1, 1, "3", 0.5, "1")]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange") == 1


def test_cohorts_show_months_without_buyers(lines):
    rows = [line("1", "1", 1, 0, 5.0), line("2", "1", 2, 70, 5.0), line("3", "1", 1, 40, 1.0, customer=2), line("C4", "1", 1, 300)]
    got = sorted(tuple(row) for row in cohorts.cohort_retention(lines(rows)).collect())
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert got == [
        (january, 0, 1, 1, 1.0, 5.0), (january, 1, 1, 0, 0.0, 0.0), (january, 2, 1, 1, 1.0, 10.0),
        (february, 0, 1, 1, 1.0, 1.0), (february, 1, 1, 0, 0.0, 0.0),
    ]
    assert cohorts.cohort_retention(lines([])).count() == 0


def test_usual_price_is_the_median_of_the_days_before(lines):
    rows = [line("1", "1", 9, 0, 4.0), line("2", "1", 1, 0, 2.0), line("3", "1", 1, 30, 3.0), line("4", "1", 1, 31, 6.0), line("5", "2", 1, 5, 1.0)]
    rows += [line("6", "3", 1, 0, 0.0), line("7", "3", 1, 1, 1.0)]
    got = {row.invoice: (row.usual_price, row.discount) for row in prices.with_discount(lines(rows)).collect()}
    assert got == {
        "1": (None, None), "2": (None, None), "3": (3.0, 0.0), "4": (3.0, -1.0), "5": (None, None),
        "6": (None, None), "7": (0.0, None),
    }
