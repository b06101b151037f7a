"""Column expressions over invoice lines: completeness, cancellation, totals, elapsed time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.sources.tables import SOURCE_COLUMNS

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Exact decimal type for money sums: sums do not depend on row order, so results
# are identical however the data is partitioned.
MONEY = "decimal(18,6)"


def is_complete() -> Column:
    """True when all eight source fields are present and the price is a number (not NaN)."""
    cond = F.lit(True)
    for name in SOURCE_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond & ~F.isnan("price")


def is_cancelled(invoice: str | Column = "invoice") -> Column:
    """Cancellation marker: a capital C anywhere in the invoice number (null invoices are not cancelled)."""
    col = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(col.contains("C"), F.lit(False))


def line_total(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def money(value: Column) -> Column:
    """A line amount as an exact decimal, ready for an order-independent sum."""
    return value.cast(MONEY)


def money_sum(value: Column) -> Column:
    """Order-independent sum of amounts, returned as a double."""
    return F.sum(money(value)).cast("double")


def ts_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.expr(f"timestamp_ntz'{value}'")


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (negative when reversed)."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def whole_hours_between(start: Column, end: Column) -> Column:
    return floor_div(micros_between(start, end), MICROS_PER_HOUR)


def nan_to_null(name: str) -> Column:
    return F.when(F.isnan(name), F.lit(None).cast("double")).otherwise(F.col(name)).alias(name)
