"""Per-customer metrics: RFM metrics and the lifetime summary used by the value models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.lines import money_sum, ts_literal, whole_days_between
from patronage.operators.cleaning import cap_outliers, lifetime_lines, outlier_fences, scoring_lines

DEFAULT_AS_OF = "2023-12-10 00:00:00"
DEFAULT_COUNTRY = "United Kingdom"
# What the lifetime summary reads of the lines kept for it.
SUMMARY_COLUMNS = ["customer_id", "invoice", "invoice_date", "quantity", "price"]


def rfm_metrics(lines: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, *, by: Sequence[str] = ()) -> DataFrame:
    """Per customer: ``recency`` (whole days from the last purchase to ``as_of``), ``frequency``
    (distinct invoices) and ``monetary`` (total spend); customers with spend <= 0 are dropped.

    ``lines`` are raw invoice lines; cleaning happens here.
    """
    kept = scoring_lines(lines)
    agg = kept.groupBy(*by, "customer_id").agg(
        F.max("invoice_date").alias("last_invoice_date"),
        F.count_distinct("invoice").alias("frequency"),
        money_sum(F.col("total_price")).alias("monetary"),
    )
    return agg.filter(F.col("monetary") > 0).select(
        *by,
        "customer_id",
        whole_days_between(F.col("last_invoice_date"), ts_literal(as_of)).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def summarise_lifetime(capped: DataFrame, as_of: str | dt.datetime | Column, *, by: Sequence[str] = ()) -> DataFrame:
    """Lifetime summary of already capped lines (``quantity`` and ``price`` as doubles).

    ``as_of`` may be one of the ``by`` columns, for summaries at several dates."""
    end = as_of if isinstance(as_of, Column) else ts_literal(as_of)
    agg = capped.groupBy(*by, "customer_id").agg(
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
        F.count_distinct("invoice").alias("frequency"),
        money_sum(F.col("quantity") * F.col("price")).alias("total"),
    )
    monetary = F.col("total") / F.col("frequency")
    out = agg.select(
        *by,
        "customer_id",
        (whole_days_between(F.col("first"), F.col("last")) / F.lit(7.0)).alias("recency"),
        (whole_days_between(F.col("first"), end) / F.lit(7.0)).alias("tenure"),
        F.col("frequency").cast("bigint").alias("frequency"),
        monetary.alias("monetary"),
    )
    return out.filter((F.col("monetary") > 0) & (F.col("frequency") > 1))


def lifetime_summary(
    lines: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    country: str | None = DEFAULT_COUNTRY,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per repeat customer of one country: ``recency`` (weeks from first to last purchase),
    ``tenure`` (weeks from first purchase to ``as_of``), ``frequency`` (distinct invoices)
    and ``monetary`` (spend per invoice), after capping quantity and price at their
    outlier limits.  With ``by`` the limits and the summary are computed per group.
    """
    return summarise_kept(lifetime_lines(lines, country), as_of, by=by)


def summarise_kept(kept: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, *, by: Sequence[str] = ()) -> DataFrame:
    """The lifetime summary of lines that ``lifetime_lines`` has kept; only ``SUMMARY_COLUMNS`` are read."""
    fences = outlier_fences(kept, by=by)
    capped = cap_outliers(kept, fences, by=by)
    return summarise_lifetime(capped, as_of, by=by)
