"""An incrementally maintained per-customer metrics table.

The table is kept at invoice grain (customer, invoice: first and last line
time, spend, lines), from which customer metrics follow exactly: distinct
invoices are the invoice rows, so an invoice seen in two batches counts once.

Storage is log-structured so that applying a batch costs the size of the batch,
not of the table: a batch writes only its own invoice rollup as a new delta,
and readers merge the base with the deltas (min, max and sums, which combine in
any order).  Every ``compact_every`` batches the deltas are folded into a new
base, so reads never merge more than that many small deltas and the rewrite of
the table is paid once per ``compact_every`` batches.  After each write a small
manifest (base, deltas and the ids of all applied batches) is switched in one
rename.  A batch whose id is already in the manifest is skipped, so applying a
batch twice, or replaying it after a crash between write and switch, changes
nothing; a delta left behind by such a crash is never listed and never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.lines import money, ts_literal, whole_days_between
from patronage.operators.cleaning import scoring_lines
from patronage.session import list_dir
from patronage.sources.published import current_pointer, switch_pointer

INVOICE_KEY = ["customer_id", "invoice"]


# Stored spend type: every base and delta has the same schema, so they read as one table.
STORED_SPEND = "decimal(38,6)"


def invoice_rollup(lines: DataFrame) -> DataFrame:
    """Kept lines (complete, not cancelled) reduced to one row per customer and invoice."""
    kept = scoring_lines(lines)
    return kept.groupBy(*INVOICE_KEY).agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.sum(money(F.col("total_price"))).cast(STORED_SPEND).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
    )


def combine_rollups(rollups: DataFrame) -> DataFrame:
    """Rows of several invoice rollups combined key by key into one rollup."""
    return rollups.groupBy(*INVOICE_KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("spend").cast(STORED_SPEND).alias("spend"),
        F.sum("lines").alias("lines"),
    )


# Deltas a store keeps before folding them into a new base.
COMPACT_EVERY = 16


class CustomerMetricsStore:
    """Log-structured invoice-grain store under ``root`` with an applied-batch ledger."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every

    def manifest(self) -> dict | None:
        text = current_pointer(self.spark, self.root)
        return json.loads(text) if text else None

    def applied_batches(self) -> list[str]:
        m = self.manifest()
        return list(m["batches"]) if m else []

    def apply(self, lines: DataFrame, batch_id: str) -> bool:
        """Merge a batch of raw invoice lines; returns False when the batch was applied before."""
        m = self.manifest() or self._start()
        if batch_id in m["batches"]:
            return False
        delta = f"{self.root}/d-{uuid.uuid4().hex}"
        invoice_rollup(lines).write.mode("errorifexists").parquet(delta)
        base, deltas = m["base"], m["deltas"] + [delta]
        if len(deltas) >= self.compact_every:
            base, deltas = self._compact(base, deltas), []
        batches = m["batches"] + [batch_id]
        switch_pointer(self.spark, self.root, json.dumps({"base": base, "deltas": deltas, "batches": batches}))
        return True

    def _start(self) -> dict:
        """Write the manifest of an empty store; a folder that already holds data must have one."""
        if any(name.startswith(("d-", "v-")) for name in list_dir(self.spark, self.root)):
            raise RuntimeError(f"{self.root} holds data but no manifest")
        empty = {"base": None, "deltas": [], "batches": []}
        switch_pointer(self.spark, self.root, json.dumps(empty))
        return empty

    def _compact(self, base: str | None, deltas: list[str]) -> str:
        """Write the merge of ``base`` and ``deltas`` as a new base, laid out by invoice key."""
        merged = self._merged(base, deltas)
        out = f"{self.root}/v-{uuid.uuid4().hex}"
        merged.repartition(*[F.col(k) for k in INVOICE_KEY]).write.mode("errorifexists").parquet(out)
        return out

    def _merged(self, base: str | None, deltas: list[str]) -> DataFrame:
        parts = ([base] if base else []) + deltas
        stored = self.spark.read.parquet(*parts)
        return stored if len(parts) == 1 else combine_rollups(stored)

    def invoices(self) -> DataFrame:
        """The stored rollup, one row per customer and invoice."""
        m = self.manifest()
        if not m or not m["batches"]:
            raise FileNotFoundError(f"no batch has been applied under {self.root}")
        return self._merged(m["base"], m["deltas"])

    def metrics(self) -> DataFrame:
        """Per customer: first and last invoice time, distinct invoices and total spend (no spend filter)."""
        return self.invoices().groupBy("customer_id").agg(
            F.min("first_date").alias("first_invoice_date"),
            F.max("last_date").alias("last_invoice_date"),
            F.count(F.lit(1)).cast("bigint").alias("frequency"),
            F.sum("spend").cast("double").alias("monetary"),
        )


def rfm_from_store(store: CustomerMetricsStore, as_of) -> DataFrame:
    """RFM metrics (customers with positive spend) from the stored table, with the last invoice time."""
    m = store.metrics().filter(F.col("monetary") > 0)
    return m.select(
        "customer_id",
        whole_days_between(F.col("last_invoice_date"), ts_literal(as_of)).alias("recency"),
        "frequency",
        "monetary",
        "last_invoice_date",
    )
