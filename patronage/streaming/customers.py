"""Customer state kept current from the line stream.

Every micro-batch is merged into a :class:`CustomerMetricsStore` under the
batch's id, so the store's ledger makes replays after a restart harmless.
Views that need the whole customer base (segment counts, the lifetime
summary) are refreshed from the stored state after each batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.operators.cleaning import lifetime_lines
from patronage.operators.customers import DEFAULT_AS_OF, DEFAULT_COUNTRY, SUMMARY_COLUMNS, summarise_kept
from patronage.operators.quantiles import CoincidingEdges
from patronage.operators.segments import score_rfm
from patronage.operators.upsert import CustomerMetricsStore, rfm_from_store
from patronage.sources.published import publish_table

log = logging.getLogger(__name__)


def _run(stream: DataFrame, checkpoint: str, handle) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def customer_metrics_stream(stream: DataFrame, store_root: str, checkpoint: str, name: str = "lines") -> StreamingQuery:
    """Merge every micro-batch into the customer metrics store at ``store_root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        CustomerMetricsStore(batch.sparkSession, store_root).apply(batch, f"{name}:{batch_id}")

    return _run(stream, checkpoint, handle)


def segment_count_stream(
    stream: DataFrame, store_root: str, out_root: str, checkpoint: str, rules, *, as_of=DEFAULT_AS_OF, name: str = "lines"
) -> StreamingQuery:
    """Merge each batch into the store, then republish customers per RFM segment over all customers.

    While the customers so far are too few or too alike to be cut into bins, the
    counts published last stay and the stream goes on.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = CustomerMetricsStore(batch.sparkSession, store_root)
        store.apply(batch, f"{name}:{batch_id}")
        metrics = rfm_from_store(store, as_of).drop("last_invoice_date")
        try:
            scored = score_rfm(metrics, rules)
        except CoincidingEdges as undefined:
            log.warning("segment counts stay as they are after batch %s: %s", batch_id, undefined)
            return
        counts = scored.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
        publish_table(counts, out_root, "segment_counts")

    return _run(stream, checkpoint, handle)


def lifetime_line_stream(stream: DataFrame, staged_path: str, checkpoint: str, country: str | None = DEFAULT_COUNTRY) -> StreamingQuery:
    """Keep the lines the lifetime summary needs (one country, complete, sold, not cancelled)
    in a staged table, one partition per micro-batch, so a replayed batch replaces itself.
    Of each line only the country and the columns that the summary reads are kept."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = lifetime_lines(batch, country).select(*SUMMARY_COLUMNS, "country", F.lit(batch_id).alias("batch_id"))
        (
            kept.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(staged_path)
        )

    return _run(stream, checkpoint, handle)


def lifetime_summary_from_staged(spark, staged_path: str, as_of=DEFAULT_AS_OF, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """The lifetime summary over every staged line so far (outlier limits over all of them)."""
    kept = spark.read.parquet(staged_path)
    if country is not None:
        kept = kept.filter(F.col("country") == country)
    return summarise_kept(kept.select(*SUMMARY_COLUMNS), as_of)


