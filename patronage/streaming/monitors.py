"""Running load monitors over the line stream: missing values and lines per product.

Both are stateful streaming aggregations whose state lives in the query's
checkpoint; every micro-batch replaces a published result table with the
complete current counts, so a replayed batch rewrites the same numbers and a
restart continues from the checkpointed state without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.lines import is_complete
from patronage.sources.published import publish_table
from patronage.sources.tables import INVOICE_LINE_SCHEMA


def _missing(name: str):
    cond = F.col(name).isNull()
    if name == "price":
        cond = cond | F.isnan("price")
    return cond


def _publish_each_batch(result: DataFrame, root: str, name: str, checkpoint: str, shape=None) -> StreamingQuery:
    def write(batch: DataFrame, _batch_id: int) -> None:
        publish_table(shape(batch) if shape else batch, root, name)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def null_count_monitor(stream: DataFrame, root: str, name: str, checkpoint: str) -> StreamingQuery:
    """Missing values per column and rows seen so far, published as ``name`` under ``root``."""
    cols = [f.name for f in INVOICE_LINE_SCHEMA.fields]
    totals = stream.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_missing(c)).alias(c) for c in cols])

    def shape(batch: DataFrame) -> DataFrame:
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"), F.col("_rows").alias("rows")) for c in cols]
        )
        return batch.select(F.inline(rows))

    return _publish_each_batch(totals, root, name, checkpoint, shape)


def product_line_monitor(stream: DataFrame, root: str, name: str, checkpoint: str) -> StreamingQuery:
    """Complete lines per description so far, published as ``name`` under ``root``."""
    counts = stream.filter(is_complete()).groupBy("description").agg(F.count(F.lit(1)).alias("lines"))
    return _publish_each_batch(counts, root, name, checkpoint)
