"""Workbook uploads ingested as they arrive.

An upload holds the cell rows of workbooks or of parts of them, in any order.
A micro-batch is parsed exactly like the batch ingest, together with the rows
of the same workbooks that came before, and replaces those workbooks in the
table.  A batch replayed after a restart thus stores the same rows again; the
file source's checkpoint records which uploads were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.sources import workbook
from patronage.sources.tables import SHEET_ROWS_SCHEMA


def upload_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(SHEET_ROWS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def ingest_uploads(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Parse every arriving upload into the table of workbook rows at ``path``, quarantine included."""

    def handle(batch: DataFrame, _batch_id: int) -> None:
        workbook.store_sheets(batch, path, parts=True)

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
