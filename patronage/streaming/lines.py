"""Invoice lines as a stream: the source, and an exactly-once append into a lines table.

Lines arrive as Parquet files in a landing folder.  Spark's file source keeps
the files already read in its checkpoint, and the file sink commits every
micro-batch in its own log, so stopping and restarting the job at any point
neither loses nor doubles rows.  Late lines (invoiced long before they load)
are plain rows here: no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.lines import nan_to_null
from patronage.sources.tables import INVOICE_LINE_SCHEMA


def line_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of invoice lines from Parquet files landing in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(INVOICE_LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def ingest_lines(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append every arriving line (NaN prices made null) to a Parquet lines table.

    Runs until the files present now are processed; start it again to pick up new ones.
    """
    typed = stream.select(*[nan_to_null(f.name) if f.name == "price" else F.col(f.name) for f in INVOICE_LINE_SCHEMA.fields])
    return (
        typed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
