"""Ingest jobs: uploaded workbooks to typed lines, and the typed, month-partitioned lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.lines import nan_to_null, ts_literal
from patronage.operators.upsert import CustomerMetricsStore
from patronage.plans.sql_fragments import COMPLETE_SQL
from patronage.session import checkpoint_root, table_dir, work_dir
from patronage.sources import workbook
from patronage.sources.tables import INVOICE_LINE_SCHEMA, conform, read_invoice_lines, read_sheet_rows, table_path


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    rows = read_sheet_rows(spark, data_dir)
    return rows, workbook.parse_rows(rows).checkpoint(eager=True)


def workbook_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines from uploaded workbook rows, stored with their quarantine; returns the lines.

    The table stays in one place per data folder, and a rerun replaces the workbooks it reads.
    """
    rows = read_sheet_rows(spark, data_dir)
    path = table_dir(spark, data_dir, "workbook_rows")
    workbook.store_sheets(rows, path)
    return workbook.accepted_lines(workbook.read_sheets(spark, path).join(rows.select("file_name").distinct(), "file_name", "left_semi"))


def workbook_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows that cannot become invoice lines, with the first reason."""
    _, parsed = _parsed(spark, data_dir)
    return workbook.rejected_rows(parsed)


def workbook_load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: sheets, data rows, accepted and quarantined rows."""
    rows, parsed = _parsed(spark, data_dir)
    return workbook.load_summary(rows, parsed)


LINES_TABLE_SCHEMA = INVOICE_LINE_SCHEMA


def load_line_table(lines: DataFrame, path: str) -> DataFrame:
    """Write raw invoice lines as a typed table partitioned by invoice month, NaN prices made null.

    The schema is checked before anything is written; a rerun replaces the table.
    """
    checked = conform(lines, LINES_TABLE_SCHEMA, "invoice lines")
    typed = checked.select(
        *[nan_to_null(c) if c == "price" else F.col(c) for c in checked.columns],
        F.trunc("invoice_date", "month").alias("invoice_month"),
    )
    typed.hint("rebalance", "invoice_month").write.mode("overwrite").partitionBy("invoice_month").parquet(path)
    return lines.sparkSession.read.parquet(path)


def line_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines loaded into a typed table partitioned by month; returns the table read back."""
    raw = spark.read.parquet(table_path(data_dir, "invoice_lines"))
    out = load_line_table(raw, table_dir(spark, data_dir, "invoice_lines"))
    return out.select(*[f.name for f in LINES_TABLE_SCHEMA.fields], "invoice_month")


# Lines loaded before this time form the stored table; later lines are the new batch.
UPSERT_CUTOFF = "2023-10-01 00:00:00"


def customer_metrics_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored customer metrics from lines loaded before October 2023, then merge the
    later lines into it as one batch (applied twice to show that a repeat changes nothing)."""
    lines = read_invoice_lines(spark, data_dir)
    store = CustomerMetricsStore(spark, work_dir(spark, "customer-metrics"))
    cutoff = ts_literal(UPSERT_CUTOFF)
    store.apply(lines.filter(F.col("loaded_at") < cutoff), "loaded-before-2023-10-01")
    batch = lines.filter(F.col("loaded_at") >= cutoff)
    store.apply(batch, "loaded-from-2023-10-01")
    store.apply(batch, "loaded-from-2023-10-01")
    return store.metrics()


CUSTOMER_METRICS_UPSERT_SQL = """
SELECT customer_id, min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       CAST(sum(TRY_CAST(quantity * price AS DECIMAL(18,6))) AS DOUBLE) AS monetary
FROM invoice_lines
WHERE {complete} AND NOT contains(invoice, 'C')
GROUP BY customer_id
""".format(complete=COMPLETE_SQL)
