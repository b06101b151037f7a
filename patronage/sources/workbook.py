"""Ingest of uploaded workbooks, given as rows of cell texts (``sheet_rows``).

Row 1 of every sheet is its header.  Each file names the eight line fields in
its own spelling and order, so the header is mapped per sheet (ignoring case
and spaces) and joined back to the sheet's data rows; every field is then
parsed with JVM-side expressions.  A row becomes an invoice line when its
invoice, stock code, quantity, invoice date, price and country are present and
valid (customer id may be empty); any other non-empty data row is quarantined
with the first failing field as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.positions import join_small
from patronage.session import checkpoint_root, path_exists
from patronage.sources.tables import SHEET_ROWS_SCHEMA, SOURCE_SCHEMA

# Header spellings (lower case, spaces removed) of each line field.
HEADER_NAMES = {
    "invoice": ["invoice", "invoiceno"],
    "stock_code": ["stockcode"],
    "description": ["description"],
    "quantity": ["quantity", "qty"],
    "invoice_date": ["invoicedate"],
    "price": ["price", "unitprice"],
    "customer_id": ["customerid"],
    "country": ["country"],
}
# Order in which fields are checked; the first failure is the reject reason.
CHECK_ORDER = ["invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id", "country"]
REQUIRED = {"invoice", "stock_code", "quantity", "invoice_date", "price", "country"}
# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30 00:00:00"

LINE_COLUMNS = [
    "file_name", "sheet_name", "row_number", "invoice", "stock_code", "description", "quantity",
    "invoice_date", "price", "customer_id", "country",
]
SHEET_KEY = ["file_name", "sheet_name"]

STORED_SCHEMA = T.StructType(
    [*SHEET_ROWS_SCHEMA.fields, *SOURCE_SCHEMA.fields, T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())]
)


def header_positions(rows: DataFrame) -> DataFrame:
    """Per sheet: the 1-based cell position of every field named in its header row (null if absent)."""
    headers = rows.filter(F.col("row_number") == 1)
    norm = F.transform("cells", lambda c: F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), r"\s+", "")))
    headers = headers.select(*SHEET_KEY, norm.alias("_h"))
    cols = []
    for field, names in HEADER_NAMES.items():
        pos = None
        for name in names:
            p = F.array_position("_h", F.lit(name))
            pos = F.when(p > 0, p) if pos is None else F.coalesce(pos, F.when(p > 0, p))
        cols.append(pos.cast("int").alias(f"_pos_{field}"))
    return headers.select(*SHEET_KEY, *cols)


def _cell(field: str) -> Column:
    pos = F.col(f"_pos_{field}")
    raw = F.when(pos.isNotNull() & (pos <= F.size("cells")), F.element_at("cells", pos))
    return raw


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


# Serial day number of the first day after the year 9999.
MAX_SERIAL = 2958466


def _parse_date(text: Column) -> Column:
    t = F.trim(text)
    iso = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    dmy = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
    serial = r"^\d+(\.\d+)?$"

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).cast("int")

    from_iso = F.try_make_timestamp_ntz(grp(iso, 1), grp(iso, 2), grp(iso, 3), grp(iso, 4), grp(iso, 5), grp(iso, 6).cast("decimal(16,6)"))
    from_dmy = F.try_make_timestamp_ntz(grp(dmy, 3), grp(dmy, 2), grp(dmy, 1), grp(dmy, 4), grp(dmy, 5), F.lit(0).cast("decimal(16,6)"))
    days = t.try_cast("double")
    seconds = F.when(days < MAX_SERIAL, F.round(days * F.lit(86400.0)).cast("bigint"))
    from_serial = F.timestamp_add("SECOND", seconds, F.expr(f"timestamp_ntz'{SERIAL_EPOCH}'"))
    return (
        F.when(t.rlike(iso), from_iso)
        .when(t.rlike(dmy), from_dmy)
        .when(t.rlike(serial), from_serial)
    )


def parse_rows(rows: DataFrame) -> DataFrame:
    """Every data row with its typed fields, ``status`` ('accepted' or 'rejected') and ``reason``.

    Header rows and rows without cells are left out.
    """
    data = rows.filter((F.col("row_number") != 1) & (F.size("cells") > 0))
    joined = join_small(data, header_positions(rows), SHEET_KEY, how="left")
    text = {f: _cell(f) for f in HEADER_NAMES}
    q_text, p_text, c_text = F.trim(text["quantity"]), F.trim(text["price"]), F.trim(text["customer_id"])
    parsed = {
        "invoice": text["invoice"],
        "stock_code": text["stock_code"],
        "description": text["description"],
        "quantity": F.when(q_text.rlike(r"^[+-]?\d+$"), q_text.try_cast("bigint")),
        "invoice_date": _parse_date(text["invoice_date"]),
        "price": F.when(p_text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), p_text.cast("double")),
        "customer_id": F.when(c_text.rlike(r"^\d+(\.0)?$"), F.regexp_replace(c_text, r"\.0$", "").try_cast("bigint")),
        "country": text["country"],
    }
    reason = None
    for field in CHECK_ORDER:
        missing = _blank(text[field])
        invalid = ~missing & parsed[field].isNull()
        checks = [(invalid, f"{field}:invalid")]
        if field in REQUIRED:
            checks.insert(0, (missing, f"{field}:missing"))
        for cond, label in checks:
            reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    reason = reason.otherwise(F.lit(None).cast("string"))
    out = joined.select(
        "file_name",
        "sheet_name",
        "row_number",
        "cells",
        *[
            F.when(~_blank(text[f]), parsed[f]).alias(f) if f in ("customer_id",) else parsed[f].alias(f)
            for f in HEADER_NAMES
        ],
        reason.alias("reason"),
    )
    return out.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Typed invoice lines of the accepted rows, one per sheet row."""
    return parsed.filter(F.col("status") == "accepted").select(*LINE_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined rows with their file, sheet, row, first failing field and raw cells."""
    return parsed.filter(F.col("status") == "rejected").select(
        "file_name", "sheet_name", "row_number", "reason", F.col("cells").alias("raw_cells")
    )


def load_summary(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per uploaded file: sheets, data rows read, accepted and quarantined (files with only headers give zeros)."""
    files = rows.groupBy("file_name").agg(F.count_distinct("sheet_name").alias("sheets"))
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    out = files.join(counts, "file_name", "left")
    return out.select(
        "file_name",
        F.col("sheets").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_rows", "accepted", "rejected")],
    )


def sheet_table(rows: DataFrame) -> DataFrame:
    """Every row of the workbooks as it is stored: raw cells, typed fields, ``status`` and ``reason``.

    Header rows have the status 'header'.  They are kept for rows that arrive later, and so
    that a workbook without data rows still replaces what was stored of it.
    """
    headers = rows.filter("row_number = 1").withColumn("status", F.lit("header"))
    stored = parse_rows(rows).unionByName(headers, allowMissingColumns=True)
    return stored.select(*[field.name for field in STORED_SCHEMA.fields])


def store_sheets(rows: DataFrame, path: str, *, parts: bool = False) -> None:
    """Parse workbook rows into the table at ``path``, which is partitioned by workbook.

    What was stored of the same workbooks is replaced, quarantined rows included.  With ``parts``
    the rows are parts of workbooks: stored rows stay unless they arrive again, and all rows are
    parsed anew, as the header may come in any part.
    """
    spark = rows.sparkSession
    if parts and path_exists(spark, path):
        names = [row["file_name"] for row in rows.select("file_name").distinct().collect()]
        stored = read_sheets(spark, path).filter(F.col("file_name").isin(names)).select(*rows.columns)
        rows = stored.join(rows, [*SHEET_KEY, "row_number"], "left_anti").unionByName(rows)
    checkpoint_root(spark)
    table = sheet_table(rows.checkpoint()).hint("rebalance", "file_name")
    (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; ``accepted_lines`` and ``rejected_rows`` pick its lines and its quarantine."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)
