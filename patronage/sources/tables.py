"""Input tables: their schemas and checked readers.

Every reader validates column names and types before any job runs, so a file
with a missing column or a changed type fails the load with a clear message
instead of producing silently wrong customer scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight fields of an invoice line as they come from the sales system.
SOURCE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SOURCE_SCHEMA = T.StructType([f for f in INVOICE_LINE_SCHEMA.fields if f.name in SOURCE_COLUMNS])

MODEL_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("param_set", T.StringType()),
        T.StructField("r", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("q", T.DoubleType()),
        T.StructField("gamma", T.DoubleType()),
    ]
)

SEGMENT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when a table lacks a required column or carries it with another type."""


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Check that ``df`` has every field of ``schema`` with the same type; return them in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with the nine checked columns."""
    df = spark.read.parquet(table_path(data_dir, "invoice_lines"))
    return conform(df, INVOICE_LINE_SCHEMA, "invoice_lines")


def read_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored parameter sets of the purchase and spend models."""
    df = spark.read.parquet(table_path(data_dir, "model_params"))
    return conform(df, MODEL_PARAMS_SCHEMA, "model_params")


def read_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered regular-expression rules that name RFM segments."""
    df = spark.read.parquet(table_path(data_dir, "segment_rules"))
    return conform(df, SEGMENT_RULES_SCHEMA, "segment_rules")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of uploaded workbooks as lists of cell texts."""
    df = spark.read.parquet(table_path(data_dir, "sheet_rows"))
    return conform(df, SHEET_ROWS_SCHEMA, "sheet_rows")
