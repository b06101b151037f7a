"""Profiling and load-check jobs over the invoice line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import audits, profiling
from patronage.operators.cleaning import complete_lines
from patronage.plans.sql_fragments import COMPLETE_SQL, nan_sql
from patronage.sources.tables import INVOICE_LINE_SCHEMA, SOURCE_COLUMNS, read_invoice_lines

NUMERIC_COLUMNS = ["quantity", "price", "customer_id"]
PROFILE_QUANTILES_FOR_APPROX = [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]
# Load order: arrival time, then every source field, so the order is total up to equal rows.
LOAD_ORDER = ["loaded_at", *SOURCE_COLUMNS]


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type name, row count and non-missing values."""
    return profiling.table_shape(read_invoice_lines(spark, data_dir))


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column (NaN prices count as missing)."""
    return profiling.null_counts(read_invoice_lines(spark, data_dir))


def column_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0/5/50/95/99/100 percent quantiles of quantity, price and customer id."""
    return profiling.column_quantiles(read_invoice_lines(spark, data_dir), NUMERIC_COLUMNS)


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the numeric columns."""
    return profiling.describe(read_invoice_lines(spark, data_dir), NUMERIC_COLUMNS)


def distinct_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct description texts among complete lines (spellings count separately)."""
    lines = complete_lines(read_invoice_lines(spark, data_dir))
    return lines.agg(F.count_distinct("description").alias("distinct_descriptions"))


def description_line_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines per description, most frequent first."""
    lines = complete_lines(read_invoice_lines(spark, data_dir))
    return profiling.value_counts(lines, "description", name="lines")


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five descriptions with the most complete lines."""
    lines = complete_lines(read_invoice_lines(spark, data_dir))
    return profiling.top_values(lines, "description", 5, name="lines")


def product_column_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock code: raw lines and how many carry invoice, description, customer and price."""
    lines = read_invoice_lines(spark, data_dir)
    return profiling.group_counts(
        lines,
        "stock_code",
        ["invoice", "description", "customer_id", "price"],
        ["with_invoice", "with_description", "with_customer", "with_price"],
    )


def latest_invoice_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest invoice time and the number of rows at exactly that time."""
    return profiling.latest_value(read_invoice_lines(spark, data_dir), "invoice_date")


def first_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five lines in load order."""
    return profiling.first_rows(read_invoice_lines(spark, data_dir), LOAD_ORDER, 5)


def last_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five lines in load order, kept in that order."""
    return profiling.last_rows(read_invoice_lines(spark, data_dir), LOAD_ORDER, 5)


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, types, missing values, quantiles and first/last rows in one long report."""
    return profiling.profile(read_invoice_lines(spark, data_dir), LOAD_ORDER, 5)


def line_validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data rule, with their share."""
    return audits.validation_report(read_invoice_lines(spark, data_dir))


def duplicate_line_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived more than once, as exact copies or resent later."""
    return audits.duplicate_lines(read_invoice_lines(spark, data_dir))


def late_line_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delays per invoicing month."""
    return audits.late_lines(read_invoice_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB references over a view named invoice_lines.


def _missing_sql(name: str) -> str:
    if name == "price":
        return f"(price IS NULL OR {nan_sql('price')})"
    return f"({name} IS NULL)"


_TYPE_NAMES = {f.name: f.dataType.simpleString() for f in INVOICE_LINE_SCHEMA.fields}

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS BIGINT) AS non_missing FROM invoice_lines"
    for c, t in _TYPE_NAMES.items()
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS missing "
    "FROM invoice_lines"
    for c in _TYPE_NAMES
)

COLUMN_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  quantile_cont(v, 0.0) AS q000, quantile_cont(v, 0.05) AS q005, quantile_cont(v, 0.5) AS q050,
  quantile_cont(v, 0.95) AS q095, quantile_cont(v, 0.99) AS q099, quantile_cont(v, 1.0) AS q100
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM invoice_lines) WHERE v IS NOT NULL AND NOT {nan_sql('v')}"""
    for c in NUMERIC_COLUMNS
)

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM invoice_lines) WHERE v IS NOT NULL AND NOT {nan_sql('v')}"""
    for c in NUMERIC_COLUMNS
)

DISTINCT_PRODUCTS_SQL = f"""
SELECT CAST(count(DISTINCT description) AS BIGINT) AS distinct_descriptions
FROM invoice_lines WHERE {COMPLETE_SQL}
"""

DESCRIPTION_LINE_COUNTS_SQL = f"""
SELECT description, CAST(count(*) AS BIGINT) AS lines
FROM invoice_lines WHERE {COMPLETE_SQL}
GROUP BY description ORDER BY lines DESC, description
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, description) AS INTEGER) AS rank, description, lines
FROM (SELECT description, CAST(count(*) AS BIGINT) AS lines
      FROM invoice_lines WHERE {COMPLETE_SQL} GROUP BY description)
ORDER BY lines DESC, description LIMIT 5
"""

PRODUCT_COLUMN_COUNTS_SQL = f"""
SELECT stock_code, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(invoice) AS BIGINT) AS with_invoice,
  CAST(count(description) AS BIGINT) AS with_description,
  CAST(count(customer_id) AS BIGINT) AS with_customer,
  CAST(count(*) FILTER (WHERE price IS NOT NULL AND NOT {nan_sql('price')}) AS BIGINT) AS with_price
FROM invoice_lines GROUP BY stock_code
"""

LATEST_INVOICE_TIME_SQL = """
SELECT invoice_date AS latest, CAST(count(*) AS BIGINT) AS rows
FROM invoice_lines WHERE invoice_date = (SELECT max(invoice_date) FROM invoice_lines)
GROUP BY invoice_date
"""

_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in LOAD_ORDER)
_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in LOAD_ORDER)
_ALL = ", ".join(f.name for f in INVOICE_LINE_SCHEMA.fields)

FIRST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ASC}) AS INTEGER) AS position, {_ALL}
FROM invoice_lines ORDER BY {_ORDER_ASC} LIMIT 5
"""

LAST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ASC}) AS INTEGER) AS position, {_ALL}
FROM (SELECT * FROM invoice_lines ORDER BY {_ORDER_DESC} LIMIT 5)
"""

LINE_VALIDATION_REPORT_SQL = f"""
WITH flags AS (
  SELECT
    customer_id IS NULL AS null_customer,
    description IS NULL AS null_description,
    invoice IS NULL AS null_invoice,
    (price IS NULL OR {nan_sql('price')}) AS nan_or_null_price,
    coalesce(contains(invoice, 'C'), false) AS cancelled,
    coalesce(quantity <= 0 AND NOT coalesce(contains(invoice, 'C'), false), false) AS non_positive_quantity_not_cancelled,
    coalesce(price = 0, false) AS zero_price,
    coalesce(price < 0, false) AS negative_price,
    coalesce(lower(trim(country)) = 'united kingdom' AND country <> 'United Kingdom', false) AS uk_variant,
    NOT coalesce(invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND customer_id IS NOT NULL AND country IS NOT NULL AND NOT {nan_sql('price')}, false) AS incomplete
  FROM invoice_lines
)
UNPIVOT (
  SELECT
    CAST(count(*) FILTER (WHERE null_customer) AS BIGINT) AS null_customer,
    CAST(count(*) FILTER (WHERE null_description) AS BIGINT) AS null_description,
    CAST(count(*) FILTER (WHERE null_invoice) AS BIGINT) AS null_invoice,
    CAST(count(*) FILTER (WHERE nan_or_null_price) AS BIGINT) AS nan_or_null_price,
    CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE non_positive_quantity_not_cancelled) AS BIGINT) AS non_positive_quantity_not_cancelled,
    CAST(count(*) FILTER (WHERE zero_price) AS BIGINT) AS zero_price,
    CAST(count(*) FILTER (WHERE negative_price) AS BIGINT) AS negative_price,
    CAST(count(*) FILTER (WHERE uk_variant) AS BIGINT) AS uk_variant,
    CAST(count(*) FILTER (WHERE incomplete) AS BIGINT) AS incomplete,
    CAST(count(*) AS DOUBLE) AS _all
  FROM flags
) ON null_customer, null_description, null_invoice, nan_or_null_price, cancelled,
     non_positive_quantity_not_cancelled, zero_price, negative_price, uk_variant, incomplete
  INTO NAME rule VALUE rows
"""
LINE_VALIDATION_REPORT_SQL = (
    "SELECT rule, rows, rows / _all AS share FROM (" + LINE_VALIDATION_REPORT_SQL + ")"
)

DUPLICATE_LINE_AUDIT_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
  CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT loaded_at) AS BIGINT) AS distinct_loads,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM invoice_lines
GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
HAVING count(*) > 1
"""

LATE_LINE_AUDIT_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
         CAST(floor((epoch_us(loaded_at) - epoch_us(invoice_date)) / 3600000000.0) AS BIGINT) AS delay
  FROM invoice_lines
)
SELECT invoice_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE delay >= 24) AS BIGINT) AS late_1d,
  CAST(count(*) FILTER (WHERE delay >= 168) AS BIGINT) AS late_7d,
  max(delay) AS max_delay_hours
FROM d GROUP BY invoice_month
"""
