"""Shared text of the DuckDB reference queries.

NaN is tested through the value's text: DuckDB 2.0 mis-evaluates ``isnan`` in
filters pushed into a Parquet scan.
"""


def nan_sql(expr: str) -> str:
    return f"(lower(CAST({expr} AS VARCHAR)) LIKE '%nan%')"


COMPLETE_SQL = (
    "invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL "
    "AND invoice_date IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL "
    f"AND NOT {nan_sql('price')}"
)
