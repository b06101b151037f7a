"""Jobs on what is bought: spend net of cancellations, products sold together, cohorts and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import baskets, cancellations, cohorts, prices
from patronage.plans.sql_fragments import COMPLETE_SQL
from patronage.sources.tables import read_invoice_lines


def net_customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend after taking off cancelled purchases, which the RFM spend counts in full."""
    return cancellations.net_customer_spend(read_invoice_lines(spark, data_dir))


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products often bought on the same invoice, and how much more often than by chance."""
    return baskets.product_affinity(read_invoice_lines(spark, data_dir))


def cross_sell_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products for every customer that sell together with products they bought."""
    lines = read_invoice_lines(spark, data_dir)
    return baskets.recommend(baskets.product_lines(lines), baskets.product_affinity(lines))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and their spend."""
    return cohorts.cohort_retention(read_invoice_lines(spark, data_dir))


def discount_against_usual_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product sale with the median price of the 30 days before and the discount on it."""
    lines = baskets.product_lines(read_invoice_lines(spark, data_dir))
    return prices.with_discount(lines).select(
        "invoice", "stock_code", "customer_id", "invoice_date", "quantity", "price", "usual_price", "discount"
    )


def product_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed name per product: the commonest description, whatever its case and spacing."""
    lines = baskets.product_lines(read_invoice_lines(spark, data_dir))
    name = F.trim(F.upper(F.regexp_replace("description", r"(?U)[\s\p{Z}]+", " ")))
    written = lines.groupBy("stock_code", "description").agg(
        F.count("*").alias("lines"), F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )
    named = written.groupBy("stock_code", F.nullif(name, F.lit("")).alias("name")).agg(
        F.count("*").alias("spellings"), F.sum("lines").alias("lines"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), F.col("name"))))
    return named.groupBy("stock_code").agg(
        commonest["name"].alias("product_name"),
        F.sum("spellings").alias("spellings"),
        F.sum("lines").alias("lines"),
        F.min("first").alias("first_sold_at"),
        F.max("last").alias("last_sold_at"),
    )


PURCHASES_SQL = f"""
SELECT *, strftime(invoice_date, '%Y-%m-01')::DATE AS month FROM invoice_lines
WHERE {COMPLETE_SQL} AND NOT contains(invoice, 'C') AND quantity > 0
"""

NET_CUSTOMER_SPEND_SQL = f"""
WITH moves AS (
    SELECT customer_id, stock_code, price, invoice_date,
        sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END)::BIGINT AS bought,
        sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END)::BIGINT AS cancelled
    FROM invoice_lines
    WHERE {COMPLETE_SQL} AND (quantity > 0 AND NOT contains(invoice, 'C') OR quantity < 0 AND contains(invoice, 'C'))
    GROUP BY ALL
), running AS (
    SELECT *, sum(cancelled - bought) OVER (
        PARTITION BY customer_id, stock_code, price ORDER BY invoice_date
    ) AS excess FROM moves
), goods AS (
    SELECT customer_id, price, sum(bought) AS bought, sum(cancelled) AS cancelled, greatest(max(excess), 0) AS unmatched
    FROM running GROUP BY customer_id, stock_code, price
)
SELECT customer_id,
    round(sum((bought * price)::DECIMAL(38, 6)), 2)::DOUBLE AS gross_spend,
    round(sum(((cancelled - unmatched) * price)::DECIMAL(38, 6)), 2)::DOUBLE AS reversed_spend,
    round(sum(((bought - cancelled + unmatched) * price)::DECIMAL(38, 6)), 2)::DOUBLE AS net_spend,
    sum(unmatched)::BIGINT AS unmatched_units
FROM goods GROUP BY customer_id
"""

AFFINITY_CTES = f"""
items AS (
    SELECT DISTINCT customer_id, invoice, stock_code FROM ({PURCHASES_SQL}) WHERE stock_code[1] BETWEEN '0' AND '9'
), baskets AS (SELECT DISTINCT invoice, stock_code FROM items),
total AS (SELECT count(DISTINCT invoice) AS n FROM baskets),
held AS (SELECT stock_code, count(*) AS held FROM baskets GROUP BY stock_code),
affinity AS (
    SELECT x.stock_code, y.stock_code AS other_stock_code, count(*) AS invoices_both, count(*) / any_value(n) AS support,
        count(*) / any_value(h.held) AS confidence,
        count(*)::DOUBLE * any_value(n) / (any_value(h.held)::DOUBLE * any_value(o.held)) AS lift
    FROM baskets x JOIN baskets y ON x.invoice = y.invoice AND x.stock_code <> y.stock_code
    JOIN held h ON h.stock_code = x.stock_code JOIN held o ON o.stock_code = y.stock_code, total
    GROUP BY x.stock_code, y.stock_code HAVING count(*) * 1000 >= any_value(n)
)
"""

PRODUCT_AFFINITY_SQL = f"WITH {AFFINITY_CTES} SELECT * FROM affinity"

CROSS_SELL_RECOMMENDATIONS_SQL = f"""
WITH {AFFINITY_CTES}, owned AS (SELECT DISTINCT customer_id, stock_code FROM items),
reasons AS (
    SELECT customer_id, other_stock_code AS stock_code, confidence AS score, stock_code AS because_of
    FROM owned JOIN affinity USING (stock_code)
    WHERE (customer_id, other_stock_code) NOT IN (SELECT (customer_id, stock_code) FROM owned)
    QUALIFY row_number() OVER (PARTITION BY customer_id, other_stock_code ORDER BY confidence DESC, stock_code) = 1
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code))::INTEGER AS rank,
    stock_code, score, because_of
FROM reasons QUALIFY rank <= 5
"""

COHORT_RETENTION_SQL = f"""
WITH lines AS ({PURCHASES_SQL}),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM lines GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month),
grid AS (
    SELECT *, unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(month) FROM lines))))::INTEGER AS month_number
    FROM cohorts
), active AS (
    SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS month_number,
        count(DISTINCT customer_id) AS customers, sum((quantity * price)::DECIMAL(38, 6))::DOUBLE AS revenue
    FROM lines JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, month_number, cohort_customers, coalesce(customers, 0) AS active_customers,
    coalesce(customers, 0) / cohort_customers AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN active USING (cohort_month, month_number)
"""

DISCOUNT_AGAINST_USUAL_PRICE_SQL = f"""
WITH lines AS (
    SELECT *, invoice_date::DATE AS day FROM ({PURCHASES_SQL}) WHERE stock_code[1] BETWEEN '0' AND '9'
), usual AS (
    SELECT d.stock_code, d.day, median(l.price) AS usual_price
    FROM (SELECT DISTINCT stock_code, day FROM lines) d
    JOIN lines l ON l.stock_code = d.stock_code AND l.day < d.day AND l.day >= d.day - 30
    GROUP BY d.stock_code, d.day
)
SELECT invoice, stock_code, customer_id, invoice_date, quantity, price, usual_price,
    CASE WHEN usual_price > 0 THEN 1 - price / usual_price END AS discount
FROM lines LEFT JOIN usual USING (stock_code, day)
"""

PRODUCT_CATALOGUE_SQL = f"""
WITH lines AS (
    SELECT *, trim(upper(regexp_replace(description, '[\\s\\p{{Z}}\\x{{85}}]+', ' ', 'g'))) AS name
    FROM ({PURCHASES_SQL}) WHERE stock_code[1] BETWEEN '0' AND '9'
), names AS (
    SELECT stock_code, name FROM lines WHERE name <> '' GROUP BY stock_code, name
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, name) = 1
)
SELECT stock_code, any_value(names.name) AS product_name, count(DISTINCT description) AS spellings, count(*) AS lines,
    min(invoice_date) AS first_sold_at, max(invoice_date) AS last_sold_at
FROM lines LEFT JOIN names USING (stock_code) GROUP BY stock_code
"""
