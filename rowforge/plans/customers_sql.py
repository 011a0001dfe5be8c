"""Reference SQL (DuckDB) for the customer jobs, over a view named retail_lines."""

from rowforge.plans.retail_sql import USABLE_LINES_CTE

PRODUCTS_BOUGHT_TOGETHER_SQL = r"""
WITH items AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE NOT starts_with(invoice_no, 'C')),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
singles AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY ALL),
pairs AS (
  SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL
)
SELECT code_a, code_b, pairs.baskets, sa.baskets AS baskets_a, sb.baskets AS baskets_b,
       pairs.baskets / sa.baskets AS confidence_ab, pairs.baskets / sb.baskets AS confidence_ba,
       pairs.baskets * n / (sa.baskets * sb.baskets) AS lift
FROM pairs, total, singles sa, singles sb
WHERE sa.stock_code = code_a AND sb.stock_code = code_b AND pairs.baskets / n >= 0.01
"""

CUSTOMER_COHORT_RETENTION_SQL = (
    "WITH "
    + USABLE_LINES_CTE
    + r""",
bought AS (
  SELECT customer_id, CAST(date_trunc('month', ts) AS DATE) AS month, CAST(q AS DECIMAL(16,0)) * p AS total
  FROM usable WHERE NOT starts_with(invoice_no, 'C')
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(customers) AS customers,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / any_value(customers) AS retention,
       CAST(round(sum(total), 2) AS DOUBLE) AS revenue
FROM bought JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""
)
