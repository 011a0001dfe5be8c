"""Reference SQL (DuckDB dialect) for the retail jobs, over a view named retail_lines.

Each constant states in SQL what the job of the same name returns; the tests run it in
DuckDB next to the Spark job and compare the rows.
"""

# Usable retail lines with their typed values (shared by the statements below).
USABLE_LINES_CTE = r"""
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(quantity) AS BIGINT) END AS q,
         CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(trim(unit_price) AS DECIMAL(21,10)) END AS p,
         CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts
  FROM retail_lines
),
checked AS (
  SELECT *,
         CASE WHEN invoice_no IS NULL OR stock_code IS NULL OR description IS NULL
                   OR quantity IS NULL OR invoice_date IS NULL OR unit_price IS NULL
                   OR customer_id IS NULL OR country IS NULL THEN 'null_column'
              WHEN q IS NULL THEN 'bad_quantity'
              WHEN p IS NULL THEN 'bad_price'
              WHEN ts IS NULL THEN 'bad_date' END AS reason
  FROM typed
),
usable AS (SELECT * FROM checked WHERE reason IS NULL)
"""

RFM_TABLE_SQL = (
    "WITH "
    + USABLE_LINES_CTE
    + r"""
SELECT customer_id,
       CAST(min(date_diff('day', CAST(ts AS DATE), DATE '2024-07-01')) AS INTEGER) AS recency,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(round(sum(CAST(q AS DECIMAL(16,0)) * p), 2) AS DOUBLE) AS monetary
FROM usable GROUP BY customer_id
"""
)

RETAIL_LINES_INGEST_SQL = (
    "WITH "
    + USABLE_LINES_CTE
    + r"""
SELECT invoice_no, stock_code, description, q AS quantity, CAST(p AS DOUBLE) AS unit_price,
       ts AS invoice_ts, customer_id, country, starts_with(invoice_no, 'C') AS is_cancel,
       CAST(CAST(q AS DECIMAL(16,0)) * p AS DOUBLE) AS line_total
FROM usable
"""
)

RETAIL_LINES_QUARANTINE_SQL = (
    "WITH "
    + USABLE_LINES_CTE
    + r"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country, reason
FROM checked WHERE reason IS NOT NULL
"""
)

RETAIL_LINES_DEDUP_SQL = r"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country, CAST(count(*) AS BIGINT) AS copies
FROM retail_lines
GROUP BY ALL
"""

LINE_TOTALS_SQL = r"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country,
       CAST(CAST(CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
                      THEN TRY_CAST(trim(quantity) AS BIGINT) END AS DECIMAL(16,0))
            * CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]*)?')
                   THEN TRY_CAST(trim(unit_price) AS DECIMAL(21,10)) END AS DOUBLE) AS line_total
FROM retail_lines
"""

INVOICE_DAYS_BEFORE_SQL = r"""
WITH d AS (
  SELECT DISTINCT invoice_date,
         CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_ts
  FROM retail_lines
)
SELECT invoice_date, invoice_ts,
       CAST(date_diff('day', CAST(invoice_ts AS DATE), DATE '2024-07-01') AS INTEGER) AS days_before
FROM d
"""

INVOICE_SUMMARY_SQL = (
    "WITH "
    + USABLE_LINES_CTE
    + r"""
SELECT invoice_no, min(customer_id) AS customer_id, min(country) AS country,
       min(ts) AS invoice_ts, CAST(count(*) AS BIGINT) AS lines,
       CAST(round(sum(CAST(q AS DECIMAL(16,0)) * p), 2) AS DOUBLE) AS total,
       starts_with(invoice_no, 'C') AS is_cancel
FROM usable GROUP BY invoice_no
"""
)

RETAIL_DAILY_REVENUE_SQL = (
    "WITH "
    + USABLE_LINES_CTE
    + r"""
SELECT CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(round(sum(CAST(q AS DECIMAL(16,0)) * p), 2) AS DOUBLE) AS revenue,
       CAST(round(coalesce(sum(CASE WHEN starts_with(invoice_no, 'C')
                                    THEN CAST(q AS DECIMAL(16,0)) * p END), 0), 2) AS DOUBLE)
         AS cancel_revenue
FROM usable GROUP BY 1
"""
)
