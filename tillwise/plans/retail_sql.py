"""Reference SQL for the retail jobs, written for DuckDB over the raw tables.

Each constant computes, by the most direct route, what the job of the same
name in :mod:`tillwise.plans.retail` returns; tests run both and compare. The
text expects a view ``invoice_lines`` over the raw table.
"""

# Shared steps: copies collapsed, customer lines shifted onto 2025-08-12 00:00,
# the trailing year kept, invalid lines dropped, then the four star tables.
CLEAN_LINES_CTE = r"""
WITH lines AS (SELECT DISTINCT * FROM invoice_lines),
customer_lines AS (
  SELECT *, try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS sale_ts
  FROM lines WHERE customer_id IS NOT NULL),
shifted AS (
  SELECT *, sale_ts + (TIMESTAMP '2025-08-12 00:00:00' - (SELECT max(sale_ts) FROM customer_lines)) AS shifted_ts
  FROM customer_lines),
windowed AS (
  SELECT * FROM shifted
  WHERE shifted_ts >= TIMESTAMP '2024-08-12 00:00:00' AND shifted_ts <= TIMESTAMP '2025-08-12 00:00:00'),
valid_sales AS (
  SELECT line_no, invoice_no, stock_code, description, quantity, unit_price, customer_id, country,
         shifted_ts, CAST(quantity * unit_price AS DECIMAL(38,4)) AS total_sales
  FROM windowed WHERE quantity > 0 AND unit_price > 0),
customer_dim AS (
  SELECT customer_id, CAST(customer_id AS VARCHAR) AS source_customer_id,
         'Customer ' || CAST(customer_id AS VARCHAR) AS name,
         arg_min(country, line_no) FILTER (WHERE country IS NOT NULL) AS country,
         CAST(NULL AS VARCHAR) AS city
  FROM valid_sales GROUP BY customer_id),
product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code) AS BIGINT) AS product_id, stock_code,
         description, 'General' AS category
  FROM (SELECT stock_code, arg_min(description, line_no) FILTER (WHERE description IS NOT NULL) AS description
        FROM valid_sales WHERE stock_code IS NOT NULL GROUP BY stock_code)),
time_dim AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS time_id, d AS full_date,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         dayname(d) AS day_of_week
  FROM (SELECT DISTINCT CAST(shifted_ts AS DATE) AS d FROM valid_sales)),
sales_fact AS (
  SELECT CAST(row_number() OVER (ORDER BY v.line_no) AS BIGINT) AS sale_id, v.customer_id, p.product_id,
         CAST(strftime(CAST(v.shifted_ts AS DATE), '%Y%m%d') AS INTEGER) AS time_id, v.invoice_no,
         v.quantity, v.unit_price, CAST(v.total_sales AS DECIMAL(18,4)) AS total_sales
  FROM valid_sales v LEFT JOIN product_dim p ON v.stock_code = p.stock_code)
"""

DROP_NULL_KEYS_SQL = """
SELECT DISTINCT line_no, invoice_no, customer_id, quantity, unit_price
FROM invoice_lines WHERE customer_id IS NOT NULL
"""

COERCE_TYPES_SQL = """
SELECT DISTINCT line_no, try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS sale_ts,
       CAST(customer_id AS BIGINT) AS customer_id
FROM invoice_lines
"""

LINE_TOTAL_SQL = """
SELECT DISTINCT line_no, CAST(quantity * unit_price AS DECIMAL(38,4)) AS total_sales FROM invoice_lines
"""

REBASE_DATES_SQL = CLEAN_LINES_CTE + "SELECT line_no, sale_ts, shifted_ts FROM shifted"

TRAILING_WINDOW_SQL = CLEAN_LINES_CTE + "SELECT line_no, shifted_ts, quantity, unit_price FROM windowed"

VALID_SALES_SQL = CLEAN_LINES_CTE + "SELECT * FROM valid_sales"

ETL_AUDIT_SQL = CLEAN_LINES_CTE + """
SELECT (SELECT count(*) FROM invoice_lines) AS rows_read,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(DISTINCT line_no) FROM invoice_lines) AS redelivered_rows,
       (SELECT count(*) FROM lines WHERE customer_id IS NULL) AS null_customer_lines,
       (SELECT count(*) FROM shifted) - (SELECT count(*) FROM windowed) AS outside_window_lines,
       (SELECT count(*) FROM windowed) - (SELECT count(*) FROM valid_sales) AS invalid_lines,
       (SELECT count(*) FROM valid_sales) AS lines_kept
"""

DATE_RANGE_SQL = CLEAN_LINES_CTE + """
SELECT (SELECT max(sale_ts) FROM customer_lines) AS source_max,
       CAST(min(shifted_ts) AS DATE) AS first_date, CAST(max(shifted_ts) AS DATE) AS last_date
FROM valid_sales
"""

SURROGATE_KEYS_SQL = CLEAN_LINES_CTE + "SELECT stock_code, product_id FROM product_dim"

KEY_LOOKUP_SQL = CLEAN_LINES_CTE + """
SELECT v.line_no, v.stock_code, p.product_id
FROM valid_sales v LEFT JOIN product_dim p ON v.stock_code = p.stock_code
"""

CUSTOMER_DIM_SQL = CLEAN_LINES_CTE + "SELECT * FROM customer_dim"

PRODUCT_DIM_SQL = CLEAN_LINES_CTE + "SELECT * FROM product_dim"

TIME_DIM_SQL = CLEAN_LINES_CTE + "SELECT * FROM time_dim"

SALES_FACT_SQL = CLEAN_LINES_CTE + "SELECT * FROM sales_fact"

STAR_JOIN_SQL = CLEAN_LINES_CTE + """
SELECT f.sale_id, c.country, p.description, t.full_date, f.total_sales
FROM sales_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
JOIN product_dim p ON f.product_id = p.product_id JOIN time_dim t ON f.time_id = t.time_id
"""

KEY_INTEGRITY_SQL = CLEAN_LINES_CTE + """
SELECT 'CustomerDim' AS table_name, 'duplicate_key' AS check_name,
       count(*) - count(DISTINCT customer_id) AS violations FROM customer_dim
UNION ALL SELECT 'ProductDim', 'duplicate_key', count(*) - count(DISTINCT product_id) FROM product_dim
UNION ALL SELECT 'TimeDim', 'duplicate_key', count(*) - count(DISTINCT time_id) FROM time_dim
UNION ALL SELECT 'SalesFact', 'duplicate_key', count(*) - count(DISTINCT sale_id) FROM sales_fact
UNION ALL SELECT 'SalesFact', 'orphan_customer_id', count(*) FROM sales_fact f
  WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM customer_dim)
UNION ALL SELECT 'SalesFact', 'orphan_product_id', count(*) FROM sales_fact f
  WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM product_dim)
UNION ALL SELECT 'SalesFact', 'orphan_time_id', count(*) FROM sales_fact f
  WHERE f.time_id IS NOT NULL AND f.time_id NOT IN (SELECT time_id FROM time_dim)
"""

TABLE_COUNTS_SQL = CLEAN_LINES_CTE + """
SELECT 'CustomerDim' AS table_name, count(*) AS row_count FROM customer_dim
UNION ALL SELECT 'ProductDim', count(*) FROM product_dim
UNION ALL SELECT 'TimeDim', count(*) FROM time_dim
UNION ALL SELECT 'SalesFact', count(*) FROM sales_fact
"""

TABLE_PREVIEW_SQL = CLEAN_LINES_CTE + """
SELECT sale_id, customer_id, product_id, time_id, invoice_no, total_sales,
       (SELECT count(*) FROM sales_fact) AS n_rows, 8 AS n_columns
FROM sales_fact ORDER BY sale_id LIMIT 5
"""

OLAP_ROLLUP_SQL = CLEAN_LINES_CTE + """
SELECT c.country, t.year, t.quarter, CAST(sum(f.total_sales) AS DECIMAL(38,4)) AS total_sales
FROM sales_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
JOIN time_dim t ON f.time_id = t.time_id
GROUP BY c.country, t.year, t.quarter
ORDER BY c.country, t.year, t.quarter
"""

# The latest priced line of the same product at a strictly earlier time.
PRICE_IN_FORCE_SQL = """
with lines as (
  select distinct line_no, stock_code, quantity, unit_price, strptime(invoice_date, '%m/%d/%Y %H:%M') as sale_ts
  from invoice_lines where stock_code is not null and quantity > 0),
charged as (
  select stock_code, sale_ts, arg_max(unit_price, line_no) as price
  from lines where unit_price > 0 group by stock_code, sale_ts)
select l.line_no, l.stock_code, l.sale_ts, l.quantity, l.unit_price, c.price as price_in_force,
       c.sale_ts as priced_at, cast(l.quantity * c.price as decimal(38,4)) as value_in_force
from lines l asof left join charged c on l.stock_code = c.stock_code and l.sale_ts > c.sale_ts
"""

# Months of a product beyond the box-plot fences of its share of the country's units.
SALES_ANOMALIES_SQL = """
with sales as (
  select distinct line_no, customer_id, invoice_no, country, stock_code, quantity, unit_price,
         strptime(invoice_date, '%m/%d/%Y %H:%M') as sale_ts
  from invoice_lines where customer_id is not null and quantity > 0 and unit_price > 0 and stock_code is not null),
units as (select country, stock_code, date_trunc('month', sale_ts)::date as month, sum(quantity) as units
          from sales group by all),
totals as (select country, month, sum(units) as total from units group by all),
products as (select distinct country, stock_code from units),
shares as (
  select country, stock_code, month, coalesce(units, 0) as units, total, coalesce(units, 0)::double / total as share
  from products join totals using (country) left join units using (country, stock_code, month)),
fences as (
  select country, stock_code, quantile_cont(share, 0.25) as q1, quantile_cont(share, 0.5) as median,
         quantile_cont(share, 0.75) as q3 from shares group by all)
select country, stock_code, month, units::bigint as units, median * total as expected_units
from shares join fences using (country, stock_code)
where median > 0 and (round(share, 12) < round(q1 - 1.5 * (q3 - q1), 12) or round(share, 12) > round(q3 + 1.5 * (q3 - q1), 12))
"""
