"""Reference SQL for the warehouse, staging, streaming and customer jobs (DuckDB).

Each constant states what the job of the same name in
:mod:`tillwise.plans.warehouse` returns, over a view ``invoice_lines``.
"""

from tillwise.plans.retail_sql import CLEAN_LINES_CTE
from tillwise.sources.warehouse import LOAD_ORDER, WAREHOUSE_SCHEMAS

_PARSED = "try_strptime(invoice_date, '%m/%d/%Y %H:%M')"

STAGING_SQL = f"""
SELECT line_no, invoice_no, stock_code, description, quantity, {_PARSED} AS sale_ts, unit_price,
       customer_id, country, ingested_at
FROM (SELECT DISTINCT * FROM invoice_lines)
WHERE {_PARSED} IS NOT NULL AND invoice_no IS NOT NULL AND invoice_no <> ''
"""

COUNTRY_DAY_SALES_SQL = f"""
SELECT country, CAST({_PARSED} AS DATE) AS sale_date,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS total_sales, count(*) AS n_lines
FROM (SELECT DISTINCT * FROM invoice_lines)
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY 1, 2
"""

CSV_EXTRACT_SQL = "SELECT * FROM invoice_lines"

ROLLUP_BY_QUARTER_SQL = CLEAN_LINES_CTE + """
SELECT c.country, t.year, t.quarter, CAST(sum(f.total_sales) AS DECIMAL(38,4)) AS total_sales
FROM sales_fact f JOIN customer_dim c ON f.customer_id = c.customer_id JOIN time_dim t ON f.time_id = t.time_id
GROUP BY c.country, t.year, t.quarter
"""

STORED_FACT_SQL = CLEAN_LINES_CTE + "SELECT * FROM sales_fact"


def _listing() -> str:
    rows = []
    for table in LOAD_ORDER:
        for position, column in enumerate(WAREHOUSE_SCHEMAS[table].split(", "), start=1):
            name, kind = column.split(" ", 1)
            rows.append(f"('{table}', {position}, '{name}', '{kind}')")
    return ("SELECT * FROM (VALUES " + ", ".join(rows) +
            ") AS t(table_name, position, column_name, data_type)")


WAREHOUSE_INIT_SQL = _listing()

CUSTOMER_COUNTRY_HISTORY_SQL = f"""
WITH lines AS (
  SELECT DISTINCT line_no, customer_id, country, {_PARSED} AS sale_ts
  FROM invoice_lines WHERE customer_id IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER w AS pos, lag(country) OVER w AS prev,
         count(*) OVER (PARTITION BY customer_id) AS total
  FROM lines WINDOW w AS (PARTITION BY customer_id ORDER BY sale_ts NULLS FIRST, line_no)),
starts AS (
  SELECT customer_id, line_no AS first_line_no, country, sale_ts AS valid_from, pos, total
  FROM ordered WHERE prev IS NULL OR prev <> country),
runs AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, lead(pos) OVER w AS next_pos
  FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY pos))
SELECT customer_id, first_line_no, country, valid_from, valid_to, next_pos IS NULL AS is_current,
       coalesce(next_pos, total + 1) - pos AS n_lines
FROM runs
"""

# Sales with the country period that holds them, from all lines at once.
INCREMENTAL_STAR_SQL = """
with lines as (
  select distinct line_no, customer_id, country, stock_code, quantity, unit_price,
         strptime(invoice_date, '%m/%d/%Y %H:%M') as sale_ts
  from invoice_lines where customer_id is not null),
marked as (
  select *, lag(country) over w is distinct from country as opens from lines
  window w as (partition by customer_id order by sale_ts, line_no)),
numbered as (
  select *, sum(opens::int) over (partition by customer_id order by sale_ts, line_no rows unbounded preceding) as period
  from marked),
placed as (
  select *, first_value(line_no) over (partition by customer_id, period order by sale_ts, line_no) as first_line_no
  from numbered)
select line_no, customer_id, first_line_no, country, stock_code,
       cast(strftime(sale_ts, '%Y%m%d') as int) as time_id, quantity,
       cast(quantity * unit_price as decimal(18,4)) as total_sales
from placed where quantity > 0 and unit_price > 0
"""

# Orders of a customer at most a day apart, from all lines at once.
CUSTOMER_SESSIONS_SQL = """
with sales as (
  select distinct line_no, customer_id, invoice_no, country, stock_code, quantity, unit_price,
         strptime(invoice_date, '%m/%d/%Y %H:%M') as sale_ts
  from invoice_lines where customer_id is not null and quantity > 0 and unit_price > 0),
marked as (
  select *, coalesce(sale_ts - lag(sale_ts) over w > interval 24 hours, true) as opens from sales
  window w as (partition by customer_id order by sale_ts, line_no)),
numbered as (
  select *, sum(opens::int) over (partition by customer_id order by sale_ts, line_no rows unbounded preceding) as session
  from marked)
select customer_id, min(sale_ts) as session_start, max(sale_ts) as session_end, count(distinct invoice_no) as n_invoices,
       count(*) as n_lines, cast(sum(quantity * unit_price) as decimal(38,4)) as total_sales
from numbered group by customer_id, session
"""

# Exact number of customers of the last 30 days.
ACTIVE_CUSTOMERS_SQL = """
with sales as (
  select distinct line_no, customer_id, invoice_no, country, stock_code, quantity, unit_price,
         strptime(invoice_date, '%m/%d/%Y %H:%M') as sale_ts
  from invoice_lines where customer_id is not null and quantity > 0 and unit_price > 0),
seen as (select distinct customer_id, country, sale_ts::date as sale_date from sales),
days as (select unnest(generate_series(min(sale_date), max(sale_date), interval 1 day))::date as day from seen)
select day, country, count(distinct customer_id) as active_customers
from days join seen on sale_date between day - 29 and day
group by grouping sets ((day, country), (day))
"""
