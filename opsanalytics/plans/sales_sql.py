"""DuckDB reference queries for the exact goods-issue reports."""

from opsanalytics.plans.sqlparts import not_cancelled

SHIPPED_LINES_CTE = f"""shipped AS (
  SELECT * FROM (SELECT DISTINCT document, item, material, plant, posting_date, qty, status, amount, customer
                 FROM outbound_moves)
  WHERE {not_cancelled()})"""

MONTHLY_OUTBOUND_BY_MATERIAL = f"""WITH {SHIPPED_LINES_CTE}
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month, material, plant, CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS lines
FROM shipped GROUP BY 1, material, plant"""

TOP_CUSTOMERS_BY_YEAR = f"""WITH {SHIPPED_LINES_CTE},
per AS (SELECT CAST(year(posting_date) AS INTEGER) AS year, customer,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount, count(*) AS lines
        FROM shipped WHERE customer IS NOT NULL GROUP BY 1, customer),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY amount DESC, customer ASC) AS rank FROM per)
SELECT r.year, CAST(r.rank AS INTEGER) AS rank, r.customer, m.name AS customer_name, r.amount, r.lines
FROM ranked r LEFT JOIN customer_master m ON m.customer_id = r.customer
WHERE r.rank <= 10"""
