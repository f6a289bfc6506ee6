"""DuckDB reference queries for the order-extract jobs."""

from opsanalytics.plans.sqlparts import digits, long_date, mixed_date, serial

PARSE_EXTRACT_DATES = f"""SELECT purchasing_document, item, document_date,
       {mixed_date('document_date')} AS parsed
FROM purchase_lines"""

RETYPE_PURCHASE_QUANTITIES = f"""SELECT purchasing_document, item,
       {digits('order_quantity')} AS order_quantity,
       {digits('still_to_be_delivered_qty')} AS still_to_be_delivered_qty
FROM purchase_lines"""

LOAD_WEEKLY_OPEN_ORDERS = f"""SELECT extract_week, order_no, customer_po_line, customer_abbreviation, part_no,
       CAST({long_date('date_entered')} AS DATE) AS date_entered,
       {serial('revised_due_date')} AS revised_due_date, {serial('esd')} AS esd,
       qty_open, unit_price, total_value_open
FROM open_orders WHERE order_no IS NOT NULL"""

CURRENT_OPEN_ORDERS = """WITH o AS (SELECT * FROM open_orders WHERE order_no IS NOT NULL),
newest AS (SELECT max(extract_week) AS w FROM o),
firsts AS (SELECT order_no, customer_po_line, min(extract_week) AS first_week FROM o
           GROUP BY order_no, customer_po_line),
cur AS (SELECT o.*, row_number() OVER (PARTITION BY order_no, customer_po_line
                                      ORDER BY qty_open DESC NULLS LAST, total_value_open DESC NULLS LAST) AS rn
        FROM o JOIN newest ON o.extract_week = newest.w)
SELECT c.order_no, c.customer_po_line, c.customer_abbreviation, c.part_no, c.qty_open, c.qty_reserved,
       c.qty_picked, c.qty_backordered, c.total_value_open, f.first_week, c.extract_week AS last_week
FROM cur c JOIN firsts f ON f.order_no = c.order_no AND f.customer_po_line IS NOT DISTINCT FROM c.customer_po_line
WHERE c.rn = 1"""

OPEN_ORDER_VALUE_BY_WEEK = """SELECT extract_week, customer_abbreviation, count(*) AS lines,
       CAST(sum(qty_open) AS BIGINT) AS qty_open, CAST(sum(qty_backordered) AS BIGINT) AS qty_backordered,
       CAST(sum(total_value_open) AS DECIMAL(28,2)) AS total_value_open,
       count(*) FILTER (WHERE qty_backordered > 0) AS backordered_lines
FROM open_orders WHERE order_no IS NOT NULL
GROUP BY extract_week, customer_abbreviation"""
