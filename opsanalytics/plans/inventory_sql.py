"""DuckDB reference queries for the inventory jobs, over tables registered as views."""

from opsanalytics.plans.sqlparts import days, digits, lead, mixed_date, not_cancelled

INBOUND_CTE = f"""inbound AS (
  SELECT 'po' AS source, purchasing_document AS document, item, material, plant,
         {lead(f"CAST({mixed_date('document_date')} AS DATE)", 'plant')} AS date,
         {digits('still_to_be_delivered_qty')} AS qty
  FROM (SELECT DISTINCT * FROM purchase_lines)
  WHERE deletion_indicator IS NULL AND material IS NOT NULL AND {digits('still_to_be_delivered_qty')} > 0
  UNION ALL
  SELECT stage, document, item, material, to_plant, order_date, qty FROM transit_orders
  UNION ALL
  SELECT 'transfer', document, item, material, to_plant, transfer_date, qty FROM stock_transfers
  WHERE from_plant <> to_plant)"""

MOVEMENT_CTES = f"""{INBOUND_CTE},
outbound AS (
  SELECT 'sale' AS source, document, item, material, plant, posting_date AS date, qty
  FROM (SELECT DISTINCT document, item, material, plant, posting_date, qty, status FROM outbound_moves)
  WHERE {not_cancelled()}
  UNION ALL
  SELECT 'transfer_out', document, item, material, from_plant, transfer_date, qty FROM stock_transfers
  WHERE from_plant <> to_plant),
mv AS (SELECT material, plant, date, qty AS qty_in, 0 AS qty_out FROM inbound
       UNION ALL SELECT material, plant, date, 0, qty FROM outbound),
opening AS (SELECT material, plant, sum(unrestricted) AS opening
            FROM (SELECT DISTINCT * FROM plant_stock WHERE material IS NOT NULL) GROUP BY material, plant),
horizon_keys AS (SELECT material, plant FROM opening
                 UNION SELECT material, plant FROM mv WHERE date IS NOT NULL AND date <= DATE '2023-12-31')"""

INBOUND_SUPPLY = f"WITH {INBOUND_CTE} SELECT * FROM inbound"

CLOSING_INVENTORY = f"""WITH {MOVEMENT_CTES},
daily AS (SELECT material, plant, date, sum(qty_in) AS qi, sum(qty_out) AS qo FROM mv
          WHERE date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31' GROUP BY material, plant, date),
prior AS (SELECT material, plant, sum(qty_in - qty_out) AS p FROM mv WHERE date < DATE '2022-01-01'
          GROUP BY material, plant),
grid AS (SELECT k.material, k.plant, d.date_key FROM horizon_keys k CROSS JOIN {days('2022-01-01', '2023-12-31')} d)
SELECT g.date_key, g.material, g.plant, CAST(coalesce(dl.qi, 0) AS BIGINT) AS qty_in,
       CAST(coalesce(dl.qo, 0) AS BIGINT) AS qty_out,
       CAST(coalesce(o.opening, 0) + coalesce(p.p, 0)
            + sum(coalesce(dl.qi, 0) - coalesce(dl.qo, 0)) OVER (PARTITION BY g.material, g.plant ORDER BY g.date_key)
            AS BIGINT) AS closing_qty
FROM grid g
LEFT JOIN daily dl ON dl.material = g.material AND dl.plant = g.plant AND dl.date = g.date_key
LEFT JOIN opening o ON o.material = g.material AND o.plant = g.plant
LEFT JOIN prior p ON p.material = g.material AND p.plant = g.plant"""

STOCK_AS_OF = f"""WITH {MOVEMENT_CTES},
net AS (SELECT material, plant, sum(qty_in - qty_out) AS net FROM mv WHERE date <= DATE '2023-06-30'
        GROUP BY material, plant)
SELECT k.material, k.plant, DATE '2023-06-30' AS as_of,
       CAST(coalesce(o.opening, 0) + coalesce(n.net, 0) AS BIGINT) AS balance
FROM horizon_keys k LEFT JOIN opening o USING (material, plant) LEFT JOIN net n USING (material, plant)"""

FREE_QUANTITY = f"""WITH {MOVEMENT_CTES},
net AS (SELECT material, plant, sum(qty_in - qty_out) AS net FROM mv GROUP BY material, plant),
all_keys AS (SELECT material, plant FROM opening UNION SELECT material, plant FROM mv)
SELECT k.material, k.plant, CAST(coalesce(o.opening, 0) + coalesce(n.net, 0) AS BIGINT) AS free_qty
FROM all_keys k LEFT JOIN opening o USING (material, plant) LEFT JOIN net n USING (material, plant)"""

MOVEMENT_DETAILS = f"""WITH {MOVEMENT_CTES},
all_plants AS (SELECT material, sum(unrestricted) AS s
               FROM (SELECT DISTINCT * FROM plant_stock WHERE material IS NOT NULL) GROUP BY material),
rows AS (SELECT source, document, item, material, plant, date, qty AS qty_in, 0 AS qty_out FROM inbound
         WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
         UNION ALL
         SELECT source, document, item, material, plant, date, 0, qty FROM outbound
         WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31')
SELECT r.source, r.document, r.item, r.material, r.plant, r.date, CAST(r.qty_in AS BIGINT) AS qty_in,
       CAST(r.qty_out AS BIGINT) AS qty_out, CAST(coalesce(a.s, 0) AS BIGINT) AS stock_all_plants
FROM rows r LEFT JOIN all_plants a USING (material)"""

MATERIAL_PLANT_GRID = f"""WITH ranked AS (
  SELECT material, row_number() OVER (ORDER BY material) AS rn
  FROM (SELECT DISTINCT material FROM material_master WHERE material IS NOT NULL))
SELECT d.date_key, p.plant, r.material AS material_id
FROM ranked r CROSS JOIN (VALUES ('VN49'), ('VNT0'), ('VN51')) p(plant)
CROSS JOIN {days('2022-01-01', '2023-12-31')} d
WHERE r.rn > 5000"""

STOCK_DUPLICATE_MATERIALS = """SELECT s.*, c.n AS occurrences
FROM plant_stock s
JOIN (SELECT material, count(*) AS n FROM plant_stock GROUP BY material HAVING count(*) > 1) c
  ON s.material IS NOT DISTINCT FROM c.material"""

UNPIVOT_STOCK_BUCKETS = f"""SELECT material, plant, storage_location, batch, 'unrestricted' AS bucket,
       CAST(unrestricted AS BIGINT) AS qty FROM plant_stock
UNION ALL SELECT material, plant, storage_location, batch, 'quality_inspection', CAST(quality_inspection AS BIGINT)
FROM plant_stock
UNION ALL SELECT material, plant, storage_location, batch, 'transit_and_transfer', {digits('transit_and_transfer')}
FROM plant_stock
UNION ALL SELECT material, plant, storage_location, batch, 'restricted_use', CAST(restricted_use AS BIGINT)
FROM plant_stock"""

CONSIGNMENT_POSITION = """SELECT c.customer, m.name AS customer_name, c.material, c.plant,
       CAST(sum(c.unrestricted) AS BIGINT) AS unrestricted, CAST(sum(c.in_quality_insp) AS BIGINT) AS in_quality_insp,
       CAST(sum(c.restricted_use) AS BIGINT) AS restricted_use, CAST(sum(c.in_transfer) AS BIGINT) AS in_transfer,
       CAST(count(DISTINCT c.batch) AS BIGINT) AS batches
FROM consignment_stock c LEFT JOIN customer_master m ON m.customer_id = c.customer
GROUP BY c.customer, m.name, c.material, c.plant"""

FILL_RATE_STOCK = """SELECT material, plant, unrestricted, value_unrestricted AS val_unrestricted,
       transit_and_transfer AS trans, value_in_transit AS val_trans
FROM plant_stock WHERE storage_location = '1100'"""

RESTATED_MONTH_ENDS = f"""WITH {MOVEMENT_CTES},
months AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))::DATE AS month),
late AS (
  SELECT m.month, s.material, s.plant, sum(s.qty) AS late_qty
  FROM months m
  JOIN (SELECT DISTINCT document, item, material, plant, posting_date, qty, status, loaded_at FROM outbound_moves) s
    ON s.posting_date < m.month + INTERVAL 1 MONTH AND s.loaded_at >= m.month + INTERVAL 1 MONTH
  WHERE {not_cancelled()} GROUP BY ALL HAVING sum(s.qty) <> 0),
moved AS (
  SELECT l.month, l.material, l.plant, sum(mv.qty_in - mv.qty_out) AS net
  FROM late l JOIN mv ON mv.material = l.material AND mv.plant = l.plant AND mv.date < l.month + INTERVAL 1 MONTH
  GROUP BY ALL),
balance AS (
  SELECT l.*, coalesce(o.opening, 0) + coalesce(m.net, 0) AS qty
  FROM late l LEFT JOIN opening o USING (material, plant) LEFT JOIN moved m USING (month, material, plant))
SELECT month, material, plant, CAST(qty + late_qty AS BIGINT) AS reported_qty, CAST(qty AS BIGINT) AS restated_qty,
       CAST(-late_qty AS BIGINT) AS change_qty FROM balance"""
