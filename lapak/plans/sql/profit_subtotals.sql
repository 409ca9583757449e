-- Each level is grouped on its own and the levels are put together.
WITH lines AS (
    SELECT DISTINCT order_id, seller_sku, product_name, variation, quantity, export_file, sheet_row
    FROM order_lines WHERE order_status = 'Selesai' AND order_id IS NOT NULL
), first_settlement AS (
    SELECT order_adjustment_id, settlement_amount, order_created_utc
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_adjustment_id ORDER BY export_file, sheet_row) AS rn
        FROM settlements WHERE order_adjustment_id IS NOT NULL
    ) WHERE rn = 1
), settled AS (
    SELECT l.*, f.settlement_amount, f.order_created_utc
    FROM lines l JOIN first_settlement f ON l.order_id = f.order_adjustment_id
), costed AS (
    SELECT s.*, CAST(date_trunc('month', order_created_utc) AS DATE) AS month, quantity * coalesce(c.unit_cost, 0) AS cost
    FROM settled s LEFT JOIN cost_catalog c ON s.product_name = c.product_name
), levels AS (
    SELECT 'all' AS level, NULL AS seller_sku, NULL AS product_name, NULL AS variation, NULL AS month,
           count(DISTINCT order_id) AS total_orders, sum(quantity) AS qty, sum(settlement_amount) AS amount, sum(cost) AS cost
    FROM costed HAVING count(*) > 0
    UNION ALL
    SELECT 'sku' AS level, seller_sku, NULL AS product_name, NULL AS variation, NULL AS month,
           count(DISTINCT order_id) AS total_orders, sum(quantity) AS qty, sum(settlement_amount) AS amount, sum(cost) AS cost
    FROM costed GROUP BY 2
    UNION ALL
    SELECT 'product' AS level, seller_sku, product_name, NULL AS variation, NULL AS month,
           count(DISTINCT order_id) AS total_orders, sum(quantity) AS qty, sum(settlement_amount) AS amount, sum(cost) AS cost
    FROM costed GROUP BY 2, 3
    UNION ALL
    SELECT 'variation' AS level, seller_sku, product_name, variation, NULL AS month,
           count(DISTINCT order_id) AS total_orders, sum(quantity) AS qty, sum(settlement_amount) AS amount, sum(cost) AS cost
    FROM costed GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'month' AS level, seller_sku, product_name, variation, month,
           count(DISTINCT order_id) AS total_orders, sum(quantity) AS qty, sum(settlement_amount) AS amount, sum(cost) AS cost
    FROM costed GROUP BY 2, 3, 4, 5
)
SELECT level, seller_sku, product_name, variation, month, total_orders, CAST(coalesce(qty, 0) AS BIGINT) AS total_qty,
       CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(cost, 0) AS DECIMAL(38,2)) AS total_cost,
       CAST(coalesce(amount, 0) - coalesce(cost, 0) AS DECIMAL(38,2)) AS profit
FROM levels
