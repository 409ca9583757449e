-- Rows written to each report table: one overview row, then the products, SKUs, days,
-- top ten and cost list tables (the cost list only for a non-empty catalog).
WITH lines AS (
    SELECT DISTINCT order_id, seller_sku, product_name, variation, quantity, export_file, sheet_row
    FROM order_lines
    WHERE order_status = 'Selesai' AND order_id IS NOT NULL
), first_settlement AS (
    SELECT order_adjustment_id, settlement_amount, order_created_utc
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_adjustment_id
                                     ORDER BY export_file, sheet_row) AS rn
        FROM settlements WHERE order_adjustment_id IS NOT NULL
    ) WHERE rn = 1
), settled AS (
    SELECT l.*, f.settlement_amount, f.order_created_utc
    FROM lines l JOIN first_settlement f ON l.order_id = f.order_adjustment_id
), products AS (
    SELECT DISTINCT seller_sku, product_name, variation FROM settled
    WHERE seller_sku IS NOT NULL AND product_name IS NOT NULL AND variation IS NOT NULL
)
SELECT table_name, row_count FROM (
    SELECT 'overview' AS table_name, CAST(1 AS BIGINT) AS row_count
    UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
    UNION ALL SELECT 'skus', CAST(count(DISTINCT seller_sku) AS BIGINT) FROM settled
    UNION ALL SELECT 'daily', CAST(count(DISTINCT CAST(order_created_utc AS DATE)) AS BIGINT) FROM settled
    UNION ALL SELECT 'top10', CAST(least(count(*), 10) AS BIGINT) FROM products
    UNION ALL SELECT 'costs', CAST(count(*) AS BIGINT) FROM cost_catalog HAVING count(*) > 0
)
