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
)
SELECT CAST(order_created_utc AS DATE) AS order_date,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM settled WHERE order_created_utc IS NOT NULL
GROUP BY 1
