-- Everything that looks completed, less what the product profit counts.
WITH lines AS (
    SELECT DISTINCT export_file, sheet_row, order_id, order_status, seller_sku, product_name, variation, quantity
    FROM order_lines WHERE lower(trim(order_status, ' ')) = 'selesai'
), first_settlement AS (
    SELECT order_adjustment_id, settlement_amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_adjustment_id ORDER BY export_file, sheet_row) AS rn
        FROM settlements WHERE order_adjustment_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT l.*, f.settlement_amount,
       CASE WHEN order_status <> 'Selesai' THEN 'status' WHEN order_id IS NULL THEN 'order number'
            WHEN f.order_adjustment_id IS NULL THEN 'settlement' ELSE 'product' END AS reason
FROM lines l LEFT JOIN first_settlement f ON l.order_id = f.order_adjustment_id
WHERE NOT (order_status = 'Selesai' AND order_id IS NOT NULL AND f.order_adjustment_id IS NOT NULL
           AND seller_sku IS NOT NULL AND product_name IS NOT NULL AND variation IS NOT NULL)
