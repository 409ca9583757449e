-- Completed lines (exact status, non-null id), one copy per place, joined to the
-- first settlement row of the order in file order.
WITH lines AS (
    SELECT DISTINCT order_id, seller_sku, product_name, variation, quantity, export_file, sheet_row
    FROM order_lines
    WHERE order_status = 'Selesai' AND order_id IS NOT NULL
), first_settlement AS (
    SELECT order_adjustment_id, settlement_amount, order_created_utc
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_adjustment_id
                                     ORDER BY export_file, sheet_row) AS rn
        FROM settlements
        WHERE order_adjustment_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT l.order_id, l.seller_sku, l.product_name, l.variation, l.quantity,
       f.settlement_amount, f.order_created_utc, l.export_file, l.sheet_row
FROM lines l JOIN first_settlement f ON l.order_id = f.order_adjustment_id
