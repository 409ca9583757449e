-- The first settlements row of each non-null id in file order.
SELECT order_adjustment_id, record_type, settlement_amount, order_created_utc, settled_time,
       export_file, sheet_row
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_adjustment_id ORDER BY export_file, sheet_row) AS rn
    FROM settlements
    WHERE order_adjustment_id IS NOT NULL
) WHERE rn = 1
