-- Each line is costed by the last edit made before its order, looked up line by line.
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
), valid AS (
    SELECT * FROM cost_edits
    WHERE product_name IS NOT NULL
      AND (action = 'delete' OR (action = 'upsert' AND product_name <> '' AND unit_cost >= 0))
), edited AS (
    SELECT s.*, (SELECT arg_max(struct_pack(a := v.action, cost := v.unit_cost), v.edit_seq) FROM valid v
                 WHERE v.product_name = s.product_name AND v.edited_at <= s.order_created_utc) AS edit
    FROM settled s WHERE seller_sku IS NOT NULL AND product_name IS NOT NULL AND variation IS NOT NULL
), totals AS (
    SELECT seller_sku, e.product_name, variation, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
           CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(coalesce(quantity, 0) * coalesce(CASE WHEN edit IS NULL THEN c.unit_cost WHEN edit.a = 'upsert' THEN edit.cost END, 0))
                AS DECIMAL(38,2)) AS total_cost
    FROM edited e LEFT JOIN cost_catalog c ON e.product_name = c.product_name
    GROUP BY ALL
)
SELECT seller_sku, product_name, variation, total_qty, revenue, total_cost,
       CAST(revenue - total_cost AS DECIMAL(38,2)) AS profit,
       CASE WHEN revenue = 0 THEN
                CASE WHEN revenue - total_cost > 0 THEN 'Infinity'::DOUBLE
                     WHEN revenue - total_cost < 0 THEN '-Infinity'::DOUBLE END
            ELSE round_even(CAST(revenue - total_cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 * 100, 0) / 100 + 0.0
       END AS margin_pct
FROM totals
