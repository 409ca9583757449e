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
), skus AS (
    SELECT seller_sku,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(38,2)) AS revenue,
           arg_min(product_name, (export_file, sheet_row)) FILTER (WHERE product_name IS NOT NULL) AS first_name
    FROM settled WHERE seller_sku IS NOT NULL GROUP BY seller_sku
), costed AS (
    SELECT s.*, CAST(coalesce(c.unit_cost, 0) AS DECIMAL(18,2)) AS unit_cost,
           CAST(s.total_qty * coalesce(c.unit_cost, 0) AS DECIMAL(38,2)) AS total_cost
    FROM skus s LEFT JOIN cost_catalog c ON s.first_name = c.product_name
)
SELECT seller_sku, total_qty, total_orders, revenue, unit_cost, total_cost,
       CAST(revenue - total_cost AS DECIMAL(38,2)) AS profit,
       CASE WHEN revenue = 0 THEN
                CASE WHEN revenue - total_cost > 0 THEN 'Infinity'::DOUBLE
                     WHEN revenue - total_cost < 0 THEN '-Infinity'::DOUBLE END
            ELSE round_even(CAST(revenue - total_cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 * 100, 0) / 100 + 0.0
       END AS margin_pct,
       CAST(revenue - total_cost AS DOUBLE) * 0.6 AS share_60,
       CAST(revenue - total_cost AS DOUBLE) * 0.4 AS share_40
FROM costed
