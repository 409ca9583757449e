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
), order_once AS (
    SELECT order_id, max(settlement_amount) AS amount FROM settled GROUP BY order_id
), skus AS (
    SELECT seller_sku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
           arg_min(product_name, (export_file, sheet_row)) FILTER (WHERE product_name IS NOT NULL) AS first_name
    FROM settled WHERE seller_sku IS NOT NULL GROUP BY seller_sku
), sku_cost AS (
    SELECT CAST(coalesce(sum(s.total_qty * coalesce(c.unit_cost, 0)), 0) AS DECIMAL(38,2)) AS total_cost
    FROM skus s LEFT JOIN cost_catalog c ON s.first_name = c.product_name
), t AS (
    SELECT (SELECT CAST(count(*) AS BIGINT) FROM order_once) AS total_orders,
           (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM settled) AS total_qty,
           (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM order_once) AS total_revenue,
           (SELECT total_cost FROM sku_cost) AS total_cost,
           (SELECT min(order_created_utc) FROM settled) AS period_start,
           (SELECT max(order_created_utc) FROM settled) AS period_end
)
SELECT total_orders, total_qty, total_revenue, total_cost,
       CAST(total_revenue - total_cost AS DECIMAL(38,2)) AS total_profit,
       CAST(total_revenue - total_cost AS DOUBLE) * 0.6 AS share_60,
       CAST(total_revenue - total_cost AS DOUBLE) * 0.4 AS share_40,
       CASE WHEN total_orders > 0 THEN CAST(total_revenue - total_cost AS DOUBLE) / total_orders ELSE 0.0 END AS profit_per_order,
       CASE WHEN total_orders > 0 THEN CAST(total_revenue AS DOUBLE) / total_orders ELSE 0.0 END AS avg_order_value,
       CASE WHEN total_revenue > 0 THEN CAST(total_revenue - total_cost AS DOUBLE) / CAST(total_revenue AS DOUBLE) * 100 ELSE 0.0 END AS margin_pct,
       period_start, period_end,
       strftime(period_start, '%d/%m/%Y') || ' - ' || strftime(period_end, '%d/%m/%Y') AS period_label
FROM t
