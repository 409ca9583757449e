-- Profit per (seller_sku, product_name, variation) over settled lines.
WITH lines AS (
    SELECT DISTINCT order_id, seller_sku, product_name, variation, quantity, export_file, sheet_row
    FROM order_lines
    WHERE order_status = 'Selesai' AND order_id IS NOT NULL
), first_settlement AS (
    SELECT order_adjustment_id, settlement_amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_adjustment_id
                                     ORDER BY export_file, sheet_row) AS rn
        FROM settlements WHERE order_adjustment_id IS NOT NULL
    ) WHERE rn = 1
), settled AS (
    SELECT l.*, f.settlement_amount
    FROM lines l JOIN first_settlement f ON l.order_id = f.order_adjustment_id
), totals AS (
    SELECT seller_sku, product_name, variation,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
           CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(38,2)) AS revenue
    FROM settled
    WHERE seller_sku IS NOT NULL AND product_name IS NOT NULL AND variation IS NOT NULL
    GROUP BY ALL
), costed AS (
    SELECT t.*, CAST(t.total_qty * coalesce(c.unit_cost, 0) AS DECIMAL(38,2)) AS total_cost
    FROM totals t LEFT JOIN cost_catalog c ON t.product_name = c.product_name
), products AS (
SELECT seller_sku, product_name, variation, total_qty, revenue, total_cost,
       CAST(revenue - total_cost AS DECIMAL(38,2)) AS profit,
       CASE WHEN revenue = 0 THEN
                CASE WHEN revenue - total_cost > 0 THEN 'Infinity'::DOUBLE
                     WHEN revenue - total_cost < 0 THEN '-Infinity'::DOUBLE END
            ELSE round_even(CAST(revenue - total_cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 * 100, 0) / 100 + 0.0
       END AS margin_pct,
       CAST(revenue - total_cost AS DOUBLE) * 0.6 AS share_60,
       CAST(revenue - total_cost AS DOUBLE) * 0.4 AS share_40
FROM costed
)
SELECT seller_sku, product_name, variation, product_name AS name_text, variation AS variation_text,
       format('{:,}', total_qty) AS qty_text,
       'Rp ' || format('{:,.0f}', CAST(revenue AS DOUBLE)) AS revenue_text,
       'Rp ' || format('{:,.0f}', CAST(total_cost AS DOUBLE)) AS cost_text,
       'Rp ' || format('{:,.0f}', CAST(profit AS DOUBLE)) AS profit_text,
       'Rp ' || format('{:,.0f}', share_60) AS share_60_text,
       'Rp ' || format('{:,.0f}', share_40) AS share_40_text,
       CASE WHEN margin_pct = 'Infinity'::DOUBLE THEN 'inf%'
            WHEN margin_pct = '-Infinity'::DOUBLE THEN '-inf%'
            WHEN margin_pct IS NOT NULL THEN format('{:.1f}', margin_pct) || '%' END AS margin_text
FROM products
