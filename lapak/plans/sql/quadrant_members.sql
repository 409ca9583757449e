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
), medians AS (
    SELECT median(CAST(total_qty AS DOUBLE)) AS median_qty,
           median(margin_pct) FILTER (WHERE margin_pct IS NOT NULL) AS median_margin
    FROM products
), quads AS (
    SELECT p.*, m.median_qty, m.median_margin,
           CASE WHEN p.margin_pct IS NULL THEN NULL
                WHEN p.total_qty >= m.median_qty AND p.margin_pct >= m.median_margin THEN 'Star'
                WHEN p.total_qty >= m.median_qty THEN 'Workhorse'
                WHEN p.margin_pct >= m.median_margin THEN 'Niche'
                ELSE 'Problem' END AS quadrant
    FROM products p, medians m
)
SELECT quadrant,
       row_number() OVER (PARTITION BY quadrant ORDER BY
           CASE WHEN quadrant IN ('Star', 'Workhorse') THEN CAST(total_qty AS DOUBLE) ELSE margin_pct END DESC,
           seller_sku, product_name, variation) AS position,
       seller_sku, product_name, variation, total_qty, revenue, profit, margin_pct
FROM quads WHERE quadrant IS NOT NULL
