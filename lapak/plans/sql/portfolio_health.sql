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
), flags AS (
    SELECT p.*,
           coalesce(p.margin_pct < 10, false) AS review_price,
           coalesce(p.total_qty >= m.mq AND p.margin_pct < 15, false) AS optimise_cost
    FROM products p, (SELECT median(CAST(total_qty AS DOUBLE)) AS mq FROM products) m
), ranked AS (
    SELECT revenue, row_number() OVER (ORDER BY revenue DESC, seller_sku, product_name, variation) AS pos FROM products
), n AS (
    SELECT count(*) AS product_count, coalesce(sum(revenue), 0) AS total,
           CASE WHEN count(*) >= 5 THEN floor(count(*) * 0.2) ELSE 0 END AS top_count FROM products
)
SELECT CAST(count(*) AS BIGINT) AS product_count,
       CAST(count(*) FILTER (WHERE profit > 0) AS BIGINT) AS profitable_count,
       CAST(count(*) FILTER (WHERE margin_pct > 20) AS BIGINT) AS high_margin_count,
       CAST(count(*) FILTER (WHERE review_price) AS BIGINT) AS review_price_count,
       CAST(count(*) FILTER (WHERE optimise_cost) AS BIGINT) AS optimise_cost_count,
       (SELECT CASE WHEN product_count < 5 THEN 0.0 WHEN total = 0 THEN NULL
                    ELSE CAST((SELECT coalesce(sum(revenue), 0) FROM ranked WHERE pos <= top_count) AS DOUBLE)
                         / CAST(total AS DOUBLE) * 100 END FROM n) AS top20_share_pct
FROM flags
