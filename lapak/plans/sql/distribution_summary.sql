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
), long AS (
    SELECT 'revenue' AS metric, CAST(revenue AS DOUBLE) AS value FROM products
    UNION ALL SELECT 'profit', CAST(profit AS DOUBLE) FROM products
    UNION ALL SELECT 'total_qty', CAST(total_qty AS DOUBLE) FROM products
), q AS (
    SELECT metric, CAST(count(*) AS BIGINT) AS value_count,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY metric
), f AS (
    SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.metric, f.value_count, f.q1, f.median, f.q3,
       min(l.value) FILTER (WHERE l.value >= f.lo) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) AS BIGINT) AS outlier_count
FROM f JOIN long l ON l.metric = f.metric
GROUP BY f.metric, f.value_count, f.q1, f.median, f.q3
