WITH baskets AS (
    SELECT DISTINCT order_id, product_name FROM order_lines
    WHERE order_status = 'Selesai' AND order_id IS NOT NULL AND product_name IS NOT NULL
), sold AS (
    SELECT product_name, count(*) AS orders FROM baskets GROUP BY 1
), pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY 1, 2
)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(pair_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_name = product_a JOIN sold b ON b.product_name = product_b
