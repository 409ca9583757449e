-- Every product gets a row for every calendar day, and looks back over exactly 28 of them.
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
), sold AS (
    SELECT product_name, CAST(order_created_utc AS DATE) AS day, coalesce(sum(quantity), 0) AS quantity
    FROM settled WHERE product_name IS NOT NULL AND order_created_utc IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT product_name, first_day, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM sold), INTERVAL 1 DAY)) AS DATE) AS sales_date
    FROM (SELECT product_name, min(day) AS first_day FROM sold GROUP BY 1)
), every AS (
    SELECT d.product_name, first_day, sales_date, CAST(coalesce(quantity, 0) AS BIGINT) AS quantity
    FROM days d LEFT JOIN sold s ON s.product_name = d.product_name AND s.day = d.sales_date
), judged AS (
    SELECT *, avg(quantity) OVER w AS usual_quantity, stddev_pop(quantity) OVER w AS spread FROM every
    WINDOW w AS (PARTITION BY product_name ORDER BY sales_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT product_name, sales_date, quantity, usual_quantity, round((quantity - usual_quantity) / greatest(spread, 1), 6) AS deviation
FROM judged WHERE sales_date >= first_day + 28 AND abs(round((quantity - usual_quantity) / greatest(spread, 1), 6)) > 3
