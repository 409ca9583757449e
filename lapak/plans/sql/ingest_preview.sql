WITH first AS (SELECT * FROM order_lines ORDER BY export_file, sheet_row LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY export_file, sheet_row) AS INTEGER) AS position,
       (SELECT CAST(count(*) AS BIGINT) FROM order_lines) AS row_count, first.*
FROM first
