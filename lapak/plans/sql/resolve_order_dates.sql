WITH rows AS (
    SELECT DISTINCT export_file, sheet_row, order_id, created_time FROM order_lines
), parsed AS (
    SELECT *, coalesce(
        CASE WHEN regexp_full_match(created_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(created_time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
             THEN try_strptime(created_time, '%Y/%m/%d %H:%M') END,
        CASE WHEN regexp_full_match(created_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(created_time, '%m/%d/%Y %H:%M:%S') END) AS created_ts
    FROM rows
)
SELECT export_file, sheet_row, order_id, created_ts, CAST(created_ts AS DATE) AS order_date FROM parsed
