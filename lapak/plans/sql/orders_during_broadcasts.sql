-- Every order is joined with every broadcast that was on air.
WITH placed AS (
    SELECT order_id, min(created_ts) AS placed_at
    FROM (SELECT order_id, coalesce(
        CASE WHEN regexp_full_match(created_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(created_time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
             THEN try_strptime(created_time, '%Y/%m/%d %H:%M') END,
        CASE WHEN regexp_full_match(created_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(created_time, '%m/%d/%Y %H:%M:%S') END) AS created_ts
          FROM order_lines WHERE order_id IS NOT NULL)
    WHERE created_ts IS NOT NULL GROUP BY 1
), sessions AS (
    SELECT export_file, sheet_row, creator, coalesce(
        CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(started_at, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
             THEN try_strptime(started_at, '%Y/%m/%d %H:%M') END,
        CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(started_at, '%m/%d/%Y %H:%M:%S') END) AS started_at_ts,
           CAST(CASE WHEN duration_text IS NULL THEN 0
     WHEN coalesce(TRY_CAST(regexp_extract(duration_text, '(?i)(\d+)\s*h', 1) AS BIGINT), 0) = 0
      AND coalesce(TRY_CAST(regexp_extract(duration_text, '(?i)(\d+)\s*m', 1) AS BIGINT), 0) = 0 THEN
         CASE WHEN len(regexp_extract_all(duration_text, '\d+')) >= 2
                   THEN CAST(regexp_extract_all(duration_text, '\d+')[1] AS BIGINT) * 60
                        + CAST(regexp_extract_all(duration_text, '\d+')[2] AS BIGINT)
              WHEN len(regexp_extract_all(duration_text, '\d+')) = 1
                   THEN CAST(regexp_extract_all(duration_text, '\d+')[1] AS BIGINT)
              ELSE 0 END
     ELSE coalesce(TRY_CAST(regexp_extract(duration_text, '(?i)(\d+)\s*h', 1) AS BIGINT), 0) * 60
          + coalesce(TRY_CAST(regexp_extract(duration_text, '(?i)(\d+)\s*m', 1) AS BIGINT), 0) END AS BIGINT) AS duration_minutes,
           CASE WHEN regexp_full_match(replace(regexp_replace(gmv, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(replace(regexp_replace(gmv, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS gmv,
           CASE WHEN regexp_full_match(replace(regexp_replace(viewers, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(replace(regexp_replace(viewers, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS viewers,
           CASE WHEN regexp_full_match(replace(regexp_replace(live_orders, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(replace(regexp_replace(live_orders, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS live_orders
    FROM (SELECT DISTINCT * FROM live_sessions WHERE creator IS NOT NULL)
), runs AS (
    SELECT *, started_at_ts + to_minutes(duration_minutes) AS ended_at FROM sessions WHERE started_at_ts IS NOT NULL
), met AS (
    SELECT r.export_file, r.sheet_row, order_id, 1.0 / count(*) OVER (PARTITION BY order_id) AS share
    FROM placed JOIN runs r ON placed_at >= started_at_ts AND placed_at < ended_at
)
SELECT r.export_file, r.sheet_row, creator, started_at_ts, duration_minutes, live_orders,
       count(m.order_id) AS orders_on_air, coalesce(sum(share), 0.0) AS order_share
FROM runs r LEFT JOIN met m ON m.export_file = r.export_file AND m.sheet_row = r.sheet_row
GROUP BY ALL
