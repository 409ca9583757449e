-- A broadcast opens a series if it starts over 30 minutes after all earlier ones of its creator ended.
WITH sessions AS (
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
), marked AS (
    SELECT *, CASE WHEN started_at_ts <= max(ended_at) OVER (PARTITION BY creator ORDER BY started_at_ts, export_file, sheet_row
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM runs
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY creator ORDER BY started_at_ts, export_file, sheet_row) AS series FROM marked
)
SELECT creator, min(started_at_ts) AS series_start, max(ended_at) AS series_end, count(*) AS session_count,
       sum(gmv) AS gmv_sum, sum(viewers) AS viewers_sum, sum(live_orders) AS orders_sum
FROM numbered GROUP BY creator, series
