WITH raw AS (
    SELECT DISTINCT * FROM live_sessions WHERE creator IS NOT NULL
), clean AS (
    SELECT export_file, sheet_row, creator_id, creator, nickname,
           coalesce(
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
           CASE WHEN regexp_full_match(replace(regexp_replace(gmv_gross, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(gmv_gross, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS gmv_gross,
           CASE WHEN regexp_full_match(replace(regexp_replace(products_added, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(products_added, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS products_added,
           CASE WHEN regexp_full_match(replace(regexp_replace(products_sold, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(products_sold, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS products_sold,
           CASE WHEN regexp_full_match(replace(regexp_replace(orders_created, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(orders_created, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS orders_created,
           CASE WHEN regexp_full_match(replace(regexp_replace(live_orders, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(live_orders, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS live_orders,
           CASE WHEN regexp_full_match(replace(regexp_replace(units_sold, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(units_sold, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS units_sold,
           CASE WHEN regexp_full_match(replace(regexp_replace(buyers, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(buyers, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS buyers,
           CASE WHEN regexp_full_match(replace(regexp_replace(avg_price, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(avg_price, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS avg_price,
           CASE WHEN regexp_full_match(replace(regexp_replace(gmv, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(gmv, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS gmv,
           CASE WHEN regexp_full_match(replace(regexp_replace(viewers, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(viewers, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS viewers,
           CASE WHEN regexp_full_match(replace(regexp_replace(views, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(views, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS views,
           CASE WHEN regexp_full_match(replace(regexp_replace(avg_watch_time, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(avg_watch_time, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS avg_watch_time,
           CASE WHEN regexp_full_match(replace(regexp_replace(comments, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(comments, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS comments,
           CASE WHEN regexp_full_match(replace(regexp_replace(shares, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(shares, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS shares,
           CASE WHEN regexp_full_match(replace(regexp_replace(likes, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(likes, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS likes,
           CASE WHEN regexp_full_match(replace(regexp_replace(new_followers, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(new_followers, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS new_followers,
           CASE WHEN regexp_full_match(replace(regexp_replace(product_views, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(product_views, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS product_views,
           CASE WHEN regexp_full_match(replace(regexp_replace(product_clicks, '[^0-9.,\-]', '', 'g'), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(regexp_replace(product_clicks, '[^0-9.,\-]', '', 'g'), ',', '.') AS DOUBLE) ELSE 0.0 END AS product_clicks,
           CASE WHEN regexp_full_match(trim(replace(replace(click_order_rate, '%', ''), ',', '.')), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(click_order_rate, '%', ''), ',', '.')) AS DOUBLE) ELSE 0.0 END AS click_order_rate,
           CASE WHEN regexp_full_match(trim(replace(replace(ctr, '%', ''), ',', '.')), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(ctr, '%', ''), ',', '.')) AS DOUBLE) ELSE 0.0 END AS ctr
    FROM raw
)
SELECT * FROM clean
