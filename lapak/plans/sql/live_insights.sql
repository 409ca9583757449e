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
), rated AS (
    SELECT *,
           CASE WHEN viewers > 0 THEN (likes + comments + shares) / viewers * 100 ELSE 0.0 END AS engagement_rate,
           CASE WHEN viewers > 0 THEN gmv / viewers ELSE 0.0 END AS revenue_per_viewer,
           CASE WHEN viewers > 0 THEN live_orders / viewers * 100 ELSE 0.0 END AS conversion_rate,
           CASE WHEN duration_minutes > 0 THEN avg_watch_time / duration_minutes * 100 ELSE 0.0 END AS retention_rate,
           CASE WHEN products_added > 0 THEN products_sold / products_added * 100 ELSE 0.0 END AS product_conversion
    FROM clean
), summed AS (
    SELECT *, (CASE WHEN min(gmv) OVER () = max(gmv) OVER () THEN 0.0 ELSE (gmv - avg(gmv) OVER ()) / stddev_pop(gmv) OVER () END) * 0.3 + (CASE WHEN min(viewers) OVER () = max(viewers) OVER () THEN 0.0 ELSE (viewers - avg(viewers) OVER ()) / stddev_pop(viewers) OVER () END) * 0.2 + (CASE WHEN min(live_orders) OVER () = max(live_orders) OVER () THEN 0.0 ELSE (live_orders - avg(live_orders) OVER ()) / stddev_pop(live_orders) OVER () END) * 0.2 + (CASE WHEN min(engagement_rate) OVER () = max(engagement_rate) OVER () THEN 0.0 ELSE (engagement_rate - avg(engagement_rate) OVER ()) / stddev_pop(engagement_rate) OVER () END) * 0.1 + (CASE WHEN min(revenue_per_viewer) OVER () = max(revenue_per_viewer) OVER () THEN 0.0 ELSE (revenue_per_viewer - avg(revenue_per_viewer) OVER ()) / stddev_pop(revenue_per_viewer) OVER () END) * 0.1 + (CASE WHEN min(conversion_rate) OVER () = max(conversion_rate) OVER () THEN 0.0 ELSE (conversion_rate - avg(conversion_rate) OVER ()) / stddev_pop(conversion_rate) OVER () END) * 0.1 AS s FROM rated
), sessions AS (
    SELECT * EXCLUDE (s),
           CASE WHEN max(s) OVER () = min(s) OVER () THEN 50.0
                ELSE 100.0 * (s - min(s) OVER ()) / (max(s) OVER () - min(s) OVER ()) END AS score
    FROM summed
), s AS (
    SELECT count(*) AS n, max(gmv) AS gmv_max, avg(gmv) AS gmv_mean,
           max(engagement_rate) AS eng_max, max(conversion_rate) AS conv_max, avg(conversion_rate) AS conv_mean,
           quantile_cont(engagement_rate, 0.75) AS p75,
           CASE WHEN min(viewers) < max(viewers) AND min(gmv) < max(gmv) AND count(*) >= 2
                THEN covar_pop(viewers, gmv) / (stddev_pop(viewers) * stddev_pop(gmv)) END AS r
    FROM sessions
), tops AS (
    SELECT (SELECT creator FROM sessions ORDER BY gmv DESC, export_file, sheet_row LIMIT 1) AS rev_creator,
           (SELECT creator FROM sessions ORDER BY engagement_rate DESC, export_file, sheet_row LIMIT 1) AS eng_creator,
           (SELECT creator FROM sessions ORDER BY conversion_rate DESC, export_file, sheet_row LIMIT 1) AS conv_creator,
           (SELECT duration_minutes FROM sessions ORDER BY revenue_per_viewer DESC, export_file, sheet_row LIMIT 1) AS best_duration
), above AS (
    SELECT count(*) AS k FROM sessions, s WHERE engagement_rate > s.p75
)
SELECT 'revenue' AS insight, tops.rev_creator AS creator, s.gmv_max AS value,
       CASE WHEN s.gmv_mean <> 0 THEN (s.gmv_max / s.gmv_mean - 1) * 100 END AS reference,
       CAST(NULL AS BIGINT) AS session_count
FROM s, tops WHERE s.n > 0
UNION ALL
SELECT 'engagement', tops.eng_creator, s.eng_max, NULL, above.k FROM s, tops, above WHERE s.n > 0 AND above.k > 0
UNION ALL
SELECT 'conversion', tops.conv_creator, s.conv_max, s.conv_mean, NULL FROM s, tops WHERE s.n > 0
UNION ALL
SELECT 'duration', NULL, CAST(tops.best_duration AS DOUBLE), NULL, NULL FROM s, tops WHERE s.n > 0
UNION ALL
SELECT 'correlation', NULL, s.r, NULL, NULL FROM s WHERE s.n > 10 AND s.r > 0.7
