-- Top 10 pages per 60 s window advancing by 10 s and gender, from page views (copies once)
-- and the current user table.
WITH views AS (
  SELECT DISTINCT pageview_id, user_id, page_id, view_time, ts, "partition", "offset"
  FROM pageviews
),
placed AS (
  SELECT user_id, page_id, view_time, epoch_us(ts) AS us
  FROM views
  WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND view_time IS NOT NULL
),
users AS (
  SELECT user_id, gender FROM (
    SELECT user_id, gender, row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC) AS rn
    FROM user_updates)
  WHERE rn = 1 AND gender IS NOT NULL
),
stats AS (
  SELECT (us // 10000000 - i) * 10000000 AS start_us, gender, page_id,
         CAST(sum(view_time) AS BIGINT) AS total_view_time,
         count(DISTINCT p.user_id) AS unique_users
  FROM placed p JOIN users u USING (user_id) CROSS JOIN range(6) AS hop(i)
  WHERE us < (us // 10000000 - i) * 10000000 + 60000000
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_us, gender ORDER BY total_view_time DESC, page_id) AS rank
  FROM stats
)
SELECT strftime(make_timestamp(start_us), '%Y-%m-%dT%H:%M:%S') || ':' || gender AS key,
       make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 60000000) AS window_end,
       gender, rank, page_id, total_view_time, unique_users
FROM ranked
WHERE rank <= 10
