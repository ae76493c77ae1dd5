-- Top 10 pages per 60 s window advancing by 10 s and gender, each view credited to the
-- gender its user had at the view's time (profile versions from the changelog).
WITH views AS (
  SELECT DISTINCT pageview_id, user_id, page_id, view_time, ts, "partition", "offset"
  FROM pageviews
),
placed AS (
  SELECT user_id, page_id, view_time, ts, epoch_us(ts) AS us
  FROM views
  WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND view_time IS NOT NULL
),
records AS (
  SELECT DISTINCT user_id, gender, ts, "partition", "offset" FROM user_updates
),
spans AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, "offset") AS next_ts FROM records
),
versions AS (
  SELECT user_id, gender, ts AS valid_from, next_ts AS valid_to
  FROM spans
  WHERE gender IS NOT NULL AND (next_ts IS NULL OR next_ts <> ts)
),
credited AS (
  SELECT p.user_id, p.page_id, p.view_time, p.us, v.gender
  FROM placed p JOIN versions v
    ON p.user_id = v.user_id AND p.ts >= v.valid_from AND (v.valid_to IS NULL OR p.ts < v.valid_to)
),
stats AS (
  SELECT (us // 10000000 - i) * 10000000 AS start_us, gender, page_id,
         CAST(sum(view_time) AS BIGINT) AS total_view_time,
         count(DISTINCT p.user_id) AS unique_users
  FROM credited p CROSS JOIN range(6) AS hop(i)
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
