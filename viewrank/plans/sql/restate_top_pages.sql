-- Rankings that change when users as of 2024-03-10 are replaced by the current ones: both are computed in full and compared.
WITH {view_log_parts},
old_users AS (
  SELECT user_id, arg_max(coalesce(gender, chr(0)), "offset") AS gender FROM user_updates
  WHERE ts <= TIMESTAMPTZ '2024-03-10 00:00:00+00' GROUP BY user_id HAVING gender <> chr(0)
),
both_users AS (SELECT 'old' AS which, * FROM old_users UNION ALL SELECT 'new', * FROM users),
stats AS (
  SELECT which, (us // 10000000 - i) * 10000000 AS start_us, gender, page_id,
         CAST(sum(view_time) AS BIGINT) AS total_view_time, count(DISTINCT user_id) AS unique_users
  FROM views JOIN both_users USING (user_id) CROSS JOIN range(6) AS hop(i)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY which, start_us, gender ORDER BY total_view_time DESC, page_id) AS rank FROM stats
),
compared AS (
  SELECT start_us, gender, rank, o.page_id AS o1, o.total_view_time AS o2, o.unique_users AS o3,
         n.page_id, n.total_view_time, n.unique_users
  FROM (SELECT * FROM ranked WHERE which = 'old' AND rank <= 10) o
  FULL JOIN (SELECT * FROM ranked WHERE which = 'new' AND rank <= 10) n USING (start_us, gender, rank)
),
changed AS (
  SELECT DISTINCT start_us, gender FROM compared
  WHERE (o1, o2, o3) IS DISTINCT FROM (page_id, total_view_time, unique_users)
)
SELECT make_timestamp(start_us) AS window_start, gender, rank, page_id, total_view_time, unique_users
FROM compared SEMI JOIN changed USING (start_us, gender)
