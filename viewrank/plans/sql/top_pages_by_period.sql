-- Top 10 pages per gender of each UTC day and each week from Monday on, users counted once in a period.
WITH {view_log_parts},
stats AS (
  SELECT period, date_trunc(period, make_timestamp(us)) AS period_start, gender, page_id,
         CAST(sum(view_time) AS BIGINT) AS total_view_time, count(DISTINCT user_id) AS unique_users
  FROM views JOIN users USING (user_id) CROSS JOIN (VALUES ('day'), ('week')) AS p(period)
  GROUP BY ALL
)
SELECT period, CAST(period_start AS TIMESTAMP) AS period_start, gender,
       row_number() OVER (PARTITION BY period, period_start, gender ORDER BY total_view_time DESC, page_id) AS rank,
       page_id, total_view_time, unique_users
FROM stats
QUALIFY rank <= 10
