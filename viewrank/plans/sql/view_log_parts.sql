-- Shared definitions: usable views of the log (rows repeated in full once), and the current users.
views AS (
  SELECT DISTINCT pageview_id, user_id, page_id, view_time, epoch_us(ts) AS us, "partition", "offset"
  FROM view_log
  WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND view_time IS NOT NULL
),
users AS (
  SELECT user_id, arg_max(coalesce(gender, chr(0)), "offset") AS gender FROM user_updates GROUP BY user_id HAVING gender <> chr(0)
)
