-- Profile versions: each record with a gender is valid until the user's next record.
WITH records AS (
  SELECT DISTINCT user_id, gender, ts, "partition", "offset" FROM user_updates
),
spans AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, "offset") AS next_ts FROM records
)
SELECT user_id, gender, timezone('UTC', ts) AS valid_from, timezone('UTC', next_ts) AS valid_to, "offset"
FROM spans
WHERE gender IS NOT NULL AND (next_ts IS NULL OR next_ts <> ts)
