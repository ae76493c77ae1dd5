-- Users as of 2024-03-10T00:00:00Z: latest record by (ts, offset) at or before it.
SELECT user_id, gender, timezone('UTC', ts) AS ts
FROM (
  SELECT user_id, gender, ts,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, "offset" DESC) AS rn
  FROM user_updates
  WHERE ts <= TIMESTAMPTZ '2024-03-10 00:00:00+00'
)
WHERE rn = 1 AND gender IS NOT NULL
