-- Current users: per user the record with the highest offset; a null gender deletes.
SELECT user_id, gender, timezone('UTC', ts) AS ts
FROM (
  SELECT user_id, gender, ts,
         row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC) AS rn
  FROM user_updates
)
WHERE rn = 1 AND gender IS NOT NULL
