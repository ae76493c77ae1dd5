-- Existing users per gender at each UTC midnight from the first record's day to the day after the last.
WITH u AS (
  SELECT user_id, gender, timezone('UTC', ts) AS ts, "offset" FROM user_updates
),
bounds AS (
  SELECT date_trunc('day', min(ts)) AS lo, date_trunc('day', max(ts)) + INTERVAL 1 DAY AS hi FROM u
),
midnights AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS as_of FROM bounds
),
latest AS (
  SELECT m.as_of, u.user_id, u.gender,
         row_number() OVER (PARTITION BY m.as_of, u.user_id ORDER BY u.ts DESC, u."offset" DESC) AS rn
  FROM midnights m JOIN u ON u.ts <= m.as_of
)
SELECT as_of, gender, count(*) AS users
FROM latest
WHERE rn = 1 AND gender IS NOT NULL
GROUP BY as_of, gender
