-- Updates of 60 s windows (advancing by 10 s), and whole views, that each grace period would lose.
WITH records AS (SELECT DISTINCT "partition", "offset", epoch_us(ts) AS us FROM view_log),
arrived AS (SELECT *, max(us) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival FROM records),
updates AS (
  SELECT "partition", "offset", grace, (us // 10000000 - i) * 10000000 + 60000000 <= arrival - grace * CAST(1000000 AS BIGINT) AS lost
  FROM arrived CROSS JOIN range(6) AS hop(i) CROSS JOIN (VALUES (0), (60), (3600), (86340)) AS g(grace)
),
per_view AS (SELECT grace, count(*) AS n, count(*) FILTER (lost) AS lost FROM updates GROUP BY grace, "partition", "offset")
SELECT CAST(grace AS BIGINT) AS grace_seconds, CAST(sum(n) AS BIGINT) AS updates, CAST(sum(lost) AS BIGINT) AS lost_updates,
       count(*) FILTER (lost = n) AS lost_views
FROM per_view GROUP BY grace
