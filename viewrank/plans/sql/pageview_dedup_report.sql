-- Records of the view log per partition and hour, and those whose payload a lower offset of the partition already had.
WITH records AS (SELECT DISTINCT * FROM view_log),
sent AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", pageview_id, user_id, page_id, view_time, ts ORDER BY "offset") AS time
  FROM records
)
SELECT "partition", date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS records, count(*) FILTER (time > 1) AS resent
FROM sent GROUP BY ALL
