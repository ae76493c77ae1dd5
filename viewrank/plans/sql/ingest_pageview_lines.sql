-- Valid collector lines as typed page views (checks in line_checks.sql).
WITH {line_checks}
SELECT CAST(t ->> '$.pageview_id' AS BIGINT) AS pageview_id,
       CAST(t ->> '$.view_time' AS BIGINT) AS view_time,
       CAST(t ->> '$.user_id' AS BIGINT) AS user_id,
       CAST(t ->> '$.page_id' AS BIGINT) AS page_id,
       timezone('UTC', CAST(t ->> '$.ts' AS TIMESTAMPTZ)) AS ts,
       source_file, line_no
FROM judged
WHERE reason IS NULL
