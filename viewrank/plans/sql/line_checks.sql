-- Collector lines prepared and judged: first failing reason, or NULL for a valid line.
prepared AS (
  SELECT source_file, line_no, line,
         trim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
              ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM pageview_lines
),
named AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
                 THEN [k FOR k IN json_keys(t) IF k IN ('pageview_id', 'view_time', 'user_id', 'page_id', 'ts')] END AS required
  FROM prepared
),
judged AS (
  SELECT *,
    CASE
      WHEN t = '' THEN 'blank'
      WHEN NOT json_valid(t) OR json_type(t) <> 'OBJECT'
           OR len(required) <> len(list_distinct(required)) THEN 'not_json'
      WHEN coalesce(json_type(t, '$.pageview_id'), 'NULL') = 'NULL'
           OR coalesce(json_type(t, '$.view_time'), 'NULL') = 'NULL'
           OR coalesce(json_type(t, '$.user_id'), 'NULL') = 'NULL'
           OR coalesce(json_type(t, '$.page_id'), 'NULL') = 'NULL'
           OR coalesce(json_type(t, '$.ts'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(t, '$.pageview_id') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(t ->> '$.pageview_id' AS BIGINT) IS NULL
           OR json_type(t, '$.view_time') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(t ->> '$.view_time' AS BIGINT) IS NULL
           OR json_type(t, '$.user_id') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(t ->> '$.user_id' AS BIGINT) IS NULL
           OR json_type(t, '$.page_id') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(t ->> '$.page_id' AS BIGINT) IS NULL
           THEN 'bad_type'
      WHEN json_type(t, '$.ts') <> 'VARCHAR'
           OR NOT regexp_full_match(t ->> '$.ts',
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
           OR try_cast(t ->> '$.ts' AS TIMESTAMPTZ) IS NULL THEN 'bad_ts'
    END AS reason
  FROM named
)
