-- Invalid collector lines with the first reason each fails (checks in line_checks.sql).
WITH {line_checks}
SELECT source_file, line_no, reason, line
FROM judged
WHERE reason IS NOT NULL
