-- Registry fetch rows that cannot become packages, one per row, with the
-- first failing reason.
WITH flagged AS (
    SELECT ecosystem, name, http_status, fetched_at,
           CASE WHEN ecosystem IS NULL OR ecosystem NOT IN ('pypi', 'npm', 'conda') THEN 'unsupported_ecosystem'
                WHEN name IS NULL OR name = '' THEN 'missing_name'
                WHEN http_status NOT IN (200, 404) THEN 'fetch_failed'
                WHEN http_status = 200
                     AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                    THEN 'malformed_body'
           END AS reason
    FROM registry_raw
)
SELECT ecosystem, name, http_status, fetched_at, reason
FROM flagged
WHERE reason IS NOT NULL
