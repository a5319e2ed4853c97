-- Packages whose advisory check failed: an unsupported ecosystem, no
-- status-200 response, or no status-200 response with a JSON object body.
WITH flags AS (
    SELECT ecosystem, name,
           bool_or(http_status = 200) AS has_200,
           bool_or(http_status = 200
                   AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)) AS has_good
    FROM advisories_raw
    GROUP BY ecosystem, name
)
SELECT ecosystem, name AS package,
       CASE WHEN ecosystem IS NULL OR ecosystem NOT IN ('pypi', 'npm') THEN 'unsupported_ecosystem'
            WHEN NOT has_200 THEN 'fetch_failed'
            ELSE 'malformed_body'
       END AS reason
FROM flags
WHERE ecosystem IS NULL OR ecosystem NOT IN ('pypi', 'npm') OR NOT has_good
