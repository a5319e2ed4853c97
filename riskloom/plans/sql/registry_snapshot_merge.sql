-- Stored registry fetch per package: the latest fetch with status 200 or
-- 404 (ties: greatest body); failed fetches are never stored.
WITH ranked AS (
    SELECT ecosystem, name, http_status, fetched_at, body,
           row_number() OVER (PARTITION BY ecosystem, name
                              ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM registry_raw
    WHERE http_status IN (200, 404)
)
SELECT ecosystem, name, http_status, fetched_at, body
FROM ranked
WHERE rn = 1
