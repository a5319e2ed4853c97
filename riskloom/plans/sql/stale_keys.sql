-- Requested packages to fetch again at 2027-01-01 00:00 UTC: never stored,
-- or stored more than one whole day ago (fetches with status 200 or 404).
WITH wanted AS (
    SELECT DISTINCT ecosystem, package_name AS name FROM requests
), stored AS (
    SELECT ecosystem, name, max(fetched_at) AS stored_at
    FROM registry_raw
    WHERE http_status IN (200, 404)
    GROUP BY ecosystem, name
)
SELECT w.ecosystem, w.name,
       CASE WHEN s.stored_at IS NULL THEN 'absent' ELSE 'expired' END AS reason
FROM wanted w
LEFT JOIN stored s ON s.ecosystem = w.ecosystem AND s.name = w.name
WHERE s.stored_at IS NULL
   OR floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(s.stored_at)) / 86400000000.0) > 1
