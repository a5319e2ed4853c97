-- Newest successful advisory response per package (ties: greatest body)
-- and whether it is at most seven whole days old at 2027-01-01 00:00 UTC.
WITH ranked AS (
    SELECT ecosystem, name, fetched_at, body,
           row_number() OVER (PARTITION BY ecosystem, name
                              ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM advisories_raw
    WHERE http_status = 200
)
SELECT ecosystem, name, fetched_at, body,
       floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(fetched_at)) / 86400000000.0) <= 7 AS fresh
FROM ranked
WHERE rn = 1
