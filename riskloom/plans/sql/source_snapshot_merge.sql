-- Per repository: latest safe successful clone (stored), latest other
-- attempt, and whether the stored clone is at most one whole day old at
-- 2027-01-01 00:00 UTC.
WITH g AS (
    SELECT source_url,
           max(fetched_at) FILTER (WHERE exit_status = 0 AND unsafe_protocol IS DISTINCT FROM true) AS stored_at,
           max(fetched_at) FILTER (WHERE NOT (exit_status = 0 AND unsafe_protocol IS DISTINCT FROM true)) AS last_error_at
    FROM clone_log
    GROUP BY source_url
)
SELECT source_url, stored_at, last_error_at,
       coalesce(stored_at IS NOT NULL
                AND floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(stored_at)) / 86400000000.0) <= 1,
                false) AS fresh
FROM g
