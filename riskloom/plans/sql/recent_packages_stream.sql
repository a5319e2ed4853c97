-- The live recent-packages view after every lookup has streamed in: per
-- package with a successful lookup, the latest such lookup time and how
-- many successful lookups there were (repeated rows counted).
SELECT ecosystem, package_name, max(ts) AS last_ts, count(*) AS n_ok
FROM lookups
WHERE package_status = 'ok'
GROUP BY ecosystem, package_name
