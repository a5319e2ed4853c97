-- The 8 packages most recently looked up successfully, newest first.
SELECT ecosystem, package_name, max(ts) AS last_ts
FROM lookups
WHERE package_status = 'ok'
GROUP BY ecosystem, package_name
ORDER BY last_ts DESC, ecosystem, package_name
LIMIT 8
