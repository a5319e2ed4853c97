-- Lookups per UTC day and ecosystem: rows, not-found rows, rows without a
-- status and distinct package names.
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000.0) AS INTEGER) AS DATE) AS day,
       ecosystem,
       count(*) AS n_lookups,
       count(*) FILTER (WHERE package_status = 'not_found') AS n_not_found,
       count(*) FILTER (WHERE package_status IS NULL) AS n_unknown_status,
       count(DISTINCT package_name) AS n_packages
FROM lookups
GROUP BY 1, 2
