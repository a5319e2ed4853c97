-- Total downloads over all build files of each conda package's current
-- document (latest usable fetch, ties by the greatest body).
WITH usable AS (
    SELECT *
    FROM registry_raw
    WHERE ecosystem IN ('pypi', 'npm', 'conda') AND name IS NOT NULL AND name <> ''
      AND (http_status = 404
           OR (http_status = 200
               AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)))
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY ecosystem, name
                                 ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM usable
)
SELECT name AS package,
       CAST(coalesce(list_sum(list_transform(json_extract(body, '$.files[*].ndownloads'),
                                             lambda x: TRY_CAST(x AS BIGINT))), 0) AS BIGINT) AS total_downloads
FROM latest
WHERE rn = 1 AND ecosystem = 'conda' AND http_status = 200
