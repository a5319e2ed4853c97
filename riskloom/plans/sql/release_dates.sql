-- Files of each PyPI package's current version and the earliest
-- readable upload time among them (UTC).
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
, current AS (
    SELECT name, json_extract_string(body, '$.info.version') AS version, body
    FROM latest
    WHERE rn = 1 AND ecosystem = 'pypi' AND http_status = 200
), files AS (
    SELECT name, version, json_extract(body, '$.releases."' || version || '"') AS files
    FROM current
)
SELECT name, version,
       CAST(coalesce(json_array_length(files), 0) AS INTEGER) AS n_files,
       list_min(list_transform(json_extract_string(files, '$[*].upload_time'),
                               lambda u: TRY_CAST(u AS TIMESTAMPTZ))) AS release_date
FROM files
