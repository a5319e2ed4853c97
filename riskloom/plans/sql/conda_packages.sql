-- Conda package rows from each package's current document: full name,
-- latest version, modification time (UTC) and the development link,
-- else the git source link, kept exactly.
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
SELECT name,
       json_extract_string(body, '$.full_name') AS full_name,
       json_extract_string(body, '$.latest_version') AS version,
       TRY_CAST(json_extract_string(body, '$.modified_at') AS TIMESTAMPTZ) AS release_date,
       coalesce(nullif(json_extract_string(body, '$.dev_url'), ''),
                json_extract_string(body, '$.source_git_url')) AS source_url
FROM latest
WHERE rn = 1 AND ecosystem = 'conda' AND http_status = 200
