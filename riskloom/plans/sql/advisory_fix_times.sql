-- Publication and fix (last modification) times of advisory rows read as
-- strict ISO-8601 date-times (no zone means UTC), and whole days between
-- them truncated toward zero; rows without a readable publication time are
-- left out.
WITH rows AS (
    WITH good AS (
        SELECT ecosystem, name, fetched_at, body
        FROM advisories_raw
        WHERE ecosystem IN ('pypi', 'npm') AND http_status = 200
          AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
    ), latest AS (
        SELECT *, row_number() OVER (PARTITION BY ecosystem, name
                                     ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
        FROM good
    ), vulns AS (
        SELECT ecosystem, name, json_extract(body, '$.vulns') AS vulns
        FROM latest
        WHERE rn = 1 AND json_type(json_extract(body, '$.vulns')) = 'ARRAY'
    ), entries AS (
        SELECT ecosystem, name, i, json_extract(vulns, '$[' || i || ']') AS e
        FROM vulns, range(CAST(json_array_length(vulns) AS BIGINT)) AS r(i)
    )
    SELECT ecosystem, name AS package, CAST(i AS INTEGER) AS position,
           json_extract_string(e, '$.id') AS advisory_id,
           coalesce(array_to_string(list_sort(CAST(json_extract(e, '$.aliases') AS VARCHAR[])), ','), '') AS aliases,
           json_extract_string(e, '$.published') AS published,
           json_extract_string(e, '$.modified') AS modified,
           CAST(coalesce(json_array_length(e, '$.severity'), 0) AS INTEGER) AS n_severity
    FROM entries
), timed AS (
    SELECT ecosystem, package, position,
           CASE WHEN regexp_full_match(published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?')
                THEN TRY_CAST(published AS TIMESTAMPTZ) END AS published_on,
           CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?')
                THEN TRY_CAST(modified AS TIMESTAMPTZ) END AS fixed_on
    FROM rows
)
SELECT ecosystem, package, position, published_on, fixed_on,
       CAST(trunc((epoch_us(fixed_on) - epoch_us(published_on)) / 86400000000.0) AS BIGINT) AS days_to_fix
FROM timed
WHERE published_on IS NOT NULL
