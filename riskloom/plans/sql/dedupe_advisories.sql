-- Advisory rows of the latest good OSV responses, less every row that
-- shares its id or an alias with a row of smaller position of the same
-- package (whether or not that earlier row survived).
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
), ids AS (
    SELECT ecosystem, package, position, x AS id
    FROM rows,
         unnest(list_concat([advisory_id],
                            coalesce(string_split(nullif(aliases, ''), ','), []::VARCHAR[]))) AS t(x)
    WHERE x IS NOT NULL
), firsts AS (
    SELECT ecosystem, package, id, min(position) AS first_pos
    FROM ids
    GROUP BY ecosystem, package, id
), shadowed AS (
    SELECT DISTINCT i.ecosystem, i.package, i.position
    FROM ids i
    JOIN firsts f ON f.ecosystem = i.ecosystem AND f.package = i.package AND f.id = i.id
    WHERE f.first_pos < i.position
)
SELECT r.*
FROM rows r
ANTI JOIN shadowed s ON s.ecosystem = r.ecosystem AND s.package = r.package AND s.position = r.position
