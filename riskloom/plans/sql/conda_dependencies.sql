-- Dependencies of each conda package's latest version across its build
-- files, in document order: the dependency is the depends string before
-- its first space, qualified by the package's channel; its position is its
-- first running index and its specifier that of its last occurrence.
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
), current AS (
    SELECT name, json_extract_string(body, '$.latest_version') AS version, json_extract(body, '$.files') AS files
    FROM latest
    WHERE rn = 1 AND ecosystem = 'conda' AND http_status = 200
      AND json_type(json_extract(body, '$.files')) = 'ARRAY'
), builds AS (
    SELECT name, version, fi, json_extract(files, '$[' || fi || ']') AS file
    FROM current, range(CAST(json_array_length(files) AS BIGINT)) AS r(fi)
), chosen AS (
    SELECT name, fi, json_extract(file, '$.attrs.depends') AS depends
    FROM builds
    WHERE json_extract_string(file, '$.version') = version
      AND json_type(json_extract(file, '$.attrs.depends')) = 'ARRAY'
), strings AS (
    SELECT name, fi, di, json_extract_string(depends, '$[' || di || ']') AS dep
    FROM chosen, range(CAST(json_array_length(depends) AS BIGINT)) AS r(di)
), numbered AS (
    SELECT name, dep, row_number() OVER (PARTITION BY name ORDER BY fi, di) - 1 AS pos
    FROM strings
), parts AS (
    SELECT name AS package, pos,
           split_part(name, '/', 1) || '/' || split_part(dep, ' ', 1) AS dep_name,
           CASE WHEN strpos(dep, ' ') > 0 THEN substr(dep, strpos(dep, ' ') + 1) END AS specifier
    FROM numbered
), ranked AS (
    SELECT *, min(pos) OVER (PARTITION BY package, dep_name) AS first_pos,
           row_number() OVER (PARTITION BY package, dep_name ORDER BY pos DESC) AS from_last
    FROM parts
)
SELECT package, dep_name, CAST(first_pos AS INTEGER) AS position, specifier
FROM ranked
WHERE from_last = 1
