-- npm package rows from each current document: latest tag, its release
-- time (UTC), the license when it is a JSON string, the repository link as
-- in resolve_source_urls.sql and the number of dependencies of that
-- version.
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
), docs AS (
    SELECT ecosystem, name, body
    FROM latest
    WHERE rn = 1 AND http_status = 200 AND ecosystem IN ('pypi', 'npm')
), pypi_entries AS (
    SELECT d.name, lower(e.key) AS k, json_extract_string(e.value, '$') AS v,
           row_number() OVER (PARTITION BY d.name, lower(e.key) ORDER BY e.id DESC) AS last_first
    FROM docs d, json_each(json_extract(d.body, '$.info.project_urls')) AS e
    WHERE d.ecosystem = 'pypi'
      AND json_type(json_extract(d.body, '$.info.project_urls')) = 'OBJECT'
), priorities AS (
    SELECT * FROM (VALUES ('code', 1), ('repository', 2), ('source', 3),
                          ('source code', 4), ('github', 5), ('homepage', 6)) AS t(k, priority)
), links AS (
    SELECT 'pypi' AS ecosystem, e.name, p.priority, e.v AS link
    FROM pypi_entries e JOIN priorities p ON p.k = e.k
    WHERE e.last_first = 1
    UNION ALL
    SELECT ecosystem, name, 1 AS priority,
           CASE json_type(json_extract(body, '$.repository'))
                WHEN 'VARCHAR' THEN json_extract_string(body, '$.repository')
                WHEN 'OBJECT' THEN json_extract_string(body, '$.repository.url')
           END AS link
    FROM docs
    WHERE ecosystem = 'npm'
), rewritten AS (
    SELECT ecosystem, name, priority,
           regexp_replace(link, 'git@([^:]+):(.+)', 'https://\1/\2') AS rw
    FROM links
    WHERE link IS NOT NULL AND link <> ''
), split AS (
    SELECT *,
           nullif(lower(regexp_replace(regexp_replace(
               regexp_extract(rw, '^[\x00-\x20]*[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1),
               '^.*@', ''), ':.*$', '')), '') AS host,
           string_split(regexp_replace(
               regexp_extract(rw, '^[\x00-\x20]*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1),
               '^/+|/+$', '', 'g'), '/') AS parts
    FROM rewritten
), canonical AS (
    SELECT ecosystem, name, priority,
           CASE WHEN host IN ('github.com', 'gitlab.com', 'bitbucket.org')
                THEN CASE WHEN len(parts) = 2
                          THEN 'https://' || host || '/' || parts[1] || '/' || regexp_replace(parts[2], '\.git$', '')
                     END
                ELSE rw
           END AS url
    FROM split
), best AS (
    SELECT ecosystem, name, arg_min(url, priority) AS source_url
    FROM canonical
    WHERE url IS NOT NULL
    GROUP BY ecosystem, name
), current AS (
    SELECT name, body, json_extract_string(body, '$."dist-tags".latest') AS version
    FROM docs
    WHERE ecosystem = 'npm'
)
SELECT c.name, c.version,
       TRY_CAST(json_extract_string(c.body, '$.time."' || c.version || '"') AS TIMESTAMPTZ) AS release_date,
       CASE json_type(json_extract(c.body, '$.license'))
            WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.license') END AS license,
       b.source_url,
       CAST(coalesce(CASE WHEN json_type(json_extract(c.body, '$.versions."' || c.version || '".dependencies')) = 'OBJECT'
                          THEN len(json_keys(json_extract(c.body, '$.versions."' || c.version || '".dependencies'))) END,
                     0) AS BIGINT) AS n_dependencies
FROM current c
LEFT JOIN best b ON b.ecosystem = 'npm' AND b.name = c.name
