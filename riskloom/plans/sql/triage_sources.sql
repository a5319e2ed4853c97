-- Triage label of every repository link named by a current package.
-- The scheme is the text before '://', the host the text after it up to
-- the next '/', without a user part. Usable links (https, git) take the
-- latest clone attempt of that exact link (ties: the greatest exit status).
WITH worklist AS (
    WITH package_links AS (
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
        )
        SELECT d.ecosystem, d.name, b.source_url
        FROM docs d
        LEFT JOIN best b ON b.ecosystem = d.ecosystem AND b.name = d.name
        UNION ALL
        SELECT ecosystem, name,
               coalesce(nullif(json_extract_string(body, '$.dev_url'), ''),
                        json_extract_string(body, '$.source_git_url')) AS source_url
        FROM latest
        WHERE rn = 1 AND http_status = 200 AND ecosystem = 'conda'
    )
    SELECT source_url, count(*) AS n_packages,
           array_to_string(list_sort(list_distinct(list(ecosystem))), ',') AS ecosystems
    FROM package_links
    WHERE source_url IS NOT NULL AND source_url <> ''
    GROUP BY source_url
), parsed AS (
    SELECT source_url,
           CASE WHEN strpos(source_url, '://') > 0
                THEN substr(source_url, 1, strpos(source_url, '://') - 1) END AS scheme,
           CASE WHEN strpos(source_url, '://') > 0
                THEN regexp_replace(split_part(substr(source_url, strpos(source_url, '://') + 3), '/', 1),
                                    '^.*@', '')
                ELSE '' END AS host
    FROM worklist
), labelled AS (
    SELECT source_url,
           CASE WHEN scheme IN ('https', 'git') THEN 'usable'
                WHEN scheme = 'http' THEN 'insecure'
                WHEN host = 'localhost' THEN 'localhost'
                WHEN host = '' OR strpos(host, '.') = 0 OR strpos(host, ':') > 0 THEN 'invalid'
                WHEN starts_with(host, '127.') THEN 'localhost'
                ELSE 'invalid'
           END AS label
    FROM parsed
), latest_clone AS (
    SELECT source_url, exit_status, lower(stderr) AS err, unsafe_protocol,
           row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, exit_status DESC) AS rn
    FROM clone_log
)
SELECT l.source_url,
       CASE WHEN l.label <> 'usable' THEN l.label
            WHEN c.source_url IS NULL THEN 'not_cloned'
            WHEN c.unsafe_protocol THEN 'unsafe'
            WHEN c.exit_status = 0 THEN 'ok'
            WHEN c.exit_status = 128 AND strpos(c.err, 'not found') > 0 THEN 'missing'
            WHEN c.exit_status = 128 AND strpos(c.err, 'could not read username for') > 0 THEN 'private'
            WHEN c.exit_status = -9 AND strpos(c.err, 'timeout:') > 0 THEN 'timeout'
            ELSE 'other_error'
       END AS triage
FROM labelled l
LEFT JOIN latest_clone c ON c.source_url = l.source_url AND c.rn = 1
