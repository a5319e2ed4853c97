-- License file candidates of each repository by name (no dot-folder,
-- LICENSE/LICENCE/COPYING in one case with an optional suffix, not a data
-- or image file), ordered by path length then path; the first 2,500 kept.
WITH candidates AS (
    SELECT DISTINCT source_url, path
    FROM repo_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
                            '(LICENSE|LICENCE|COPYING|license|licence|copying)(\.[^.]*)?')
      AND NOT regexp_matches(path, '(^|/)\.')
      AND NOT regexp_matches(path, '\.(json|csv|svg|jpg|jpeg)$')
), ranked AS (
    SELECT source_url, path,
           row_number() OVER (PARTITION BY source_url ORDER BY length(path), path) AS rank
    FROM candidates
)
SELECT source_url, path, CAST(rank AS INTEGER) AS rank
FROM ranked
WHERE rank <= 2500
