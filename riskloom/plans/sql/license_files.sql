-- Ranked license candidates (first 2,500 per repository) less test copies
-- and documentation include stubs, with the text stripped of surrounding
-- white space.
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
), files AS (
    SELECT DISTINCT source_url, path, content FROM repo_files
)
SELECT r.source_url, r.path, CAST(r.rank AS INTEGER) AS rank,
       regexp_replace(f.content, '^[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS content
FROM ranked r
JOIN files f ON f.source_url = r.source_url AND f.path = r.path
WHERE r.rank <= 2500
  AND NOT contains(lower(r.path), '/test/')
  AND NOT (starts_with(lower(r.path), 'docs') AND ends_with(lower(r.path), 'license.rst')
           AND (contains(f.content, '.. include::') OR contains(f.content, '.. literalinclude::')))
  AND NOT (starts_with(lower(r.path), 'docs') AND ends_with(lower(r.path), 'license.md')
           AND contains(f.content, '{include} ../LICENSE'))
