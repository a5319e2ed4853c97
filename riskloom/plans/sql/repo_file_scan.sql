-- Manifest and license files of every repository, selected by the last
-- path segment, with their text as landed.
WITH named AS (
    SELECT source_url, path, content, regexp_extract(path, '[^/]*$') AS base
    FROM repo_files
)
SELECT source_url, path,
       CASE WHEN base IN ('pyproject.toml', 'setup.cfg', 'setup.py', 'package.json', 'METADATA.toml')
            THEN 'manifest' ELSE 'license' END AS kind,
       content
FROM named
WHERE base IN ('pyproject.toml', 'setup.cfg', 'setup.py', 'package.json', 'METADATA.toml')
   OR regexp_full_match(base, '(LICENSE|LICENCE|COPYING|license|licence|copying)(\.[^.]*)?')
