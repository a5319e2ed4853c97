-- Distinct exported commit rows; rows without a sha are dropped.
SELECT DISTINCT source_url, sha, email, authored_at
FROM commits
WHERE sha IS NOT NULL
