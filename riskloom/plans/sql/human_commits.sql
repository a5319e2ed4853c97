-- Distinct commit rows whose author is not an automation account
-- (null email, or an email ending in 'github.com', case-sensitive).
SELECT DISTINCT source_url, sha, email, authored_at
FROM commits
WHERE sha IS NOT NULL AND email IS NOT NULL AND NOT ends_with(email, 'github.com')
