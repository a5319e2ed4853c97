-- First and latest human commit and distinct human authors of the 365 days
-- before 2027-01-01 00:00 UTC, per repository present in commits.
WITH c AS (
    SELECT DISTINCT source_url, sha, email, authored_at FROM commits WHERE sha IS NOT NULL
), h AS (
    SELECT *, email IS NOT NULL AND NOT ends_with(email, 'github.com') AS human FROM c
)
SELECT source_url,
       min(authored_at) FILTER (WHERE human) AS first_commit,
       max(authored_at) FILTER (WHERE human) AS latest_commit,
       count(DISTINCT email) FILTER (
           WHERE human AND epoch_us(authored_at)
                 > epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - 365 * 86400000000
       ) AS recent_authors
FROM h
GROUP BY source_url
