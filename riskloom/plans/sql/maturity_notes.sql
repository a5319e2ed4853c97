-- Maturity note per repository from its human commit recency, evaluated at
-- 2027-01-01 00:00 UTC; 'more than' is strict on exact instants.
WITH c AS (
    SELECT DISTINCT source_url, sha, email, authored_at FROM commits WHERE sha IS NOT NULL
), a AS (
    SELECT source_url,
           min(epoch_us(authored_at)) FILTER (WHERE email IS NOT NULL AND NOT ends_with(email, 'github.com')) AS first_us,
           max(epoch_us(authored_at)) FILTER (WHERE email IS NOT NULL AND NOT ends_with(email, 'github.com')) AS latest_us
    FROM c
    GROUP BY source_url
), t AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') AS as_of_us, 86400000000 AS day_us FROM a
)
SELECT source_url,
       CASE WHEN latest_us IS NULL THEN 'NO_COMMITS'
            WHEN as_of_us - latest_us > 1825 * day_us THEN 'LAST_COMMIT_OVER_5_YEARS'
            WHEN as_of_us - latest_us > 365 * day_us THEN 'LAST_COMMIT_OVER_A_YEAR'
            WHEN as_of_us - first_us < 365 * day_us THEN 'FIRST_COMMIT_THIS_YEAR'
       END AS note
FROM t
