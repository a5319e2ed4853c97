-- Health notes per repository: NO_COMMITS without human commits, else
-- FEW_MAX_MONTHLY_AUTHORS (peak under 3) and ONE_AUTHOR_THIS_YEAR (one
-- distinct author in the 365 days before 2027-01-01 00:00 UTC), sorted.
WITH c AS (
    SELECT DISTINCT source_url, sha, email, authored_at FROM commits WHERE sha IS NOT NULL
), h AS (
    SELECT *, email IS NOT NULL AND NOT ends_with(email, 'github.com') AS human FROM c
), act AS (
    SELECT source_url,
           count(*) FILTER (WHERE human) AS n_human,
           count(DISTINCT email) FILTER (
               WHERE human AND epoch_us(authored_at)
                     > epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - 365 * 86400000000
           ) AS recent_authors
    FROM h
    GROUP BY source_url
), d AS (
    SELECT source_url, CAST(floor(epoch_us(authored_at) / 86400000000.0) AS BIGINT) AS day,
           count(DISTINCT email) AS authors
    FROM h WHERE human GROUP BY 1, 2
), p AS (
    SELECT source_url, max(rolling) AS peak FROM (
        SELECT source_url, sum(authors) OVER (PARTITION BY source_url ORDER BY day
                                              RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling
        FROM d) GROUP BY source_url
)
SELECT act.source_url,
       CASE WHEN n_human = 0 THEN 'NO_COMMITS'
            ELSE concat_ws(',',
                           CASE WHEN peak < 3 THEN 'FEW_MAX_MONTHLY_AUTHORS' END,
                           CASE WHEN recent_authors = 1 THEN 'ONE_AUTHOR_THIS_YEAR' END)
       END AS notes
FROM act LEFT JOIN p USING (source_url)
