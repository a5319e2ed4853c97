-- Largest 30-day rolling sum of daily distinct human authors per repository.
WITH c AS (
    SELECT DISTINCT source_url, sha, email, authored_at FROM commits WHERE sha IS NOT NULL
), d AS (
    SELECT source_url,
           CAST(floor(epoch_us(authored_at) / 86400000000.0) AS BIGINT) AS day,
           count(DISTINCT email) AS authors
    FROM c
    WHERE email IS NOT NULL AND NOT ends_with(email, 'github.com')
    GROUP BY 1, 2
), s AS (
    SELECT source_url,
           sum(authors) OVER (PARTITION BY source_url ORDER BY day
                              RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling
    FROM d
)
SELECT source_url, CAST(max(rolling) AS BIGINT) AS peak
FROM s
GROUP BY source_url
