-- Commit facts of each repository whose latest clone attempt (ties: the
-- greatest exit status) succeeded safely, at 2027-01-01 00:00 UTC.
WITH latest_clone AS (
    SELECT source_url, exit_status, unsafe_protocol,
           row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, exit_status DESC) AS rn
    FROM clone_log
), repos AS (
    SELECT source_url FROM latest_clone
    WHERE rn = 1 AND exit_status = 0 AND unsafe_protocol IS DISTINCT FROM true
), c AS (
    SELECT DISTINCT source_url, sha, email, authored_at FROM commits WHERE sha IS NOT NULL
), h AS (
    SELECT *, email IS NOT NULL AND NOT ends_with(email, 'github.com') AS human FROM c
), facts AS (
    SELECT source_url,
           count(*) AS n_commits,
           count(*) FILTER (WHERE NOT human) AS n_bot,
           min(authored_at) FILTER (WHERE human) AS first_commit,
           max(authored_at) FILTER (WHERE human) AS latest_commit,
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
    SELECT source_url, CAST(max(rolling) AS BIGINT) AS peak FROM (
        SELECT source_url, sum(authors) OVER (PARTITION BY source_url ORDER BY day
                                              RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling
        FROM d) GROUP BY source_url
)
SELECT r.source_url,
       coalesce(f.n_commits, 0) AS n_commits,
       coalesce(f.n_bot, 0) AS n_bot,
       f.first_commit, f.latest_commit,
       coalesce(f.recent_authors, 0) AS recent_authors,
       p.peak
FROM repos r
LEFT JOIN facts f ON f.source_url = r.source_url
LEFT JOIN p ON p.source_url = r.source_url
