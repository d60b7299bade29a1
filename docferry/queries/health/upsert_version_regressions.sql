WITH entries AS (
    SELECT accountId, NULL::BIGINT AS update_id, version FROM upsert_index
    UNION
    SELECT accountId, update_id, version FROM account_updates
),
steps AS (
    SELECT *, lag(version) OVER (PARTITION BY accountId ORDER BY update_id NULLS FIRST) AS previous
    FROM entries
    WHERE accountId IS NOT NULL AND version IS NOT NULL
)
SELECT accountId AS account_id, count(*) FILTER (version < previous) AS n_regressions,
       arg_max(version, update_id) AS final_version, max(version) AS highest_version,
       final_version < highest_version AS ends_stale
FROM steps
GROUP BY accountId
HAVING n_regressions > 0
