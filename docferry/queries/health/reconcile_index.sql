WITH sources AS (
    SELECT accountId, max(version) AS source_version, count(*) AS n
    FROM accounts
    WHERE accountId IS NOT NULL AND esDocument IS NOT NULL AND version >= 0
    GROUP BY accountId
)
SELECT coalesce(accountId, _id) AS account_id, source_version, version AS index_version,
       CASE WHEN version = source_version THEN 'in_sync'
            WHEN version < source_version THEN 'stale'
            WHEN version > source_version THEN 'ahead'
            WHEN _id IS NULL THEN 'missing'
            ELSE 'orphan' END AS verdict,
       coalesce(n, 0) AS n_records
FROM sources FULL JOIN resume_index ON _id = accountId
