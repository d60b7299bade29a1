WITH last_tries AS (
    FROM write_results
    QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY attempt DESC, result_id DESC) = 1
)
SELECT run_id, mode,
       count(*) FILTER (status BETWEEN 200 AND 299) AS docs_indexed,
       count(*) FILTER (status = 409) AS version_conflicts,
       count(action_id) - docs_indexed - version_conflicts AS docs_failed,
       count(*) FILTER (attempt > 1) AS docs_retried
FROM (SELECT run_id FROM reindex_runs UNION SELECT run_id FROM write_results)
LEFT JOIN reindex_runs USING (run_id)
LEFT JOIN last_tries USING (run_id)
GROUP BY run_id, mode
