WITH last_tries AS (
    FROM write_results
    QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY attempt DESC, result_id DESC) = 1
)
SELECT action_id, run_id, account_id, version, status,
       string_split(error, ':')[1] AS error_kind,
       coalesce(status = 429 OR status BETWEEN 500 AND 599, true) AS retryable
FROM last_tries AS failure
WHERE (status BETWEEN 200 AND 299 OR status = 409) IS NOT TRUE AND NOT EXISTS (
    FROM write_results AS later
    WHERE (later.status BETWEEN 200 AND 299 OR later.status = 409)
      AND later.account_id = failure.account_id
      AND later.version >= failure.version AND later.logged_at > failure.logged_at
)
