WITH checked AS (
    SELECT record_id, accountId AS account_id,
           accountId IS NULL AS no_key,
           (version >= 0) IS NOT TRUE AS bad_version,
           esDocument IS NULL AS no_document,
           count(accountId) OVER (PARTITION BY accountId) > 1 AS repeated_key,
           NOT no_document AND accountId IS DISTINCT FROM esDocument.accountId AS key_differs,
           NOT no_document AND state IS DISTINCT FROM esDocument.state AS state_differs,
           NOT no_document AND country IS DISTINCT FROM esDocument.country AS country_differs
    FROM accounts
)
SELECT record_id, problem, account_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (record_id, account_id)) INTO NAME problem VALUE applies)
WHERE applies
