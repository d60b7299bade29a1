WITH objections AS (
    SELECT record_id, accountId AS account_id,
           [esDocument.lastModified, esDocument.jsLastAppliedDate] AS dates,
           CASE WHEN (esDocument.state IN ('PUBLIC', 'LIMITED')) IS NOT TRUE THEN 'state'
                WHEN (esDocument.country IN ('US', 'CA', 'GB')) IS NOT TRUE THEN 'country'
                WHEN (list_max(dates) >= 1704067200000 AND list_min(dates) < 1727740800000)
                    IS NOT TRUE THEN 'date' END AS by_nested,
           CASE WHEN (state IN ('PUBLIC', 'LIMITED')) IS NOT TRUE THEN 'state'
                WHEN (country IN ('US', 'CA', 'GB')) IS NOT TRUE THEN 'country'
                WHEN (lastModifiedDate BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-10-01')
                    IS NOT TRUE THEN 'date' END AS by_top_level
    FROM accounts
)
SELECT record_id, account_id,
       if(by_nested IS NULL, 'nested', 'top_level') AS selected_by,
       coalesce(by_nested, by_top_level) AS reason
FROM objections
WHERE (by_nested IS NULL) <> (by_top_level IS NULL)
