WITH pooled AS (
    SELECT accountId, version, esDocument, 0 AS origin, record_id AS id FROM accounts
    UNION ALL
    SELECT accountId, version, esDocument, 1, update_id FROM account_updates
),
newest AS (
    FROM pooled
    WHERE accountId IS NOT NULL AND esDocument IS NOT NULL AND version >= 0
    QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, origin, id) = 1
)
SELECT accountId AS account_id, version, esDocument.state AS state, esDocument.country AS country,
       esDocument.summary AS summary,
       CASE WHEN country = 'US' THEN 'home'
            WHEN country <> 'US' THEN 'rest_of_world'
            ELSE 'unrouted' END AS target
FROM newest
WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
