SELECT record_id, accountId AS account_id,
       esDocument.state AS state
FROM accounts
WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
