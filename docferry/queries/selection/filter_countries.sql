SELECT record_id, accountId AS account_id,
       esDocument.country AS country
FROM accounts
WHERE esDocument.country IN ('US', 'CA', 'GB')
