SELECT record_id, accountId AS account_id,
       state, country
FROM accounts
WHERE state IN ('PUBLIC', 'LIMITED') AND country IN ('US', 'CA', 'GB')
