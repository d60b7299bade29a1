SELECT record_id, accountId AS account_id,
       lastModifiedDate AS last_modified_date
FROM accounts
WHERE lastModifiedDate BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-10-01'
