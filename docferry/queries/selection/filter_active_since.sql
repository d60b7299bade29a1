SELECT record_id, accountId AS account_id,
       esDocument.lastModified AS last_modified, esDocument.jsLastAppliedDate AS last_applied
FROM accounts
WHERE greatest(last_modified, last_applied) >= epoch_ms(TIMESTAMP '2024-01-01')
