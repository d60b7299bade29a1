SELECT record_id, accountId AS account_id,
       esDocument.lastModified AS last_modified, esDocument.jsLastAppliedDate AS last_applied,
       coalesce(least(last_modified, last_applied) < 1704067200000
                AND greatest(last_modified, last_applied) >= 1727740800000, false) AS straddles
FROM accounts
WHERE greatest(last_modified, last_applied) >= 1704067200000
  AND least(last_modified, last_applied) < 1727740800000
