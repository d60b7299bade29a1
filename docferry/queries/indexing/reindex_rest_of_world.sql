SELECT accountId AS account_id, version, esDocument.state AS state, esDocument.country AS country,
       esDocument.lastModified AS last_modified, esDocument.jsLastAppliedDate AS last_applied,
       esDocument.summary AS summary
FROM accounts
WHERE esDocument.state IN ('PUBLIC', 'LIMITED') AND esDocument.country <> 'US'
  AND (esDocument.lastModified >= 1704067200000 OR esDocument.jsLastAppliedDate >= 1704067200000)
  AND (esDocument.lastModified < 1727740800000 OR esDocument.jsLastAppliedDate < 1727740800000)
  AND accountId IS NOT NULL AND version >= 0
QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY version DESC, record_id) = 1
