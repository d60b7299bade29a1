SELECT (SELECT count(*) FROM accounts) AS records_read,
       count(*) AS records_selected,
       count(DISTINCT accountId) AS accounts_selected
FROM accounts
WHERE esDocument.state IN ('PUBLIC', 'LIMITED') AND esDocument.country IN ('US', 'CA', 'GB')
  AND (esDocument.lastModified >= 1704067200000 OR esDocument.jsLastAppliedDate >= 1704067200000)
  AND (esDocument.lastModified < 1727740800000 OR esDocument.jsLastAppliedDate < 1727740800000)
