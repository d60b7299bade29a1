SELECT record_id,
       coalesce(esDocument.summary, '') AS summary,
       coalesce(esDocument.additionalInfo, '') AS additional_info
FROM accounts
