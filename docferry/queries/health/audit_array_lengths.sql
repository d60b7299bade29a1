SELECT record_id, esDocument.accountId AS account_id,
       coalesce(len(esDocument.allJobDescs), 0)::INT AS n_descs,
       coalesce(len(esDocument.allNormalizedJobTitles), 0)::INT AS n_titles,
       coalesce(len(esDocument.anycompany), 0)::INT AS n_companies
FROM accounts
WHERE n_descs <> n_titles
