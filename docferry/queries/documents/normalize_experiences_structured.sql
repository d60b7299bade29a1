SELECT record_id, (n - 1)::INT AS position,
       coalesce(entry.title, '') AS title,
       coalesce(entry.company, '') AS company,
       coalesce(entry.description, '') AS description,
       entry.startDate AS start_date,
       entry.endDate AS end_date,
       coalesce(entry.isCurrent, false) AS is_current
FROM accounts, unnest(esDocument.allAttrs.experiences) WITH ORDINALITY AS entries(entry, n)
