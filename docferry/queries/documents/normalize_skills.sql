SELECT record_id, (n - 1)::INT AS position,
       coalesce(entry.label, '') AS label,
       coalesce(entry.monthsOfExperience, 0) AS months
FROM accounts, unnest(esDocument.allAttrs.skills) WITH ORDINALITY AS entries(entry, n)
