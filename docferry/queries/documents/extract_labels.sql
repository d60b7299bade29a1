SELECT record_id, 'occupationNames' AS list_name, (n - 1)::INT AS position,
       coalesce(entry.label, '') AS label
FROM accounts, unnest(esDocument.allAttrs.occupations) WITH ORDINALITY AS entries(entry, n)
UNION ALL
SELECT record_id, 'certificationsTitles', (n - 1)::INT, coalesce(entry.label, '')
FROM accounts, unnest(esDocument.allAttrs.certifications) WITH ORDINALITY AS entries(entry, n)
