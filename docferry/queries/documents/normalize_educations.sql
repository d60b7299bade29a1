SELECT record_id, (n - 1)::INT AS position,
       coalesce(entry.label, '') AS degree_name,
       coalesce(entry.schoolName, '') AS school_name,
       coalesce(entry.fieldOfStudy, '') AS field_of_study,
       coalesce(entry.degree, '') AS degree,
       coalesce(entry.field, '') AS field,
       coalesce(entry.school, '') AS school
FROM accounts, unnest(esDocument.allAttrs.educations) WITH ORDINALITY AS entries(entry, n)
