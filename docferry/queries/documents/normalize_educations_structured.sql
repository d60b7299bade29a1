SELECT record_id,
       [{degree: coalesce(e.degree, ''), field: coalesce(e.field, ''),
         school: coalesce(e.school, '')}
        FOR e IN coalesce(esDocument.allAttrs.educations, [])] AS educations
FROM accounts
