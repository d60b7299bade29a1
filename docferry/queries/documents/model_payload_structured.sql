SELECT record_id, esDocument.accountId AS accountId,
       [{title: coalesce(j.title, ''), company: coalesce(j.company, ''),
         description: coalesce(j.description, ''), startDate: j.startDate, endDate: j.endDate,
         isCurrent: coalesce(j.isCurrent, false)}
        FOR j IN coalesce(esDocument.allAttrs.experiences, [])] AS experiences,
       coalesce(esDocument.summary, '') AS summary,
       coalesce(esDocument.additionalInfo, '') AS additionalInfo,
       [{label: coalesce(s.label, ''), monthsOfExperience: coalesce(s.monthsOfExperience, 0)}
        FOR s IN coalesce(esDocument.allAttrs.skills, [])] AS skills,
       [{degree: coalesce(e.degree, ''), field: coalesce(e.field, ''),
         school: coalesce(e.school, '')}
        FOR e IN coalesce(esDocument.allAttrs.educations, [])] AS educations,
       [coalesce(o.label, '') FOR o IN coalesce(esDocument.allAttrs.occupations, [])]
           AS occupationNames,
       [coalesce(c.label, '') FOR c IN coalesce(esDocument.allAttrs.certifications, [])]
           AS certificationsTitles
FROM accounts
WHERE esDocument IS NOT NULL
