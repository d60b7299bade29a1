WITH documents AS (
    SELECT record_id, esDocument,
           coalesce(esDocument.allJobDescs, []) AS descs,
           coalesce(esDocument.allNormalizedJobTitles, []) AS titles,
           coalesce(esDocument.anycompany, []) AS companies,
           len(descs) = len(titles) AND len(descs) > 0 AS paired
    FROM accounts
    WHERE esDocument IS NOT NULL
)
SELECT record_id, esDocument.accountId AS accountId,
       [{jobDescription: if(paired, descs[n], ''), jobTitle: if(paired, titles[n], ''),
         company: if(paired AND len(companies) <> len(descs), '', companies[n])}
        FOR n IN generate_series(1, if(paired, len(descs), len(companies)))] AS experiences,
       coalesce(esDocument.summary, '') AS summary,
       coalesce(esDocument.additionalInfo, '') AS additionalInfo,
       [{label: coalesce(s.label, ''), monthsOfExperience: coalesce(s.monthsOfExperience, 0)}
        FOR s IN coalesce(esDocument.allAttrs.skills, [])] AS skills,
       [{degreeName: coalesce(e.label, ''), schoolName: coalesce(e.schoolName, ''),
         fieldOfStudy: coalesce(e.fieldOfStudy, '')}
        FOR e IN coalesce(esDocument.allAttrs.educations, [])] AS educations,
       [coalesce(o.label, '') FOR o IN coalesce(esDocument.allAttrs.occupations, [])]
           AS occupationNames,
       [coalesce(c.label, '') FOR c IN coalesce(esDocument.allAttrs.certifications, [])]
           AS certificationsTitles
FROM documents
