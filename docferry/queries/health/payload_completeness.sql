WITH documents AS (
    SELECT esDocument.*,
           coalesce(esDocument.allJobDescs, []) AS descs,
           coalesce(esDocument.allNormalizedJobTitles, []) AS titles,
           coalesce(esDocument.anycompany, []) AS companies
    FROM accounts
    WHERE esDocument IS NOT NULL
)
SELECT country, count(*) AS n_docs,
       count(*) FILTER (coalesce(summary, '') = '') AS no_summary,
       count(*) FILTER (coalesce(additionalInfo, '') = '') AS no_additional_info,
       count(*) FILTER (coalesce(len(allAttrs.skills), 0) = 0) AS no_skills,
       count(*) FILTER (coalesce(len(allAttrs.educations), 0) = 0) AS no_educations,
       count(*) FILTER (coalesce(len(allAttrs.occupations), 0) = 0) AS no_occupations,
       count(*) FILTER (coalesce(len(allAttrs.certifications), 0) = 0) AS no_certifications,
       count(*) FILTER (len(companies) = 0 AND (len(descs) <> len(titles) OR len(descs) = 0))
           AS no_experiences
FROM documents
GROUP BY country
