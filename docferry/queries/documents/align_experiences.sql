WITH lists AS (
    SELECT record_id,
           coalesce(esDocument.allJobDescs, []) AS descs,
           coalesce(esDocument.allNormalizedJobTitles, []) AS titles,
           coalesce(esDocument.anycompany, []) AS companies,
           len(descs) = len(titles) AND len(descs) > 0 AS paired
    FROM accounts
)
SELECT record_id, (n - 1)::INT AS position,
       if(paired, descs[n], '') AS job_description,
       if(paired, titles[n], '') AS job_title,
       if(paired AND len(companies) <> len(descs), '', companies[n]) AS company
FROM lists, unnest(generate_series(1, if(paired, len(descs), len(companies)))) AS positions(n)
