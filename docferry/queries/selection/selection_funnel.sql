WITH fates AS (
    SELECT esDocument.country AS country,
           [esDocument.lastModified, esDocument.jsLastAppliedDate] AS dates,
           CASE WHEN (esDocument.state IN ('PUBLIC', 'LIMITED')) IS NOT TRUE THEN 'state'
                WHEN (esDocument.country <> 'US') IS NOT TRUE THEN 'country'
                WHEN (list_max(dates) >= 1704067200000) IS NOT TRUE THEN 'from'
                WHEN (list_min(dates) < 1727740800000) IS NOT TRUE THEN 'to'
                ELSE 'selected' END AS fate
    FROM accounts
)
SELECT country, count(*) AS n_records,
       count(*) FILTER (fate = 'state') AS dropped_state,
       count(*) FILTER (fate = 'country') AS dropped_country,
       count(*) FILTER (fate = 'from') AS dropped_from,
       count(*) FILTER (fate = 'to') AS dropped_to,
       count(*) FILTER (fate = 'selected') AS selected
FROM fates
GROUP BY country
