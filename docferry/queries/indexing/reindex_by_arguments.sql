WITH valid AS (
    SELECT run_id, mode, countries, string_split(states, ',') AS state_list,
           string_split(countries, ',') AS country_list,
           try_cast(from_date AS BIGINT) AS lo, try_cast(to_date AS BIGINT) AS hi
    FROM reindex_runs
    WHERE mode IN ('default', 'dry', 'fragile')
      AND list_bool_and([regexp_full_match(number, '[0-9]{1,18}')
                         FOR number IN [from_date, to_date, batch_size, model_batch_size]])
      AND least(try_cast(batch_size AS BIGINT), try_cast(model_batch_size AS BIGINT)) > 0
),
per_key AS (
    SELECT run_id, if(mode = 'fragile', esDocument.accountId, accountId) AS key, count(*) AS n,
           count(*) - if(key IS NULL, 0, count(*) FILTER (version >= 0)) AS n_failed,
           if(key IS NULL, NULL, max(version) FILTER (version >= 0)) AS highest
    FROM valid JOIN accounts ON list_contains(state_list, esDocument.state)
    WHERE CASE WHEN countries = 'all' THEN true
               WHEN list_contains(country_list, 'ROW') THEN esDocument.country <> 'US'
               ELSE list_contains(country_list, esDocument.country) END
      AND (lo IS NULL OR greatest(esDocument.lastModified, esDocument.jsLastAppliedDate) >= lo)
      AND (hi IS NULL OR least(esDocument.lastModified, esDocument.jsLastAppliedDate) < hi)
    GROUP BY run_id, key
),
totals AS (
    SELECT run_id, coalesce(sum(n), 0)::BIGINT AS n, coalesce(sum(n_failed), 0)::BIGINT AS n_failed,
           count(highest) FILTER (_id IS NULL OR highest > version) AS n_indexed
    FROM valid LEFT JOIN per_key USING (run_id) LEFT JOIN resume_index ON _id = key
    GROUP BY run_id
)
SELECT run_id,
       CASE WHEN n IS NULL THEN 'rejected'
            WHEN mode = 'dry' THEN 'dry'
            WHEN mode = 'fragile' AND n_indexed < n THEN 'aborted'
            ELSE 'done' END AS result,
       n AS selected,
       if(result IN ('dry', 'aborted'), 0, n_indexed) AS docs_indexed,
       if(result = 'dry', 0, n - n_indexed - n_failed) AS version_conflicts,
       if(result = 'dry', 0, n_failed) AS docs_failed
FROM reindex_runs LEFT JOIN totals USING (run_id)
