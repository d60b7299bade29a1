WITH totals AS (
    SELECT count(*) AS n,
           count(accountId) FILTER (accounts.version >= 0) AS n_valid,
           count(DISTINCT accountId) FILTER (accounts.version >= 0 AND _id IS NULL) AS n_new,
           count(DISTINCT accountId)
               FILTER (accounts.version >= 0 AND accounts.version > resume_index.version) AS n_newer
    FROM accounts LEFT JOIN resume_index ON _id = accountId
    WHERE esDocument.state IN ('PUBLIC', 'LIMITED')
)
SELECT pass_no, if(pass_no = 1, n_new + n_newer, 0) AS docs_indexed,
       n_valid - docs_indexed AS version_conflicts, n - n_valid AS docs_failed,
       (SELECT count(*) FROM resume_index) + n_new AS index_size
FROM totals, (VALUES (1), (2)) AS passes(pass_no)
