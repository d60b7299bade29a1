SELECT run_id, time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start, count(*) AS n_tries,
       count(*) FILTER (status BETWEEN 200 AND 299) AS n_indexed,
       count(*) FILTER (status = 409) AS n_conflicts,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER ((status BETWEEN 200 AND 299 OR status IN (409, 429)) IS NOT TRUE)
           AS n_errors,
       count(*) FILTER (attempt > 1) AS n_retries
FROM (SELECT DISTINCT * FROM write_results)
GROUP BY run_id, window_start
