-- Per (process, step): attempts, successes, failures, and the outcome of the row with the largest process id.
WITH log AS (
    SELECT *,
        CASE lower(trim(execution_status)) WHEN 'succeeded' THEN 'Succeeded' WHEN 'failed' THEN 'Failed'
             ELSE trim(execution_status) END AS status
    FROM process_log
)
SELECT
    process_name,
    execution_step,
    count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE status = 'Succeeded')::BIGINT AS succeeded,
    count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed,
    arg_max(status, process_id) AS last_status,
    (max_by({'ts': execution_end_ts}, process_id)).ts AS last_end_ts
FROM log
GROUP BY process_name, execution_step
