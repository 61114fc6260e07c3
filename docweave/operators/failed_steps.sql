-- Every failed step of the run log, with its error and the number of lines in its stack text.
SELECT
    process_id, process_name, execution_step, execution_end_ts, error_code, error_state, error_message,
    CASE WHEN error_stack_text IS NULL THEN 0
         ELSE length(error_stack_text) - length(replace(error_stack_text, chr(10), '')) + 1 END::INTEGER AS stack_lines
FROM process_log
WHERE lower(trim(execution_status)) = 'failed'
