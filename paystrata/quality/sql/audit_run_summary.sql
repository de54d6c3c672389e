WITH events AS (
    SELECT *, count(*) FILTER (succeeded) OVER (PARTITION BY job_name, layer ORDER BY audit_timestamp, succeeded)
              AS successes_so_far,
           count(*) FILTER (succeeded) OVER (PARTITION BY job_name, layer) AS all_successes
    FROM (SELECT DISTINCT *, status = 'SUCCESS' AS succeeded FROM run_audit)
), streaks AS (
    SELECT *, count(*) FILTER (NOT succeeded) OVER (PARTITION BY job_name, layer, successes_so_far) AS streak
    FROM events
)
SELECT job_name, layer, count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
       coalesce(sum(records_processed) FILTER (succeeded), 0)::BIGINT AS records_processed,
       max(audit_timestamp) FILTER (succeeded) AS last_success, max(streak) AS longest_failure_streak,
       count(*) FILTER (NOT succeeded AND successes_so_far = all_successes) AS open_failures
FROM streaks
GROUP BY ALL
