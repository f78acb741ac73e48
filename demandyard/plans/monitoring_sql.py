"""DuckDB SQL equivalents of the job monitoring queries."""

_MONITORED_JOBS = "(SELECT * FROM etl_jobs WHERE starts_with(job_name, 'ETL') AND length(job_name) > 3)"
_NEWEST_FIRST = "ORDER BY run_date DESC, run_time DESC, instance_id DESC"
_NOW = "TIMESTAMP '2025-06-16 03:00:00'"

MONITORED_HISTORY = f"""(
    SELECT *,
        CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry' WHEN 3 THEN 'Cancelled'
            ELSE 'Unknown' END AS status,
        CASE WHEN run_date BETWEEN 10000000 AND 99999999 AND run_time BETWEEN 0 AND 235959 AND run_time % 100 < 60
            THEN try_strptime(printf('%d %06d', run_date, run_time), '%Y%m%d %H%M%S') END AS started_at
    FROM job_history JOIN {_MONITORED_JOBS} USING (job_id))"""

DECODE_RUN_HISTORY = f"""
    SELECT instance_id, job_name, step_id, step_name, status, started_at, duration_seconds, message
    FROM {MONITORED_HISTORY}"""

JOB_LAST_STATUS = f"""
    SELECT j.job_name, j.description, j.enabled, coalesce(status, 'Never Run') AS last_run_status,
        started_at AS last_run_time, date_diff('second', started_at, {_NOW}) AS seconds_since_last_run
    FROM {_MONITORED_JOBS} j
    LEFT JOIN (
        SELECT * FROM {MONITORED_HISTORY} WHERE step_id = 0
        QUALIFY row_number() OVER (PARTITION BY job_id {_NEWEST_FIRST}) = 1) USING (job_id)"""

JOB_RECENT_HISTORY = f"{DECODE_RUN_HISTORY} {_NEWEST_FIRST} LIMIT 20"

JOBS_RUNNING = f"""
    SELECT job_name, session_id, run_requested_date,
        date_diff('microsecond', start_execution_date, {_NOW}) // 1000000 AS seconds_running
    FROM job_activity JOIN {_MONITORED_JOBS} USING (job_id)
    WHERE run_requested_date IS NOT NULL AND stop_execution_date IS NULL"""

JOB_SUCCESS_RATE = f"""
    SELECT job_name, count(*) FILTER (run_status = 1) AS successful_runs,
        count(*) FILTER (run_status = 0) AS failed_runs, count(instance_id) AS total_runs,
        (coalesce(floor(10000 * successful_runs / nullif(total_runs, 0) + 0.5), 0)::INT * 0.01)::DECIMAL(5,2)
            AS success_rate_percent
    FROM {_MONITORED_JOBS} j LEFT JOIN job_history h ON j.job_id = h.job_id AND step_id = 0
    GROUP BY j.job_id, job_name"""

_FAILURES = f"""
    SELECT instance_id, job_name, step_name, started_at, message AS error_message
    FROM {MONITORED_HISTORY}
    WHERE run_status = 0"""

JOB_RECENT_FAILURES = f"{_FAILURES} {_NEWEST_FIRST} LIMIT 10"

JOB_FAILURES_LAST_DAY = f"{_FAILURES} AND run_date >= 20250615 {_NEWEST_FIRST} LIMIT 10"

JOB_STEP_DURATIONS = f"""
    SELECT job_name, step_name, count(*) AS run_count,
        (sum(duration_seconds) // count(duration_seconds))::BIGINT AS avg_duration_seconds,
        min(duration_seconds) AS min_duration_seconds, max(duration_seconds) AS max_duration_seconds
    FROM {MONITORED_HISTORY}
    WHERE step_id > 0
    GROUP BY ALL"""
