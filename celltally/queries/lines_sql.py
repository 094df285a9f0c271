"""DuckDB SQL equivalents of the queries in `lines`."""

from celltally.queries.common_sql import (
    CHECKED_LINES,
    FACT_ROW,
    FACTS,
    METRICS,
    PARSED_LINES,
    RESOLVED_LINES,
    SCHEDULE,
    STAR,
    to_utc,
)

RAW_LINE_PARSE = f"""
WITH {PARSED_LINES}
SELECT run_start, raw_record, is_malformed, event_id, subscriber_id, event_type, cell_tower_id,
    event_ts, {METRICS}
FROM parsed"""

USAGE_LINE_VALIDATION = f"""
WITH {CHECKED_LINES}
SELECT run_start, raw_record, invalid_reasons, is_valid FROM checked"""

VALID_USAGE_EVENTS = f"""
WITH {CHECKED_LINES}
SELECT run_start, event_id, subscriber_id, cell_tower_id, event_ts, event_type, {METRICS}
FROM checked WHERE is_valid"""

QUARANTINE_REASON_COUNTS = f"""
WITH {CHECKED_LINES},
reasons AS (
    SELECT run_start::DATE AS log_date, unnest(invalid_reasons) AS reason,
        len(invalid_reasons) = 1 AS sole
    FROM checked
)
SELECT log_date, reason, count(*) AS line_count, count(*) FILTER (sole) AS sole_reason_count,
    count(*) / (SELECT count(*) FROM checked WHERE run_start::DATE = log_date) AS share_of_lines
FROM reasons GROUP BY log_date, reason"""

LATE_LINE_REPORT = f"""
WITH {CHECKED_LINES}
SELECT run_start, time_bucket(INTERVAL 10 MINUTE, event_ts) AS event_interval,
    date_diff('minute', event_interval, run_start) // 10 AS intervals_late,
    count(*) AS line_count, count(*) FILTER (len(invalid_reasons) = 1) AS otherwise_valid
FROM checked WHERE list_contains(invalid_reasons, 'event_ts_outside_run_interval')
GROUP BY run_start, event_interval"""

MISSING_INTERVALS = f"""
WITH {SCHEDULE}
SELECT run_start,
    strftime(run_start, 'raw/usage_logs/date=%Y-%m-%d/hour=%H/minute=%M/') AS raw_prefix
FROM schedule WHERE run_start NOT IN (SELECT {to_utc("run_start")} FROM usage_log_lines)"""

USAGE_KEY_RESOLUTION = (
    f"WITH {RESOLVED_LINES} SELECT {FACT_ROW} FROM resolved WHERE is_valid"
)

DIMENSION_MISS_COUNTS = f"""
WITH {RESOLVED_LINES}
SELECT run_start, count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (is_valid AND subscriber_key IS NULL) AS subscriber_misses,
    count(*) FILTER (is_valid AND tower_key IS NULL) AS tower_misses,
    count(*) FILTER (is_valid AND date_key IS NULL) AS date_misses,
    subscriber_misses + tower_misses + date_misses > 0 AS blocks_load
FROM resolved GROUP BY run_start"""

UNRESOLVED_USAGE_EVENTS = f"""
WITH {RESOLVED_LINES}
SELECT run_start, event_id, subscriber_id, cell_tower_id, event_ts,
    if(subscriber_key IS NULL, ['subscriber'], []) || if(tower_key IS NULL, ['tower'], [])
        || if(date_key IS NULL, ['date'], []) AS missing_dimensions
FROM resolved WHERE unresolved"""

CONTESTED_EVENT_IDS = f"""
WITH {CHECKED_LINES}, {FACTS},
ids AS (
    SELECT lower(event_id) AS id, count(*) AS line_count,
        min(run_start) AS earliest, max(run_start) AS latest
    FROM checked WHERE is_valid GROUP BY 1
)
SELECT id AS event_id, line_count, count(run_start) AS stored_count,
    min(least(earliest, run_start)) AS first_interval,
    max(greatest(latest, run_start)) AS last_interval
FROM ids LEFT JOIN facts ON id = lower(facts.event_id)
GROUP BY id, line_count HAVING line_count > 1 OR bool_or(run_start != earliest)"""

INTERVAL_QUALITY_GATE = f"""
WITH {CHECKED_LINES}, {FACTS},
landed AS (
    SELECT run_start,
        coalesce(count(*) FILTER (NOT is_valid) / nullif(count(*) FILTER (has_text), 0), 1) AS rate
    FROM checked GROUP BY run_start
),
figures AS (
    SELECT run_start, rate, count(event_id) AS stored,
        count(event_id) FILTER (subscriber_key + tower_key + date_key IS NULL) AS keyless
    FROM landed LEFT JOIN facts USING (run_start) GROUP BY ALL
),
checks(run_start, check_name, observed, passed) AS (
    SELECT run_start, 'has_facts', stored::DOUBLE, stored > 0 FROM figures
    UNION ALL SELECT run_start, 'no_null_keys', keyless, keyless = 0 FROM figures
    UNION ALL SELECT run_start, 'quarantine_rate', rate, rate < 0.05 FROM figures
)
SELECT *, bool_and(passed) OVER (PARTITION BY run_start) AS interval_passed FROM checks"""

FACT_CONSTRAINT_AUDIT = f"""
WITH {RESOLVED_LINES}, {FACTS},
candidates AS (
    SELECT {FACT_ROW} FROM resolved WHERE is_valid
    UNION ALL SELECT {FACT_ROW} FROM facts ANTI JOIN resolved USING (run_start)
),
found(constraint_name, violations) AS (
    SELECT 'event_id_unique', count(*) FROM candidates
    WHERE event_id IN (SELECT event_id FROM candidates GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'subscriber_known', count(*)
    FROM candidates ANTI JOIN dim_subscriber USING (subscriber_key)
    UNION ALL SELECT 'tower_known', count(*) FROM candidates ANTI JOIN dim_tower USING (tower_key)
    UNION ALL SELECT 'date_known', count(*) FROM candidates ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'required_not_null', count(*) FROM candidates
    WHERE event_id IS NULL OR event_ts IS NULL OR event_type IS NULL
)
SELECT constraint_name, (SELECT count(*) FROM candidates) AS rows_checked, violations,
    violations = 0 AS passed
FROM found"""

FACT_METRICS_RECONCILIATION = f"""
WITH {STAR}
SELECT run_start, 'not_recorded' AS finding, count(*) AS stored_facts,
    NULL::BIGINT AS recorded_facts
FROM facts ANTI JOIN runs USING (run_start)
WHERE run_start >= (SELECT min(run_start) FROM runs) GROUP BY run_start
UNION ALL
SELECT run_start, 'facts_missing', 0, fact_rows FROM runs ANTI JOIN facts USING (run_start)"""
