"""DuckDB SQL equivalents of the `loading` queries."""

from celltally.queries.common_sql import (
    TOTAL_BYTES,
    CHECKED_LINES,
    FACT_ROW,
    PARSED_LINES,
    RESOLVED_LINES,
    SCHEDULE,
    STAR,
    DISTINCT_SUBSCRIBERS,
    DISTINCT_TOWERS,
    VOLUMES_GB,
    build_validation_sql,
    to_utc,
)


def _load_pass_sql(facts: str, suffix: str = "") -> str:
    """Build the CTEs for one load of `batch` into `facts`.

    `verdicts` holds each interval's row counts and load status; `after` holds the resulting facts.
    """
    return f"""
clashes{suffix} AS (
    SELECT run_start FROM batch WHERE is_valid
    QUALIFY count(*) OVER (PARTITION BY lower(event_id)) > 1
    UNION
    SELECT batch.run_start FROM batch JOIN {facts} f ON lower(batch.event_id) = lower(f.event_id)
    WHERE is_valid AND batch.run_start != f.run_start
),
verdicts{suffix} AS (
    SELECT run_start, count(*) AS lines, count(*) FILTER (has_text) AS texts,
        count(*) FILTER (is_valid) AS good, count(*) FILTER (NOT is_valid) AS bad,
        CASE WHEN bool_or(unresolved) THEN 'dimension_miss'
             WHEN run_start IN (FROM clashes{suffix}) THEN 'duplicate_id'
             ELSE 'loaded' END AS status
    FROM batch GROUP BY run_start
),
loaded{suffix} AS (SELECT run_start FROM verdicts{suffix} WHERE status = 'loaded'),
after{suffix} AS (
    SELECT run_start, {FACT_ROW} FROM {facts} ANTI JOIN loaded{suffix} USING (run_start)
    UNION ALL
    SELECT run_start, {FACT_ROW} FROM batch SEMI JOIN loaded{suffix} USING (run_start)
    WHERE is_valid
)"""


def _load_sql(predicate: str) -> str:
    return f"""{RESOLVED_LINES}, {STAR}, {SCHEDULE},
batch AS (SELECT * FROM resolved WHERE {predicate}),{_load_pass_sql("facts")}"""


FULL_LOAD_CTES = _load_sql("true")
_SCHEDULED_LOAD_CTES = _load_sql("run_start IN (FROM schedule)")

RAW_LOG_LANDING = f"""
SELECT strftime(run_start, '%Y-%m-%d') AS log_date, strftime(run_start, '%H') AS log_hour,
    strftime(run_start, '%M') AS log_minute, run_start, raw_record
FROM (SELECT {to_utc("run_start")} AS run_start, raw_record FROM usage_log_lines)"""

QUARANTINE_WRITE = f"""
WITH {CHECKED_LINES}
SELECT strftime(run_start, '%Y-%m-%dT%H:%M:%SZ') AS run_start_utc, raw_record, invalid_reasons
FROM checked WHERE NOT is_valid"""

INTERVAL_LINE_COUNTS = f"""
WITH {CHECKED_LINES}
SELECT run_start, count(*) AS landed_rows, count(*) FILTER (has_text) AS raw_rows,
    count(*) FILTER (NOT is_valid) AS quarantine_rows
FROM checked GROUP BY run_start"""

HOURLY_FILE_RESPLIT = f"""
WITH {PARSED_LINES},
marked AS (
    SELECT *, coalesce(minute(run_start) = 0 AND event_ts >= run_start + INTERVAL 10 MINUTE
        AND event_ts < run_start + INTERVAL 1 HOUR, false) AS moved
    FROM parsed
),
relanded AS (
    SELECT * REPLACE (if(moved, time_bucket(INTERVAL 10 MINUTE, event_ts), run_start) AS run_start)
    FROM marked
),
{build_validation_sql("relanded")}
SELECT run_start, count(*) AS raw_rows, count(*) FILTER (moved) AS moved_in,
    count(*) FILTER (is_valid) AS valid_rows
FROM checked GROUP BY run_start"""

USAGE_INTERVAL_LOAD = f"""
WITH {FULL_LOAD_CTES}
SELECT run_start, lines AS raw_rows, good AS valid_rows, bad AS quarantine_rows,
    bad / lines AS quarantine_rate, status,
    (SELECT count(*) FROM facts WHERE facts.run_start = verdicts.run_start AND status = 'loaded')
        AS deleted_fact_rows,
    if(status = 'loaded', good, 0) AS inserted_fact_rows
FROM verdicts"""

USAGE_FACT_BACKFILL = (
    f"WITH {_SCHEDULED_LOAD_CTES} SELECT * EXCLUDE (run_start) FROM after"
)

SCHEDULED_LOAD_AND_GATE = f"""
WITH {_SCHEDULED_LOAD_CTES},
figures AS (
    SELECT run_start, status, coalesce(texts, 0) AS raw_rows, coalesce(bad, 0) AS quarantine_rows,
        (SELECT count(*) FROM after WHERE after.run_start = schedule.run_start) AS fact_rows,
        coalesce(bad / nullif(texts, 0), 1) AS quarantine_rate
    FROM schedule LEFT JOIN verdicts USING (run_start)
)
SELECT run_start,
    CASE WHEN status IS NULL THEN 'no_input' WHEN status != 'loaded' THEN 'load_failed'
         WHEN fact_rows = 0 THEN 'no_facts' WHEN quarantine_rate >= 0.05 THEN 'rate_too_high'
         ELSE 'passed' END AS outcome,
    raw_rows, quarantine_rows, fact_rows, quarantine_rate
FROM figures"""

USAGE_LOAD_RESTART = f"""
WITH {FULL_LOAD_CTES},{_load_pass_sql("after", "_rerun")},
deleted AS (
    SELECT run_start, count(*) AS n FROM after SEMI JOIN loaded_rerun USING (run_start) GROUP BY 1
)
SELECT run_start, count(event_id) AS fact_rows, count(DISTINCT event_id) AS distinct_ids,
    {TOTAL_BYTES}::BIGINT AS total_bytes, coalesce(max(n), 0) AS rerun_deleted,
    count(event_id) FILTER (status = 'loaded') AS rerun_inserted
FROM after_rerun FULL JOIN verdicts_rerun USING (run_start) LEFT JOIN deleted USING (run_start)
GROUP BY run_start"""

DUPLICATE_ID_REPAIR = f"""
WITH {FULL_LOAD_CTES},
blocked AS (FROM verdicts WHERE status = 'duplicate_id'),
kept AS (
    SELECT min(run_start) AS run_start FROM batch SEMI JOIN blocked USING (run_start)
    WHERE is_valid AND NOT EXISTS (
        FROM after
        WHERE after.event_id = lower(batch.event_id) AND after.run_start != batch.run_start
    )
    GROUP BY lower(event_id)
)
SELECT run_start, good AS valid_rows,
    good - (SELECT count(*) FROM kept WHERE kept.run_start = blocked.run_start) AS set_aside_rows,
    (SELECT count(*) FROM after WHERE after.run_start = blocked.run_start) AS deleted_fact_rows,
    (SELECT count(*) FROM kept WHERE kept.run_start = blocked.run_start) AS inserted_fact_rows
FROM blocked"""

INTERVAL_METRICS_UPSERT = f"""
WITH {FULL_LOAD_CTES},
passing AS (SELECT * FROM verdicts WHERE status = 'loaded' AND good > 0 AND bad * 20 < texts)
SELECT run_start, texts AS raw_rows, bad AS quarantine_rows, bad / texts AS quarantine_rate,
    good AS fact_rows,
    if(run_start IN (SELECT run_start FROM runs), 'updated', 'inserted') AS change_kind
FROM passing
UNION ALL
SELECT run_start, raw_rows, quarantine_rows, quarantine_rate, fact_rows, 'kept'
FROM runs ANTI JOIN passing USING (run_start)"""

RAW_LOGS_TO_DAILY_KPIS = f"""
WITH {FULL_LOAD_CTES}
SELECT event_ts::DATE AS event_date, region, count(*) AS event_count, {VOLUMES_GB},
    {DISTINCT_TOWERS} AS active_towers, {DISTINCT_SUBSCRIBERS} AS unique_subscribers
FROM after JOIN dim_tower USING (tower_key) GROUP BY 1, 2"""
