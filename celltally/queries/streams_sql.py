"""DuckDB SQL that reproduces the final output of the `streams` queries."""

from celltally.queries.common_sql import (
    TOTAL_BYTES,
    CHECKED_LINES,
    FACT_ROW,
    FACTS,
    TOTAL_MESSAGES,
    METRICS,
    RESOLVED_LINES,
    TOTAL_SECONDS,
    STAR,
    DISTINCT_SUBSCRIBERS,
    DISTINCT_TOWERS,
    VOLUMES_GB,
    VOLUMES_MB,
)
from celltally.queries.loading_sql import FULL_LOAD_CTES

STREAM_USAGE_INGEST = f"""
WITH {RESOLVED_LINES}
SELECT run_start, {FACT_ROW} FROM resolved WHERE is_valid AND NOT unresolved
QUALIFY row_number() OVER (PARTITION BY run_start, lower(event_id) ORDER BY raw_record) = 1"""

# When lines share an event ID but differ in content, deduplication may keep any one of them.
DEDUPE_CANDIDATES = f"""
WITH {CHECKED_LINES}
SELECT DISTINCT lower(event_id) AS event_id, subscriber_id, cell_tower_id, event_ts, event_type,
    {METRICS}
FROM checked WHERE is_valid"""

STREAM_INTERVAL_QUALITY = f"""
WITH {CHECKED_LINES}
SELECT run_start, count(*) AS raw_rows, count(*) FILTER (is_valid) AS valid_rows,
    raw_rows - valid_rows AS quarantine_rows,
    count(*) FILTER (time_bucket(INTERVAL 10 MINUTE, event_ts) != run_start) AS outside_rows,
    count(*) FILTER (is_malformed) AS malformed_rows,
    quarantine_rows / raw_rows AS quarantine_rate, quarantine_rows * 20 >= raw_rows AS over_limit
FROM checked GROUP BY run_start"""

STREAM_TEN_MINUTE_COUNTS = f"""
WITH {FACTS}
SELECT run_start AS window_start, run_start + INTERVAL 10 MINUTE AS window_end, event_type,
    count(*) AS event_count, {TOTAL_BYTES}::BIGINT AS total_bytes, {TOTAL_SECONDS}::BIGINT AS voice_seconds,
    {TOTAL_MESSAGES} AS sms_messages
FROM facts GROUP BY run_start, event_type"""

STREAM_REGION_KPIS = f"""
WITH {STAR}
SELECT hour_utc, region, count(*) AS event_count, {VOLUMES_MB}, {DISTINCT_TOWERS} AS active_towers,
    {DISTINCT_SUBSCRIBERS} AS unique_subscribers
FROM usage GROUP BY hour_utc, region"""

STREAM_KPI_ALERTS = f"""
WITH {FACTS},
figures AS (
    UNPIVOT (
        SELECT run_start, count(*) AS total_events, {VOLUMES_GB}, {DISTINCT_TOWERS} AS active_towers
        FROM facts GROUP BY run_start
    ) ON COLUMNS(* EXCLUDE (run_start)) INTO NAME metric VALUE observed
),
checks AS (
    SELECT *, if(comparator = '>', observed > threshold, observed < threshold) AS holds
    FROM figures JOIN alert_rules USING (metric)
)
SELECT rule_id, run_start, observed FROM checks
QUALIFY holds AND (lag(holds) OVER (PARTITION BY rule_id ORDER BY run_start)) IS NOT TRUE"""

STREAM_WAREHOUSE_TRAFFIC = f"""
WITH {FULL_LOAD_CTES}
SELECT date_trunc('hour', event_ts) AS hour_utc, region, event_type, count(*) AS event_count,
    {TOTAL_BYTES}::BIGINT AS total_bytes, {TOTAL_SECONDS}::BIGINT AS voice_seconds, {TOTAL_MESSAGES} AS sms_messages,
    {DISTINCT_TOWERS} AS active_towers
FROM after JOIN dim_tower USING (tower_key) GROUP BY 1, 2, 3"""
