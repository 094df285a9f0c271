"""DuckDB SQL for the service areas and the exact values that `estimates` approximates."""

from celltally.queries.common_sql import (
    TOTAL_BYTES,
    TOTAL_MESSAGES,
    TOTAL_SECONDS,
    STAR,
    DISTINCT_SUBSCRIBERS,
)

TOWER_SERVICE_AREAS = f"""
WITH RECURSIVE {STAR},
steps AS (
    SELECT cell_tower_id AS here, lag(cell_tower_id) OVER timeline AS there,
        event_ts - lag(event_ts) OVER timeline AS gap
    FROM usage WINDOW timeline AS (PARTITION BY subscriber_key ORDER BY event_ts, event_id)
),
moves AS (SELECT here, there FROM steps WHERE here != there AND gap <= INTERVAL 3600 SECOND),
best AS (
    SELECT here AS cell_tower_id, there AS main_neighbor, count(*) AS shared
    FROM (FROM moves UNION ALL SELECT there, here FROM moves) GROUP BY here, there
    QUALIFY row_number() OVER (PARTITION BY here ORDER BY shared DESC, there) = 1
),
links(a, b) AS (
    SELECT cell_tower_id, main_neighbor FROM best
    UNION ALL SELECT main_neighbor, cell_tower_id FROM best
),
reach(cell_tower_id, member) AS (
    SELECT cell_tower_id, cell_tower_id FROM dim_tower
    UNION SELECT cell_tower_id, b FROM reach JOIN links ON a = member
)
SELECT cell_tower_id, main_neighbor, coalesce(shared, 0) AS neighbor_moves, min(member) AS area_id,
    count(*) AS area_towers
FROM reach LEFT JOIN best USING (cell_tower_id) GROUP BY ALL"""

EXACT_TOWER_SUBSCRIBERS = f"""
WITH {STAR}
SELECT cell_tower_id, date_trunc('week', event_ts)::DATE AS week_start, count(*) AS event_count,
    {DISTINCT_SUBSCRIBERS} AS subscribers
FROM usage GROUP BY ALL"""

EXACT_PERIOD_SUBSCRIBERS = f"""
WITH {STAR},
periods AS (
    SELECT *, date_trunc(grain, event_ts)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM usage)
)
SELECT grain, period_start, coalesce(region, 'All') AS region, count(*) AS event_count,
    {DISTINCT_SUBSCRIBERS} AS subscribers
FROM periods GROUP BY grain, period_start, ROLLUP (region)"""

EXACT_SUBSCRIBER_SHARES = f"""
WITH {STAR}
SELECT region, subscriber_id, count(*) AS events,
    (sum(count(*)) OVER (PARTITION BY region))::BIGINT AS region_events
FROM usage GROUP BY region, subscriber_id"""

EXACT_EVENT_SIZES = f"""
WITH {STAR}
SELECT plan_type, event_type, list_sort(list(CASE event_type
    WHEN 'voice' THEN coalesce(duration_sec, 0) WHEN 'sms' THEN coalesce(sms_count, 0)
    ELSE coalesce(bytes_up, 0) + coalesce(bytes_down, 0) END)) AS sizes
FROM usage GROUP BY ALL"""

FORECAST_ACTUALS = f"""
WITH {STAR},
grid AS (
    SELECT region, count(*) / 504 AS baseline_events,
        unnest(range(TIMESTAMP '2024-02-23', TIMESTAMP '2024-03-01', INTERVAL 1 HOUR)) AS hour_utc
    FROM usage WHERE event_date BETWEEN DATE '2024-02-02' AND DATE '2024-02-22' GROUP BY region
)
SELECT region, hour_utc, count(event_id) AS actual_events, baseline_events
FROM grid LEFT JOIN usage USING (region, hour_utc) GROUP BY ALL"""

SEGMENT_VOLUMES = f"""
WITH {STAR}
SELECT subscriber_id, {TOTAL_BYTES} / 1048576 AS data_mb, {TOTAL_SECONDS} / 60 AS voice_minutes,
    {TOTAL_MESSAGES} AS sms_messages
FROM usage GROUP BY subscriber_id"""

HELD_OUT_SUBSCRIBERS = """
SELECT subscriber_id, is_active, count(event_id) AS event_count
FROM dim_subscriber LEFT JOIN fact_usage_events USING (subscriber_key)
WHERE subscriber_id[-1] IN ('0', '1', '2') GROUP BY ALL"""
