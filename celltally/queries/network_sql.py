"""DuckDB SQL equivalents of the `network` queries."""

from celltally.queries.common_sql import (
    AVERAGES,
    CORE_REGIONS,
    CORE_SERVICES,
    PRECISE_VOLUMES_GB,
    FOCUS_CITIES,
    FOCUS_PLANS,
    GB,
    MB,
    PERIOD,
    STAR,
    DISTINCT_SUBSCRIBERS,
    DISTINCT_TOWERS,
    VOLUMES_GB,
    VOLUMES_MB,
    WIDER_REGIONS,
    divide_half_up,
    rank,
)


def _latest_run_value_sql(column: str, period: str) -> str:
    return f"(SELECT arg_max({column}, run_start) FROM runs WHERE {period})"


def _latest_quality_sql(period: str) -> str:
    return f"""{_latest_run_value_sql("quarantine_rate_pct", period)} AS quarantine_rate_pct,
    {_latest_run_value_sql("raw_rows", period)}::BIGINT AS raw_rows,
    {_latest_run_value_sql("fact_rows", period)}::BIGINT AS fact_rows,
    {_latest_run_value_sql("run_start", period)} AS latest_interval"""


_LOCATION_COLUMNS = "cell_tower_id, region, latitude, longitude"
_TRAFFIC_METRICS = (
    f"count(*) AS total_events, {VOLUMES_GB}, {DISTINCT_TOWERS} AS active_towers"
)

NETWORK_DASHBOARD_REFRESH = f"""
WITH {STAR}
SELECT {_TRAFFIC_METRICS}, {_latest_run_value_sql("quarantine_rate_pct", PERIOD)} AS quarantine_rate_pct
FROM usage WHERE {PERIOD} AND {CORE_SERVICES} AND {CORE_REGIONS}"""

NETWORK_REPORT = f"""
WITH {STAR}
SELECT {_TRAFFIC_METRICS}, {DISTINCT_SUBSCRIBERS} AS subscribers_with_traffic, {_latest_quality_sql(PERIOD)}
FROM usage WHERE {PERIOD} AND {WIDER_REGIONS} AND {FOCUS_PLANS} AND {FOCUS_CITIES}"""

NETWORK_HEADLINE = f"""
WITH {STAR} SELECT {_TRAFFIC_METRICS}, {DISTINCT_SUBSCRIBERS} AS subscribers_with_traffic FROM facts"""

EXECUTIVE_SUMMARY_EXPORT = f"""
WITH {STAR}
SELECT {_TRAFFIC_METRICS}, (SELECT count(*) FROM dim_subscriber WHERE is_active) AS active_subscribers,
    {_latest_quality_sql("true")}, (SELECT count(*) FROM dim_subscriber) AS total_subscribers,
    {AVERAGES}
FROM facts"""

HOURLY_TRAFFIC_BY_TYPE = f"""
WITH {STAR} SELECT hour_utc, event_type, count(*) AS event_count FROM facts GROUP BY ALL"""

DAILY_TRAFFIC_DENSE = f"""
WITH {STAR},
chosen AS (FROM usage WHERE {CORE_SERVICES} AND {CORE_REGIONS}),
grid AS (
    SELECT event_date, unnest(['data', 'voice', 'sms']) AS event_type
    FROM (SELECT DISTINCT event_date FROM chosen)
)
SELECT event_date::TIMESTAMP AS day_utc, event_type, count(event_id) AS event_count
FROM grid LEFT JOIN chosen USING (event_date, event_type) GROUP BY ALL"""

SERVICE_MIX_SHARE = f"""
SELECT event_type, count(*) AS event_count,
    {divide_half_up("100 * count(*)", "SELECT count(*) FROM fact_usage_events", 1)} AS share_pct
FROM fact_usage_events GROUP BY event_type"""

TRAFFIC_HEATMAP = f"""
WITH {STAR},
grid AS (
    SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour_of_day FROM range(168)
)
SELECT day_of_week, hour_of_day, count(event_id) AS event_count,
    event_count / greatest(max(event_count) OVER (), 1) AS intensity
FROM grid LEFT JOIN facts ON isodow(event_ts) = day_of_week AND hour(event_ts) = hour_of_day
GROUP BY day_of_week, hour_of_day"""

REGIONAL_PERFORMANCE = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, region")}, region, count(*) AS event_count, {VOLUMES_GB},
    {DISTINCT_TOWERS} AS active_towers
FROM usage GROUP BY region"""

REGIONS_BY_DATA_VOLUME = f"""
WITH {STAR}
SELECT {rank(f"{GB} DESC, count(*) DESC, region")}, region, count(*) AS event_count,
    {GB} AS data_gb, {DISTINCT_TOWERS} AS active_towers
FROM usage WHERE {PERIOD} AND plan_type IN ('prepaid', 'postpaid') GROUP BY region"""

TOWER_COVERAGE_MAP = f"""
WITH {STAR}
SELECT {_LOCATION_COLUMNS}, count(*) AS event_count, {MB} AS data_mb,
    (longitude - min(longitude) OVER ())
        / greatest(max(longitude) OVER () - min(longitude) OVER (), 0.001) AS x_scaled,
    (latitude - min(latitude) OVER ())
        / greatest(max(latitude) OVER () - min(latitude) OVER (), 0.001) AS y_scaled,
    event_count / max(event_count) OVER () AS intensity
FROM usage GROUP BY {_LOCATION_COLUMNS}"""

TOP_TOWERS = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, cell_tower_id")}, cell_tower_id, region, count(*) AS event_count,
    {VOLUMES_MB}
FROM usage GROUP BY cell_tower_id, region QUALIFY rank_no <= 10"""

TOWER_PERFORMANCE_DETAIL = f"""
WITH {STAR}
SELECT {_LOCATION_COLUMNS}, count(*) AS event_count, {DISTINCT_SUBSCRIBERS} AS unique_subscribers, {PRECISE_VOLUMES_GB},
    min(event_ts) AS first_event_utc, max(event_ts) AS last_event_utc
FROM usage GROUP BY {_LOCATION_COLUMNS}"""

TOWER_REGION_PIVOT = f"""
WITH {STAR}
SELECT cell_tower_id,
    nullif(count(*) FILTER (region = 'North'), 0) AS north,
    nullif(count(*) FILTER (region = 'South'), 0) AS south,
    nullif(count(*) FILTER (region = 'East'), 0) AS east,
    nullif(count(*) FILTER (region = 'West'), 0) AS west,
    nullif(count(*) FILTER (region = 'Central'), 0) AS central
FROM usage GROUP BY cell_tower_id"""

TOWER_TABLE_EXPORT = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, cell_tower_id")}, {_LOCATION_COLUMNS}, count(*) AS event_count,
    {DISTINCT_SUBSCRIBERS} AS unique_subscribers, {VOLUMES_MB}
FROM usage GROUP BY {_LOCATION_COLUMNS}"""

TOWER_TABLE_SEARCH = f"""
WITH {STAR}
SELECT {rank(f"{MB} DESC, count(*) DESC, cell_tower_id")}, cell_tower_id, region,
    count(*) AS event_count, {DISTINCT_SUBSCRIBERS} AS unique_subscribers, {VOLUMES_MB}
FROM usage WHERE cell_tower_id ILIKE '%TH%' OR region ILIKE '%TH%'
GROUP BY cell_tower_id, region QUALIFY rank_no <= 25"""

QUARANTINE_RATE_TREND = f"""
WITH {STAR}
SELECT run_start AS interval_start, raw_rows::INT AS raw_rows, fact_rows::INT AS fact_rows,
    quarantine_rows::INT AS quarantine_rows, quarantine_rate_pct
FROM runs WHERE {PERIOD}"""
