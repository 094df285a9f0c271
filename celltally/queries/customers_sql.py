"""DuckDB SQL equivalents of the queries in `customers`."""

from celltally.queries.common_sql import (
    AVERAGES,
    TOTAL_BYTES,
    CORE_REGIONS,
    CORE_SERVICES,
    PRECISE_VOLUMES_GB,
    FOCUS_CITIES,
    FOCUS_PLANS,
    GB,
    MB,
    PERIOD,
    TOTAL_SECONDS,
    STAR,
    DISTINCT_SUBSCRIBERS,
    TYPE_COUNTS,
    VOLUMES_MB,
    divide_half_up,
    rank,
)

_CUSTOMER_COLUMNS = "subscriber_id, plan_type, city"
_FOCUS_CTE = f"focus AS (FROM dim_subscriber WHERE {FOCUS_PLANS} AND {FOCUS_CITIES})"
_SUBSCRIBER_COUNTS = """(SELECT count(*) FROM focus) AS total_subscribers,
    (SELECT count(*) FROM focus WHERE is_active) AS active_subscribers"""
_MB_PER_SUBSCRIBER = divide_half_up(TOTAL_BYTES, f"1048576 * {DISTINCT_SUBSCRIBERS}")
_MINUTES_PER_SUBSCRIBER = divide_half_up(TOTAL_SECONDS, f"60 * {DISTINCT_SUBSCRIBERS}")
_PLAN_DATA = f"""plan_type, {_MB_PER_SUBSCRIBER} AS avg_mb_per_subscriber, {MB} AS total_data_mb,
    {DISTINCT_SUBSCRIBERS} AS subscriber_count"""


def _dashboard_row_sql(period_name: str, date_filter: str) -> str:
    return f"""
SELECT '{period_name}' AS period_name, {_SUBSCRIBER_COUNTS},
    (SELECT {_MB_PER_SUBSCRIBER} FROM focus
     LEFT JOIN (FROM facts WHERE event_type = 'data') USING (subscriber_key) WHERE {date_filter})
        AS avg_data_mb,
    (SELECT {_MINUTES_PER_SUBSCRIBER} FROM focus
     LEFT JOIN (FROM facts WHERE event_type = 'voice') USING (subscriber_key) WHERE {date_filter})
        AS avg_voice_minutes"""


CUSTOMER_DASHBOARD_REFRESH = f"""
WITH {STAR}, {_FOCUS_CTE}
{_dashboard_row_sql("all_time", "true")} UNION ALL {_dashboard_row_sql("dated", PERIOD)}"""

CUSTOMER_REPORT = f"""
WITH {STAR}, {_FOCUS_CTE}
SELECT {_SUBSCRIBER_COUNTS}, {AVERAGES}
FROM usage SEMI JOIN focus USING (subscriber_key)
WHERE {PERIOD} AND {CORE_SERVICES} AND {CORE_REGIONS}"""

PLAN_USAGE = f"""
WITH {STAR}
SELECT plan_type, count(*) AS event_count, {DISTINCT_SUBSCRIBERS} AS active_users, {GB} AS data_gb
FROM usage GROUP BY plan_type"""

PLAN_DATA_ALL_SUBSCRIBERS = f"""
WITH {STAR}
SELECT {_PLAN_DATA} FROM dim_subscriber
LEFT JOIN (FROM facts WHERE event_type = 'data' AND {PERIOD}) USING (subscriber_key)
GROUP BY plan_type"""

PLAN_DATA_OF_DATA_USERS = f"""
WITH {STAR}
SELECT {_PLAN_DATA} FROM usage WHERE event_type = 'data' AND {PERIOD} GROUP BY plan_type"""

SUBSCRIBERS_BY_CITY = f"""
SELECT {rank("count(*) DESC, city")}, city, count(*) AS subscriber_count,
    count(*) FILTER (is_active) AS active_subscribers,
    {divide_half_up("100 * active_subscribers", "subscriber_count")} AS active_rate_pct
FROM dim_subscriber GROUP BY city"""

WEEKDAY_WEEKEND_USAGE = f"""
WITH {STAR}
SELECT if(is_weekend, 'Weekend', 'Weekday') AS day_type, event_type, count(*) AS event_count,
    {PRECISE_VOLUMES_GB}
FROM facts JOIN dim_date USING (date_key) GROUP BY 1, 2"""

WEEKDAY_WEEKEND_PIVOT = f"""
WITH {STAR},
chosen AS (
    FROM usage JOIN dim_date USING (date_key)
    WHERE event_type IN ('data', 'sms') AND {CORE_REGIONS} AND {FOCUS_PLANS}
)
SELECT day_type, {TYPE_COUNTS}
FROM (VALUES ('Weekday', false), ('Weekend', true)) AS kinds(day_type, is_weekend)
LEFT JOIN chosen USING (is_weekend) GROUP BY day_type"""

TOP_SUBSCRIBERS = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, subscriber_id")}, {_CUSTOMER_COLUMNS}, count(*) AS usage_score, {VOLUMES_MB}
FROM usage WHERE {PERIOD} AND {FOCUS_PLANS} AND {FOCUS_CITIES}
GROUP BY {_CUSTOMER_COLUMNS} QUALIFY rank_no <= 15"""

SUBSCRIBER_USAGE_DETAIL = f"""
WITH {STAR}
SELECT {_CUSTOMER_COLUMNS}, activation_date, is_active, count(*) AS event_count, {TYPE_COUNTS},
    {VOLUMES_MB}, max(event_ts) AS last_activity_utc
FROM usage GROUP BY {_CUSTOMER_COLUMNS}, activation_date, is_active"""

TOP_SUBSCRIBER_EXPORT = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, subscriber_id")}, {_CUSTOMER_COLUMNS}, count(*) AS event_count, {VOLUMES_MB},
    max(event_ts) AS last_activity
FROM usage GROUP BY {_CUSTOMER_COLUMNS} QUALIFY rank_no <= 50"""

SUBSCRIBER_TABLE_SEARCH = f"""
SELECT {rank("plan_type, top.rank_no")}, * EXCLUDE (rank_no)
FROM ({TOP_SUBSCRIBER_EXPORT}) AS top
WHERE subscriber_id ILIKE '%PAID%' OR city ILIKE '%PAID%' OR plan_type ILIKE '%PAID%'"""
