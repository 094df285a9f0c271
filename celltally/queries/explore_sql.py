"""DuckDB SQL equivalents of the queries in `explore`."""

from __future__ import annotations

from celltally.queries.common_sql import (
    CORE_REGIONS,
    CORE_SERVICES,
    FOCUS_CITIES,
    FOCUS_PLANS,
    GB,
    MB,
    TOTAL_MESSAGES,
    MINUTES,
    PERIOD,
    STAR,
    DISTINCT_SUBSCRIBERS,
    DISTINCT_TOWERS,
    TYPE_COUNTS,
    VOLUMES_GB,
    WIDER_REGIONS,
    rank,
    date_between,
)

_COLUMNS = {
    "event_type": "event_type",
    "region": "region",
    "tower": "cell_tower_id",
    "plan": "plan_type",
    "city": "city",
    "subscriber": "subscriber_id",
}
_MEASURES = {
    "events": "count(*)",
    "data_mb": MB,
    "voice_minutes": MINUTES,
    "sms_messages": TOTAL_MESSAGES,
    "subscribers": DISTINCT_SUBSCRIBERS,
}
_DOMAINS = {
    "event_type": "SELECT unnest(['data', 'sms', 'voice']) AS event_type",
    "region": "SELECT DISTINCT region FROM dim_tower",
    "plan": "SELECT DISTINCT plan_type FROM dim_subscriber",
    "city": "SELECT DISTINCT city FROM dim_subscriber",
}


def _value_counts_sql(field: str, filters: dict[str, str], date_filter: str) -> str:
    other_filters = " AND ".join(
        [
            date_filter,
            *(predicate for name, predicate in filters.items() if name != field),
        ]
    )
    column = _COLUMNS[field]
    return f"""
    SELECT '{field}' AS field_name, {column} AS field_value, count(event_id) AS event_count,
        {filters.get(field, "false")} AS selected
    FROM ({_DOMAINS[field]}) LEFT JOIN (FROM usage WHERE {other_filters}) USING ({column})
    GROUP BY {column}"""


def _cross_analysis_sql(
    dimension: str, split: str, measure: str, predicate: str = "true"
) -> str:
    column = _COLUMNS[dimension]
    agg_expr = _MEASURES[measure]
    series_expr = _COLUMNS.get(split, "'All'")
    return f"""
    SELECT rank_no, {column} AS dimension_value, {series_expr} AS series_value,
        {agg_expr} AS metric_value, total_value
    FROM usage JOIN (
        SELECT {rank(f"{agg_expr} DESC, {column}")}, {column}, {agg_expr} AS total_value
        FROM usage WHERE {predicate} GROUP BY {column} QUALIFY rank_no <= 10
    ) USING ({column})
    WHERE {predicate} GROUP BY rank_no, dimension_value, series_value, total_value"""


def _drill_down_sql(measure: str, *fields: str) -> str:
    level_ctes, predicate = [], "true"
    for level, field in enumerate(fields, start=1):
        column = _COLUMNS[field]
        agg_expr = _MEASURES[measure]
        level_ctes.append(f"""
level{level} AS (
    SELECT {level} AS level_no, '{field}' AS dimension_name, {rank(f"{agg_expr} DESC, {column}")},
        {column} AS dimension_value, {agg_expr} AS metric_value
    FROM usage WHERE {predicate} GROUP BY {column} QUALIFY rank_no <= 10
)""")
        predicate += f" AND {column} = (SELECT dimension_value FROM level{level} WHERE rank_no = 1)"
    union_sql = " UNION ALL ".join(
        f"FROM level{level + 1}" for level in range(len(fields))
    )
    return f"WITH {STAR}, {', '.join(level_ctes)} {union_sql}"


def _comparison_kpis_sql(date_filter: str, region_filter: str) -> str:
    return f"""
    UNPIVOT (SELECT coalesce(COLUMNS(*), 0)::DOUBLE AS '\\0' FROM (
        SELECT count(*) AS total_events, {VOLUMES_GB},
            (SELECT count(*) FROM dim_subscriber WHERE is_active AND {FOCUS_PLANS})
                AS active_subscribers,
            (SELECT arg_max(quarantine_rate_pct, run_start) FROM runs WHERE {date_filter})
                AS quarantine_rate_pct
        FROM usage WHERE {date_filter} AND {region_filter} AND {FOCUS_PLANS}
    )) ON COLUMNS(*) INTO NAME metric VALUE figure"""


_FOCUS_ON_CORE = {
    "event_type": CORE_SERVICES,
    "region": CORE_REGIONS,
    "plan": FOCUS_PLANS,
    "city": FOCUS_CITIES,
}
_BAR_SELECTION = {"region": CORE_REGIONS, "plan": FOCUS_PLANS}

FILTER_VALUE_STATES = f"""
WITH {STAR}
SELECT *, event_count > 0 AS possible,
    if(selected, 'selected', if(possible, 'possible', 'excluded')) AS value_state
FROM ({" UNION ALL ".join(_value_counts_sql(field, _FOCUS_ON_CORE, PERIOD) for field in _DOMAINS)})"""

SELECTION_BAR_SHARES = f"""
WITH {STAR},
bars(field_name, field_value, bar_value, selected) AS (
    {_value_counts_sql("region", _BAR_SELECTION, PERIOD)}
    UNION ALL {_value_counts_sql("plan", _BAR_SELECTION, PERIOD)}
    UNION ALL
    SELECT 'city', city, count(*) FILTER ({FOCUS_PLANS}), false FROM dim_subscriber GROUP BY city
)
SELECT field_name, field_value, bar_value,
    coalesce(100 * bar_value / nullif(max(bar_value) OVER (PARTITION BY field_name), 0), 0)
        AS width_pct,
    selected
FROM bars"""

TOWER_VALUE_SEARCH = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, cell_tower_id")}, cell_tower_id, count(*) AS event_count,
    cell_tower_id IN ('TWR-0118', 'TWR-0150') AS selected
FROM usage WHERE {PERIOD} AND {FOCUS_PLANS} AND cell_tower_id ILIKE '%twr-_1%'
GROUP BY cell_tower_id QUALIFY rank_no <= 30"""

SUBSCRIBER_VALUE_SEARCH = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, subscriber_id")}, subscriber_id, count(*) AS event_count,
    subscriber_id = 'SUB-004217' AS selected
FROM usage WHERE {PERIOD} AND {CORE_SERVICES} AND {WIDER_REGIONS} AND subscriber_id LIKE '%1%'
GROUP BY subscriber_id QUALIFY rank_no <= 30"""

SMART_SEARCH = f"""
WITH {STAR},
known AS (
    {" UNION ALL ".join(_value_counts_sql(field, {}, "true") for field in _DOMAINS)}
    UNION ALL SELECT 'tower', cell_tower_id, count(*), false FROM usage GROUP BY cell_tower_id
    UNION ALL SELECT 'subscriber', subscriber_id, count(*), false FROM usage GROUP BY subscriber_id
),
hits AS (
    SELECT *, unnest(['OR', 'st', '118', 'sub']) AS search_text,
        list_position(['event_type', 'region', 'plan', 'city', 'tower', 'subscriber'], field_name)
            AS place
    FROM known
)
SELECT search_text, {rank("place, if(place > 4, event_count, 0) DESC, field_value", "search_text")},
    field_name, field_value, event_count
FROM hits WHERE contains(lower(field_value), lower(search_text)) QUALIFY rank_no <= 12"""

CROSS_REGION_BY_TYPE_EVENTS = (
    f"WITH {STAR} {_cross_analysis_sql('region', 'event_type', 'events')}"
)

CROSS_PLAN_BY_CITY_DATA_MB = (
    f"WITH {STAR} {_cross_analysis_sql('plan', 'city', 'data_mb')}"
)

CROSS_CITY_SMS_MESSAGES = (
    f"WITH {STAR} {_cross_analysis_sql('city', 'none', 'sms_messages')}"
)

CROSS_TYPE_BY_REGION_VOICE_MINUTES = f"WITH {STAR} {_cross_analysis_sql('event_type', 'region', 'voice_minutes', PERIOD)}"

CROSS_TOWER_BY_PLAN_SUBSCRIBERS = (
    f"WITH {STAR} {_cross_analysis_sql('tower', 'plan', 'subscribers')}"
)

CROSS_SUBSCRIBER_TYPE_PIVOT = f"""
WITH {STAR}
SELECT {rank("count(*) DESC, subscriber_id")}, subscriber_id AS dimension_value, {TYPE_COUNTS},
    count(*) AS total_value
FROM usage GROUP BY subscriber_id QUALIFY rank_no <= 10"""

CROSS_ALL_CHOICES = f"WITH {STAR} " + " UNION ALL ".join(
    f"""
SELECT '{dimension}' AS dimension_name, '{split}' AS split_name, '{measure}' AS measure_name,
    * REPLACE (metric_value::DOUBLE AS metric_value, total_value::DOUBLE AS total_value)
FROM ({_cross_analysis_sql(dimension, split, measure)})"""
    for dimension in _COLUMNS
    for split in ("none", *_COLUMNS)
    if split not in (dimension, "subscriber")
    for measure in _MEASURES
)

DRILL_GEOGRAPHY = _drill_down_sql("events", "region", "tower")

DRILL_CUSTOMER = _drill_down_sql("data_mb", "plan", "city", "subscriber")

DRILL_SERVICE = _drill_down_sql("subscribers", "event_type", "region", "tower")

COMPARE_KPIS = f"""
WITH {STAR},
a AS ({_comparison_kpis_sql(date_between("2024-02-12", "2024-02-18"), "region = 'North'")}),
b AS ({_comparison_kpis_sql(date_between("2024-02-19", "2024-02-25"), CORE_REGIONS)})
SELECT metric, a.figure AS value_a, b.figure AS value_b,
    coalesce(100 * (value_b - value_a) / nullif(value_a, 0), if(value_b = 0, 0, 100)) AS delta_pct,
    if(2000 * abs(round(100 * value_b) - round(100 * value_a)) <= round(100 * value_a), 'flat',
        if(delta_pct > 0, 'up', 'down')) AS direction
FROM a JOIN b USING (metric)"""

COMPARE_TRAFFIC_TREND = f"""
WITH {STAR},
a AS (FROM usage WHERE {date_between("2024-02-05", "2024-02-18")} AND region = 'North'),
b(hour_utc, b_data, b_voice, b_sms) AS (
    SELECT hour_utc, {TYPE_COUNTS} FROM usage
    WHERE {date_between("2024-02-12", "2024-02-25")} AND region IN ('South', 'East') GROUP BY hour_utc
)
SELECT *, (SELECT count(*) FROM a WHERE a.hour_utc = b.hour_utc) AS a_total FROM b"""

KPI_ALERT_CHECKS = f"""
WITH {STAR},
hours AS (
    SELECT hour_utc, MAP {{
        'total_events': count(*)::DOUBLE, 'data_gb': {GB}, 'voice_minutes': {MINUTES},
        'sms_messages': {TOTAL_MESSAGES}, 'active_towers': {DISTINCT_TOWERS},
        'active_subscribers': (SELECT count(*) FROM dim_subscriber WHERE is_active),
        'quarantine_rate_pct': (SELECT arg_max(quarantine_rate_pct, runs.run_start) FROM runs
                                WHERE date_trunc('hour', runs.run_start) = hour_utc)
    }} AS figures
    FROM facts GROUP BY hour_utc
),
checks AS (
    SELECT rule_id, hour_utc, coalesce(figures[metric], 0) AS observed,
        if(comparator = '>', observed > threshold, observed < threshold) AS triggered
    FROM alert_rules, hours
)
SELECT *, triggered AND (lag(triggered) OVER (PARTITION BY rule_id ORDER BY hour_utc)) IS NOT TRUE
    AS fired
FROM checks"""


def _listed(list_column: str, column: str) -> str:
    return f"(coalesce(len({list_column}), 0) = 0 OR list_contains({list_column}, {column}))"


SAVED_SELECTION_KPIS = f"""
WITH {STAR},
figures AS (
    SELECT selection_id, count(*) AS events, {VOLUMES_GB}, {DISTINCT_TOWERS} AS sites, {DISTINCT_SUBSCRIBERS} AS users
    FROM saved_selections JOIN usage
        ON event_date BETWEEN coalesce(date_from, event_date) AND coalesce(date_to, event_date)
        AND {_listed("event_types", "event_type")} AND {_listed("regions", "region")}
        AND {_listed("plans", "plan_type")} AND {_listed("cities", "city")}
        AND {_listed("towers", "cell_tower_id")} AND {_listed("subscribers", "subscriber_id")}
    GROUP BY selection_id
)
SELECT selection_id, coalesce(events, 0) AS total_events, data_gb, voice_minutes, sms_messages,
    coalesce(sites, 0) AS active_towers, coalesce(users, 0) AS subscribers_with_traffic
FROM saved_selections LEFT JOIN figures USING (selection_id)"""

SELECTION_KPI_ALERTS = f"""
WITH {STAR},
kpis AS ({SAVED_SELECTION_KPIS}),
headlines AS (
    SELECT selection_id, MAP {{
        'total_events': total_events::DOUBLE, 'data_gb': data_gb, 'voice_minutes': voice_minutes,
        'sms_messages': sms_messages, 'active_towers': active_towers,
        'active_subscribers': (
            SELECT count(*) FROM dim_subscriber WHERE is_active AND {_listed("plans", "plan_type")}
                AND {_listed("cities", "city")} AND {_listed("subscribers", "subscriber_id")}),
        'quarantine_rate_pct': (
            SELECT arg_max(quarantine_rate_pct, run_start) FROM runs WHERE event_date
                BETWEEN coalesce(date_from, event_date) AND coalesce(date_to, event_date))
    }} AS figures
    FROM saved_selections JOIN kpis USING (selection_id)
)
SELECT selection_id, rule_id, coalesce(figures[metric], 0) AS observed,
    if(comparator = '>', observed > threshold, observed < threshold) AS triggered
FROM headlines, alert_rules"""

CROSS_ANALYSIS_EXPORT = f"""
WITH {STAR}
SELECT row_number() OVER (ORDER BY rank_no, metric_value DESC, series_value)::INT AS row_no,
    * EXCLUDE (rank_no)
FROM ({_cross_analysis_sql("city", "region", "data_mb", f"{PERIOD} AND plan_type IN ('prepaid', 'postpaid')")})
"""
