"""DuckDB SQL equivalents of the `upkeep` queries.

Surrogate key assignment for new IDs is unspecified, so the `_KNOWN_KEYS` statements return
surrogate keys only for IDs that already exist in the dimension.
"""

from celltally.queries.common_sql import RESOLVED_LINES, to_utc


def _merge(
    dimension: str, changes_sql: str, natural_key: str, surrogate_key: str
) -> str:
    return f"""
WITH changes AS ({changes_sql})
SELECT {natural_key}, {surrogate_key}, changes.* EXCLUDE ({natural_key}),
    if({surrogate_key} IS NULL, 'inserted', 'updated') AS change_kind
FROM changes LEFT JOIN {dimension} USING ({natural_key})
UNION ALL BY NAME
SELECT *, 'kept' AS change_kind FROM {dimension} ANTI JOIN changes USING ({natural_key})"""


def _latest_feed_records_sql(feed: str, natural_key: str) -> str:
    return f"""
    SELECT * EXCLUDE (feed_seq) FROM {feed} WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {natural_key} ORDER BY feed_seq DESC) = 1"""


_SUBSCRIBER_KEYS = ("subscriber_id", "subscriber_key")
_TOWER_KEYS = ("cell_tower_id", "tower_key")

_SUBSCRIBER_SEED = """
    SELECT printf('SUB-%06d', n) AS subscriber_id,
        ['prepaid', 'postpaid', 'business'][n % 3 + 1] AS plan_type,
        ['Cairo', 'Alexandria', 'Giza', 'Mansoura', 'Aswan'][n % 5 + 1] AS city,
        DATE '2020-01-01' + (37 * n % 1825)::INT AS activation_date, n % 20 > 0 AS is_active
    FROM range(1, 5001) AS numbers(n)"""

_TOWER_SEED = """
    SELECT printf('TWR-%04d', n) AS cell_tower_id,
        ['North', 'South', 'East', 'West', 'Central'][n % 5 + 1] AS region,
        22 + (73 * n % 900) / 100 AS latitude, 25 + (47 * n % 1000) / 100 AS longitude
    FROM range(1, 201) AS numbers(n)"""

SUBSCRIBER_DIMENSION_UPSERT_KNOWN_KEYS = _merge(
    "dim_subscriber",
    _latest_feed_records_sql("subscriber_feed", "subscriber_id"),
    *_SUBSCRIBER_KEYS,
)

TOWER_DIMENSION_UPSERT_KNOWN_KEYS = _merge(
    "dim_tower", _latest_feed_records_sql("tower_feed", "cell_tower_id"), *_TOWER_KEYS
)

SUBSCRIBER_DIMENSION_SEED_KNOWN_KEYS = f"""
SELECT * EXCLUDE (change_kind)
FROM ({_merge("dim_subscriber", _SUBSCRIBER_SEED, *_SUBSCRIBER_KEYS)})"""

TOWER_DIMENSION_SEED_KNOWN_KEYS = f"""
SELECT * EXCLUDE (change_kind) FROM ({_merge("dim_tower", _TOWER_SEED, *_TOWER_KEYS)})"""

CALENDAR_DIMENSION_SEED = """
WITH made AS (
    SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date,
        year(d)::INT AS year_num, month(d)::INT AS month_num, day(d)::INT AS day_num,
        isodow(d)::INT AS day_of_week, isodow(d) > 5 AS is_weekend
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 DAY) AS days(d)
)
FROM made UNION ALL FROM dim_date ANTI JOIN made USING (date_key)"""

METRICS_TABLE_MIGRATION = f"""
SELECT {to_utc("run_hour")} AS run_start, raw_rows, quarantine_rows, quarantine_rate, fact_rows,
    {to_utc("load_ts")} AS load_ts
FROM etl_hourly_metrics"""

BLOCKED_INTERVAL_RETRY = f"""
WITH {RESOLVED_LINES},
fed_subscribers AS ({_latest_feed_records_sql("subscriber_feed", "subscriber_id")}),
fed_towers AS ({_latest_feed_records_sql("tower_feed", "cell_tower_id")}),
retried AS (
    SELECT *, is_valid AND (
        subscriber_key IS NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM fed_subscribers)
        OR tower_key IS NULL AND cell_tower_id NOT IN (SELECT cell_tower_id FROM fed_towers)
        OR date_key IS NULL) AS still_unresolved
    FROM resolved
)
SELECT run_start, count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (unresolved) AS unresolved_before,
    count(*) FILTER (still_unresolved) AS unresolved_after, unresolved_after = 0 AS now_resolves
FROM retried GROUP BY run_start HAVING unresolved_before > 0"""
