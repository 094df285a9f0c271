"""Shared DuckDB SQL fragments used by the query definitions."""

TOTAL_BYTES = "sum(coalesce(bytes_up, 0)::HUGEINT + coalesce(bytes_down, 0))"
TOTAL_SECONDS = "sum(coalesce(duration_sec, 0))"
TOTAL_MESSAGES = "sum(coalesce(sms_count, 0))::BIGINT"


def divide_half_up(numerator: str, denominator: str | int, places: int = 2) -> str:
    """Return SQL that divides two integers with exact half-up rounding (null if dividing by 0)."""
    scale = 10**places
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_quotient = (
        f"(({numerator})::HUGEINT * {2 * scale} + {divisor}) // (2 * {divisor})"
    )
    return f"({scaled_quotient})::DOUBLE / {scale}"


def to_utc(column: str) -> str:
    """Return SQL that converts `column` to a naive UTC timestamp in any session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def date_between(start_date: str, end_date: str) -> str:
    return f"event_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"


def rank(order: str, partition: str = "") -> str:
    partition_by = f"PARTITION BY {partition}" if partition else ""
    return f"(row_number() OVER ({partition_by} ORDER BY {order}))::INT AS rank_no"


MB = divide_half_up(TOTAL_BYTES, 1024**2)
GB = divide_half_up(TOTAL_BYTES, 1024**3)
MINUTES = divide_half_up(TOTAL_SECONDS, 60)
CALLS_AND_MESSAGES = f"{MINUTES} AS voice_minutes, {TOTAL_MESSAGES} AS sms_messages"
VOLUMES_MB = f"{MB} AS data_mb, {CALLS_AND_MESSAGES}"
VOLUMES_GB = f"{GB} AS data_gb, {CALLS_AND_MESSAGES}"
PRECISE_VOLUMES_GB = (
    f"{divide_half_up(TOTAL_BYTES, 1024**3, 3)} AS data_gb, {CALLS_AND_MESSAGES}"
)
DISTINCT_TOWERS = "count(DISTINCT tower_key)"
DISTINCT_SUBSCRIBERS = "count(DISTINCT subscriber_key)"
AVERAGES = f"""{divide_half_up(TOTAL_BYTES, f"1048576 * {DISTINCT_SUBSCRIBERS}")} AS avg_data_mb,
    {divide_half_up(TOTAL_SECONDS, f"60 * {DISTINCT_SUBSCRIBERS}")} AS avg_voice_minutes"""
TYPE_COUNTS = """count(*) FILTER (event_type = 'data') AS data_events,
    count(*) FILTER (event_type = 'voice') AS voice_events,
    count(*) FILTER (event_type = 'sms') AS sms_events"""

PERIOD = date_between("2024-02-05", "2024-02-25")
CORE_SERVICES = "event_type IN ('data', 'voice')"
CORE_REGIONS = "region IN ('North', 'South')"
WIDER_REGIONS = "region IN ('North', 'South', 'East')"
FOCUS_PLANS = "plan_type IN ('prepaid', 'business')"
FOCUS_CITIES = "city IN ('Velmora', 'Port Askell', 'Tarnwyck')"

FACTS = f"""
facts AS (
    SELECT *, event_ts::DATE AS event_date, date_trunc('hour', event_ts) AS hour_utc,
        time_bucket(INTERVAL 10 MINUTE, event_ts) AS run_start
    FROM (SELECT * REPLACE ({to_utc("event_ts")} AS event_ts) FROM fact_usage_events)
)"""

STAR = f"""{FACTS},
usage AS (
    SELECT * FROM facts
    LEFT JOIN dim_tower USING (tower_key)
    LEFT JOIN dim_subscriber USING (subscriber_key)
),
runs AS (
    SELECT *, run_start::DATE AS event_date,
        round(printf('%.15g', quarantine_rate)::DECIMAL(30, 20) * 100, 2)::DOUBLE
            AS quarantine_rate_pct
    FROM (SELECT * REPLACE ({to_utc("run_start")} AS run_start) FROM etl_interval_metrics)
)"""

SCHEDULE = """
schedule AS (
    SELECT range AS run_start
    FROM range(TIMESTAMP '2024-02-29', TIMESTAMP '2024-03-02', INTERVAL 10 MINUTE)
)"""


def _extract_field(name: str) -> str:
    return f"texts[list_position(names, '{name}')]"


def _parse_integer(column: str, sql_type: str) -> str:
    return f"if(regexp_full_match({column}, '-?[0-9]+'), try_cast({column} AS {sql_type}), NULL)"


# Each line's JSON object is the shortest prefix that ends with a closing brace and is valid JSON.
PARSED_LINES = rf"""
objects AS (
    SELECT {to_utc("run_start")} AS run_start, raw_record, string_split(raw_record, '}}') AS pieces,
        CASE WHEN regexp_matches(raw_record, '^[ \t\r\n]*\{{') THEN list_filter(
            list_transform(range(1, len(pieces)),
                lambda n: array_to_string(pieces[:n], '}}') || '}}'),
            lambda prefix: json_valid(prefix))[1] END AS object
    FROM usage_log_lines
),
members AS (
    SELECT *, list_reverse(json_keys(object)) AS names,
        list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
),
parsed AS (
    SELECT run_start, raw_record, object IS NULL AS is_malformed,
        {_extract_field("event_id")} AS event_id, {_extract_field("subscriber_id")} AS subscriber_id,
        {_extract_field("event_type")} AS event_type, {_extract_field("cell_tower_id")} AS cell_tower_id,
        {_extract_field("event_ts")} AS ts_text,
        {_extract_field("duration_sec")} AS duration_text, {_extract_field("sms_count")} AS sms_text,
        {_extract_field("bytes_up")} AS up_text, {_extract_field("bytes_down")} AS down_text,
        try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') AS any_ts,
        CASE WHEN strftime(any_ts, '%Y-%m-%dT%H:%M:%SZ') = ts_text THEN any_ts END AS event_ts,
        {_parse_integer("duration_text", "INT")} AS duration_sec,
        {_parse_integer("sms_text", "INT")} AS sms_count,
        {_parse_integer("up_text", "BIGINT")} AS bytes_up,
        {_parse_integer("down_text", "BIGINT")} AS bytes_down
    FROM members
)"""


def build_validation_sql(source: str = "parsed") -> str:
    """Build the `checked` CTE, which applies the log line validation rules to `source`."""
    return rf"""
checked AS (
    SELECT *, regexp_matches(raw_record, '\S') AS has_text, list_filter([
        CASE WHEN is_malformed THEN 'malformed_json' END,
        CASE WHEN len(list_filter([event_id, subscriber_id, event_type, cell_tower_id, ts_text],
            lambda v: regexp_matches(v, '[^ ]'))) < 5 THEN 'missing_required_field' END,
        CASE WHEN regexp_full_match(lower(event_id),
            '[0-9a-f]{{8}}-[0-9a-f]{{4}}-4[0-9a-f]{{3}}-[89ab][0-9a-f]{{3}}-[0-9a-f]{{12}}')
            IS NOT TRUE THEN 'invalid_event_id' END,
        CASE WHEN regexp_full_match(subscriber_id, 'SUB-[0-9]{{6}}') IS NOT TRUE
            THEN 'invalid_subscriber_id' END,
        CASE WHEN regexp_full_match(cell_tower_id, 'TWR-[0-9]{{4}}') IS NOT TRUE
            THEN 'invalid_cell_tower_id' END,
        CASE WHEN (event_type IN ('voice', 'sms', 'data')) IS NOT TRUE
            THEN 'invalid_event_type' END,
        CASE WHEN event_ts IS NULL THEN 'invalid_event_ts' END,
        CASE WHEN event_ts < run_start OR event_ts >= run_start + INTERVAL 10 MINUTE
            THEN 'event_ts_outside_run_interval' END,
        CASE WHEN (
            event_type = 'voice' AND duration_sec > 0
                AND coalesce(sms_text, up_text, down_text) IS NULL
            OR event_type = 'sms' AND sms_count > 0
                AND coalesce(duration_text, up_text, down_text) IS NULL
            OR event_type = 'data' AND bytes_up >= 0 AND bytes_down >= 0
                AND coalesce(duration_text, sms_text) IS NULL
        ) IS NOT TRUE THEN 'invalid_event_metrics' END
    ], lambda reason: reason IS NOT NULL) AS invalid_reasons, len(invalid_reasons) = 0 AS is_valid
    FROM {source}
)"""


CHECKED_LINES = f"{PARSED_LINES},{build_validation_sql()}"

RESOLVED_LINES = f"""{CHECKED_LINES},
resolved AS (
    SELECT checked.*, subscriber_key, tower_key, date_key,
        is_valid AND (subscriber_key IS NULL OR tower_key IS NULL OR date_key IS NULL) AS unresolved
    FROM checked
    LEFT JOIN dim_subscriber USING (subscriber_id)
    LEFT JOIN dim_tower USING (cell_tower_id)
    LEFT JOIN dim_date ON full_date = event_ts::DATE
)"""

METRICS = "duration_sec, sms_count, bytes_up, bytes_down"
FACT_ROW = f"""lower(event_id) AS event_id, subscriber_key, tower_key, date_key, event_ts,
    event_type, {METRICS}"""
