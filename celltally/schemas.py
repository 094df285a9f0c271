"""Table schemas and allowed values for the usage logs. Schemas are never inferred."""

EVENT_TYPES = ("data", "voice", "sms")

# Regex patterns for the identifiers in a log line; each must match the entire value.
EVENT_ID_FORMAT = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}"
SUBSCRIBER_ID_FORMAT = "SUB-[0-9]{6}"
TOWER_ID_FORMAT = "TWR-[0-9]{4}"

# Log line fields: five required strings, and four metrics mapped to their integer types.
REQUIRED_FIELDS = (
    "event_id",
    "subscriber_id",
    "event_type",
    "cell_tower_id",
    "event_ts",
)
METRIC_TYPES = {
    "duration_sec": "int",
    "sms_count": "int",
    "bytes_up": "bigint",
    "bytes_down": "bigint",
}

EVENT_COLUMNS = (
    "event_id",
    "subscriber_id",
    "cell_tower_id",
    "event_ts",
    "event_type",
    *METRIC_TYPES,
)
FACT_KEYS = ("subscriber_key", "tower_key", "date_key")
FACT_COLUMNS = ("event_id", *FACT_KEYS, "event_ts", "event_type", *METRIC_TYPES)

LOG_LINES = "usage_log_lines"
FACTS = "fact_usage_events"
SUBSCRIBERS = "dim_subscriber"
TOWERS = "dim_tower"
CALENDAR = "dim_date"
RUN_METRICS = "etl_interval_metrics"
LEGACY_METRICS = "etl_hourly_metrics"
SUBSCRIBER_FEED = "subscriber_feed"
TOWER_FEED = "tower_feed"
SAVED_SELECTIONS = "saved_selections"
ALERT_RULES = "alert_rules"

_SUBSCRIBER_DDL = "subscriber_id string, plan_type string, city string, activation_date date, is_active boolean"
_TOWER_DDL = "cell_tower_id string, region string, latitude double, longitude double"
# Per-interval counts can overflow 32 bits on a large network; narrower types are upcast on read.
_RUN_COUNTS_DDL = (
    "raw_rows bigint, quarantine_rows bigint, quarantine_rate double, fact_rows bigint, "
    "load_ts timestamp"
)

SCHEMAS = {
    LOG_LINES: "run_start timestamp, raw_record string",
    FACTS: (
        "event_id string, subscriber_key bigint, tower_key bigint, date_key bigint, "
        "event_ts timestamp, event_type string, duration_sec int, sms_count int, "
        "bytes_up bigint, bytes_down bigint, load_ts timestamp"
    ),
    SUBSCRIBERS: f"subscriber_key bigint, {_SUBSCRIBER_DDL}",
    TOWERS: f"tower_key bigint, {_TOWER_DDL}",
    CALENDAR: (
        "date_key bigint, full_date date, year_num int, month_num int, day_num int, "
        "day_of_week int, is_weekend boolean"
    ),
    RUN_METRICS: f"run_start timestamp, {_RUN_COUNTS_DDL}",
    LEGACY_METRICS: f"run_hour timestamp, {_RUN_COUNTS_DDL}",
    SUBSCRIBER_FEED: f"feed_seq bigint, {_SUBSCRIBER_DDL}",
    TOWER_FEED: f"feed_seq bigint, {_TOWER_DDL}",
    SAVED_SELECTIONS: (
        "selection_id bigint, title string, date_from date, date_to date, "
        "event_types array<string>, regions array<string>, plans array<string>, "
        "cities array<string>, towers array<string>, subscribers array<string>"
    ),
    ALERT_RULES: "rule_id bigint, metric string, comparator string, threshold double",
}
