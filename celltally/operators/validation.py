"""Parse raw log lines and apply the line-level validation rules.

The input is a DataFrame of `run_start` (the interval a line landed in) and `raw_record`. Only
row-level built-in expressions are used, so streaming DataFrames are supported too.

The JSON parse and the rule evaluation are each wrapped in a single-row generator. As plain
projections, they would be inlined into every filter that Catalyst pushes down through them and
evaluated many times per line.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.frames import all_of, any_of, names_where
from celltally.functions.sizes import repartition_if_small
from celltally.intervals import INTERVAL_SECONDS
from celltally.schemas import (
    EVENT_COLUMNS,
    EVENT_ID_FORMAT,
    EVENT_TYPES,
    METRIC_TYPES,
    REQUIRED_FIELDS,
    SUBSCRIBER_ID_FORMAT,
    TOWER_ID_FORMAT,
)

FIELDS = (*REQUIRED_FIELDS, *METRIC_TYPES)
MALFORMED = "malformed_json"
OUTSIDE_INTERVAL = "event_ts_outside_run_interval"

# The only accepted timestamp and integer formats. Year 0000 is not a valid calendar year.
_TIMESTAMP_FORMAT = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_INTEGER_FORMAT = "-?[0-9]+"

# Required metrics for each event type, with their minimum valid values.
_METRIC_MINIMA = {
    "voice": {"duration_sec": 1},
    "sms": {"sms_count": 1},
    "data": {"bytes_up": 0, "bytes_down": 0},
}

# Read every field as a string so that a value of the wrong type is distinguishable from a null.
_JSON_SCHEMA = ", ".join(f"{name} string" for name in (*FIELDS, "unread"))
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unread",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_TEXT_COLUMNS = {field: f"{field}_text" for field in FIELDS}

# JSON token patterns, and a key length far above any field name's but within the parser's limit.
_JSON_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_JSON_STRING = rf'"{_JSON_CHARACTER}*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_LONG_NAME = 20_000


def has_text() -> Column:
    """Return a predicate that matches lines containing a non-whitespace character."""
    return F.col("raw_record").rlike(r"(?U)\S")


def _text(field: str) -> Column:
    return F.col(_TEXT_COLUMNS[field])


def _matches_pattern(field: str, pattern: str) -> Column:
    return _text(field).rlike(rf"\A{pattern}\z")


@cache
def _sanitize_json_line() -> Column:
    """Rewrite lines that Spark's JSON parser would reject or whose numbers it would reformat.

    Overlong keys, which can only belong to ignored fields, are shortened. Numeric field values are
    quoted to preserve their original text. Two cheap checks let ordinary lines skip the rewrite.
    """
    line = F.col("raw_record")
    long_key_pattern = rf'"{_JSON_CHARACTER}{{{_LONG_NAME},}}+"(?=\s*+:)'
    field = rf'(?:"(?:{"|".join(FIELDS)})"|(?="\w*+\\u){_JSON_STRING})\s*+:\s*+'

    def capture_until(token: str) -> str:
        """Build a regex capturing up to `token`, consuming whole strings to never match in one."""
        return rf'\G((?:[^"]++|(?!{token}){_JSON_STRING})*+)'

    sanitized = F.regexp_replace(
        line, capture_until(long_key_pattern) + long_key_pattern, '$1"long"'
    )
    numeric_field_pattern = (
        f"{capture_until(field + _JSON_NUMBER)}({field})({_JSON_NUMBER})"
    )
    sanitized = F.regexp_replace(sanitized, numeric_field_pattern, '$1$2"$3"')
    needs_quoting = line.rlike(r":\s*+(?:-0|-?[0-9]++[.eE])")
    return F.when(
        (F.octet_length(line) > _LONG_NAME) | needs_quoting, sanitized
    ).otherwise(line)


@cache
def _extract_text_fields() -> dict[str, Column]:
    """Build the text field and `is_malformed` expressions, nulling all fields of malformed lines.

    The parser would otherwise return partial results for some syntax errors.
    """
    is_object = F.col("unread").isNull() & F.col("raw_record").contains("{")
    text_fields = {
        column: F.when(is_object, F.col(column)) for column in _TEXT_COLUMNS.values()
    }
    return text_fields | {"is_malformed": ~is_object.eqNullSafe(True)}


@cache
def _typed_fields() -> dict[str, Column]:
    def cast_if_matches(field: str, pattern: str, sql_type: str) -> Column:
        return F.when(_matches_pattern(field, pattern), _text(field).try_cast(sql_type))

    fields = {field: _text(field) for field in REQUIRED_FIELDS}
    fields["event_ts"] = cast_if_matches("event_ts", _TIMESTAMP_FORMAT, "timestamp")
    for metric, sql_type in METRIC_TYPES.items():
        fields[metric] = cast_if_matches(metric, _INTEGER_FORMAT, sql_type)
    return fields


def _has_valid_metrics(event_type: str) -> Column:
    min_values = _METRIC_MINIMA[event_type]
    return (F.col("event_type") == event_type) & all_of(
        (
            F.col(metric) >= min_values[metric]
            if metric in min_values
            else _text(metric).isNull()
        )
        for metric in METRIC_TYPES
    )


@cache
def _failed_rules() -> Column:
    offset = F.unix_seconds("event_ts") - F.unix_seconds("run_start")
    # Map each rejection reason, in reporting order, to the condition a valid line must satisfy.
    rules = {
        MALFORMED: ~F.col("is_malformed"),
        "missing_required_field": all_of(
            F.ltrim(_text(name)) != "" for name in REQUIRED_FIELDS
        ),
        "invalid_event_id": _matches_pattern("event_id", EVENT_ID_FORMAT),
        "invalid_subscriber_id": _matches_pattern(
            "subscriber_id", SUBSCRIBER_ID_FORMAT
        ),
        "invalid_cell_tower_id": _matches_pattern("cell_tower_id", TOWER_ID_FORMAT),
        "invalid_event_type": F.col("event_type").isin(*EVENT_TYPES),
        "invalid_event_ts": F.col("event_ts").isNotNull(),
        OUTSIDE_INTERVAL: F.col("event_ts").isNull()
        | offset.between(0, INTERVAL_SECONDS - 1),
        "invalid_event_metrics": any_of(map(_has_valid_metrics, EVENT_TYPES)),
    }
    return names_where(
        {reason: ~rule.eqNullSafe(True) for reason, rule in rules.items()}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `is_malformed` and the nine `FIELDS`, both typed and as raw strings (`<field>_text`).

    Unparseable values become null instead of raising an error.
    """
    record = F.from_json(_sanitize_json_line(), _JSON_SCHEMA, _STRICT_JSON)
    fields = F.inline(F.array(record)).alias(*_TEXT_COLUMNS.values(), "unread")
    parsed = repartition_if_small(lines).select("*", fields)
    return (
        parsed.withColumns(_extract_text_fields())
        .withColumns(_typed_fields())
        .drop("unread")
    )


def validate_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Add `invalid_reasons` (every failed rule, in order) and `is_valid` to parsed lines."""
    checked = parsed.withColumn("invalid_reasons", F.explode(F.array(_failed_rules())))
    is_valid = F.size("invalid_reasons") == 0
    return checked.withColumn("is_valid", is_valid).drop(*_TEXT_COLUMNS.values())


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate raw lines."""
    return validate_parsed_lines(parse_lines(lines))


def valid_events(checked: DataFrame) -> DataFrame:
    """Return the typed events from valid lines, including duplicates."""
    return checked.filter("is_valid").select("run_start", *EVENT_COLUMNS)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the invalid lines, unmodified, with their rejection reasons."""
    return checked.filter("NOT is_valid").select(
        "run_start", "raw_record", "invalid_reasons"
    )


def clear_valid_raw_records(checked: DataFrame) -> DataFrame:
    """Null out `raw_record`, the widest column, on valid lines to reduce the cached size."""
    return checked.withColumn(
        "raw_record", F.when(~F.col("is_valid"), F.col("raw_record"))
    )
