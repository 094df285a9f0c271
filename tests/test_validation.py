"""The line rules. Every line here, corrupted or not, is made up for the tests."""

import json
import random
import re
from datetime import UTC, datetime

from celltally.operators import validation
from tests.support import (
    START,
    at,
    event_id,
    make_log_line,
    make_log_df,
    collect_sorted_rows,
)

MISSING_FIELD = "missing_required_field"
BAD_ID = "invalid_event_id"
BAD_SUBSCRIBER = "invalid_subscriber_id"
BAD_TOWER = "invalid_cell_tower_id"
BAD_TYPE = "invalid_event_type"
BAD_TIME = "invalid_event_ts"
OUTSIDE_INTERVAL = "event_ts_outside_run_interval"
BAD_METRICS = "invalid_event_metrics"
NO_FIELDS_REASONS = (
    MISSING_FIELD,
    BAD_ID,
    BAD_SUBSCRIBER,
    BAD_TOWER,
    BAD_TYPE,
    BAD_TIME,
    BAD_METRICS,
)
MALFORMED_REASONS = ("malformed_json", *NO_FIELDS_REASONS)


def data(**metrics):
    return make_log_line(event_type="data", duration_sec=None, **metrics)


CASES = {
    make_log_line(): (),
    make_log_line(when=at(9, 59)): (),
    make_log_line(event_id=event_id(1).upper()): (),
    make_log_line(duration_sec="12"): (),
    make_log_line(duration_sec=2**31 - 1): (),
    make_log_line(event_type="sms", duration_sec=None, sms_count=1): (),
    data(bytes_up=0, bytes_down=2**63 - 1): (),
    make_log_line(note="ü" * 40_000, nested={"event_id": [1]}, unread="x"): (),
    f" \t{make_log_line()} and then some": (),
    make_log_line().replace("voice", "\\u0076oice"): (),
    make_log_line(duration_sec=0)[:-1] + ', "duration_sec": 5}': (),
    make_log_line()[:-1] + ', "duration_sec": null}': (BAD_METRICS,),
    "": MALFORMED_REASONS,
    "  ": MALFORMED_REASONS,
    "null": MALFORMED_REASONS,
    "42": MALFORMED_REASONS,
    '"{"': MALFORMED_REASONS,
    f"[{make_log_line()}]": MALFORMED_REASONS,
    make_log_line()[:-1]: MALFORMED_REASONS,
    make_log_line().replace('"', "'"): MALFORMED_REASONS,
    make_log_line().replace("60", "NaN"): MALFORMED_REASONS,
    make_log_line().replace("60", '{"cut":'): MALFORMED_REASONS,
    "{}": NO_FIELDS_REASONS,
    make_log_line().replace("event_id", "Event_ID"): (MISSING_FIELD, BAD_ID),
    make_log_line(event_id=event_id(1).replace("-4000", "-1000")): (BAD_ID,),
    make_log_line(event_id=event_id(1).replace("-8000", "-c000")): (BAD_ID,),
    make_log_line(subscriber_id="   "): (MISSING_FIELD, BAD_SUBSCRIBER),
    make_log_line(subscriber_id="\t"): (BAD_SUBSCRIBER,),
    make_log_line(subscriber_id="SUB-000001\n"): (BAD_SUBSCRIBER,),
    make_log_line(subscriber_id=123): (BAD_SUBSCRIBER,),
    make_log_line(cell_tower_id="TWR-000\N{ARABIC-INDIC DIGIT ONE}"): (BAD_TOWER,),
    make_log_line(event_type="VOICE"): (BAD_TYPE, BAD_METRICS),
    make_log_line(event_ts=None): (MISSING_FIELD, BAD_TIME),
    make_log_line(event_ts="2023-02-29T09:00:00Z"): (BAD_TIME,),
    make_log_line(event_ts="2024-03-01T24:00:00Z"): (BAD_TIME,),
    make_log_line(event_ts="2024-03-01T09:00:60Z"): (BAD_TIME,),
    make_log_line(event_ts="2024-03-01T09:00:00+00:00"): (BAD_TIME,),
    make_log_line(event_ts="2024-03-01 09:00:00Z"): (BAD_TIME,),
    make_log_line(event_ts="1582-10-10T00:00:00Z"): (OUTSIDE_INTERVAL,),
    make_log_line(when=at(10)): (OUTSIDE_INTERVAL,),
    make_log_line(when=at(0, -1)): (OUTSIDE_INTERVAL,),
    make_log_line(duration_sec=0): (BAD_METRICS,),
    make_log_line(duration_sec=12.0): (BAD_METRICS,),
    make_log_line(duration_sec="+12"): (BAD_METRICS,),
    make_log_line(duration_sec=" 12"): (BAD_METRICS,),
    make_log_line(duration_sec=True): (BAD_METRICS,),
    make_log_line(duration_sec=2**31): (BAD_METRICS,),
    make_log_line(bytes_up=0): (BAD_METRICS,),
    make_log_line(sms_count="many"): (BAD_METRICS,),
    data(bytes_up=1): (BAD_METRICS,),
    data(bytes_up=-1, bytes_down=1): (BAD_METRICS,),
    data(bytes_up=1, bytes_down=2**63): (BAD_METRICS,),
}


def get_invalid_reasons(spark, lines):
    validated_df = validation.check_lines(
        make_log_df(spark, [(START, line) for line in lines])
    )
    return dict(collect_sorted_rows(validated_df, "raw_record", "invalid_reasons"))


def test_reports_expected_invalid_reasons_in_order(spark):
    assert get_invalid_reasons(spark, CASES) == CASES


def test_valid_and_rejected_lines_cover_all_input(spark):
    validated_df = validation.check_lines(
        make_log_df(spark, [(START, line) for line in CASES] * 2)
    )
    expected_rejected = [line for line, reasons in CASES.items() if reasons] * 2
    assert collect_sorted_rows(
        validation.rejected_lines(validated_df), "raw_record"
    ) == sorted(zip(expected_rejected))
    assert validation.valid_events(validated_df).count() == 2 * len(CASES) - len(
        expected_rejected
    )


def test_parsing_nulls_only_unparseable_or_missing_fields(spark):
    line = make_log_line(
        subscriber_id=7, duration_sec="-3", sms_count=1.5, bytes_up=0, event_type=" sms"
    )
    parsed_df = validation.parse_lines(make_log_df(spark, [(START, line)]))
    assert collect_sorted_rows(parsed_df, "is_malformed", *validation.FIELDS) == [
        (False, event_id(1), "7", " sms", "TWR-0001", START, -3, None, 0, None)
    ]


def test_long_keys_long_values_and_deep_nesting_are_not_malformed(spark):
    def make_line_with_member(text):
        return f"{make_log_line()[:-1]}, {text}}}"

    long_name, digits = "k" * 50_001, "9" * 1001
    cases = {
        make_line_with_member(f'"extra": {digits}'): (),
        make_line_with_member(f'"extra": {"[" * 20_000}{"]" * 20_000}'): (),
        make_line_with_member(
            f'"{long_name}": 1, "a": {{"\\n{long_name}" : "{long_name}"}}'
        ): (),
        make_line_with_member(f'"a": "{long_name}\\":", "b": "{"x" * 20_000_001}"'): (),
        make_line_with_member(f'"duration_sec": {digits}'): (BAD_METRICS,),
        make_line_with_member(f'"{long_name}\\q": 1'): MALFORMED_REASONS,
        make_line_with_member(f'"{long_name}\t": 1'): MALFORMED_REASONS,
    }
    reasons_by_line = get_invalid_reasons(spark, cases)
    assert [reasons_by_line[line] for line in cases] == list(cases.values())


def test_number_in_string_field_is_preserved_verbatim(spark):
    numbers = sorted(
        ["1.50", "1e2", "-0", "-1E+400", "12345678901234567890.5", "9" * 1001]
    )
    lines = [
        f'{{"event_id": "\\"event_type\\": 1.0", "subscriber_id" : {n}}}'
        for n in numbers
    ]
    parsed_df = validation.parse_lines(
        make_log_df(spark, [(START, line) for line in lines])
    )
    assert collect_sorted_rows(parsed_df, "subscriber_id", "event_id") == [
        (n, '"event_type": 1.0') for n in numbers
    ]


def compute_reference_reasons(line):
    """Return a line's invalid reasons using a pure-Python reference implementation of the rules."""
    try:
        record, _ = json.JSONDecoder().raw_decode(line.lstrip(" \t"))
        fields = {
            k: v if isinstance(v, str | None) else json.dumps(v)
            for k, v in record.items()
        }
    except (ValueError, AttributeError):
        return MALFORMED_REASONS

    def match_field(name, pattern):
        return re.fullmatch(pattern, fields.get(name) or "", re.ASCII)

    def is_int_in_range(name, min_value, bits):
        return match_field(name, r"-?\d+") and min_value <= int(fields[name]) < 2 ** (
            bits - 1
        )

    try:
        ts_match = match_field(
            "event_ts", r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)Z"
        )
        event_ts = ts_match and datetime(*map(int, ts_match.groups()), tzinfo=UTC)
    except ValueError:
        event_ts = None
    metric_fields = ("duration_sec", "sms_count", "bytes_up", "bytes_down")
    metric_count = sum(fields.get(name) is not None for name in metric_fields)
    metrics_valid_by_type = {
        "voice": metric_count == 1 and is_int_in_range("duration_sec", 1, 32),
        "sms": metric_count == 1 and is_int_in_range("sms_count", 1, 32),
        "data": metric_count == 2
        and is_int_in_range("bytes_up", 0, 64)
        and is_int_in_range("bytes_down", 0, 64),
    }
    required_fields = (
        "event_id",
        "subscriber_id",
        "event_type",
        "cell_tower_id",
        "event_ts",
    )
    uuid_pattern = "(?i)x{8}-x{4}-4x{3}-[89ab]x{3}-x{12}".replace("x", "[0-9a-f]")
    check_results = {
        MISSING_FIELD: all(
            (fields.get(name) or "").strip(" ") for name in required_fields
        ),
        BAD_ID: match_field("event_id", uuid_pattern),
        BAD_SUBSCRIBER: match_field("subscriber_id", r"SUB-\d{6}"),
        BAD_TOWER: match_field("cell_tower_id", r"TWR-\d{4}"),
        BAD_TYPE: fields.get("event_type") in metrics_valid_by_type,
        BAD_TIME: event_ts,
        OUTSIDE_INTERVAL: not event_ts or START <= event_ts < at(10),
        BAD_METRICS: metrics_valid_by_type.get(fields.get("event_type")),
    }
    return tuple(reason for reason, passed in check_results.items() if not passed)


def test_fuzzed_lines_match_reference_implementation(spark):
    rng = random.Random(5)
    seed_lines = [
        make_log_line(),
        data(bytes_up=10, bytes_down="20"),
        make_log_line(sms_count=None, extra=[{"a": 1}]),
    ]
    fuzz_tokens = ["", "", *'{}[]",:\\ 0159-.eZé\t', "null", "true"]
    fuzzed_lines = set()
    for _ in range(6000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(line))
            line = (
                line[:position]
                + rng.choice(fuzz_tokens)
                + line[position + rng.randint(0, 2) :]
            )
        fuzzed_lines.add(line)
    assert get_invalid_reasons(spark, fuzzed_lines) == {
        line: compute_reference_reasons(line) for line in fuzzed_lines
    }
