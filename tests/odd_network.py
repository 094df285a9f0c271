"""A small synthetic network dataset covering the edge cases that the schemas allow.

Includes ties, null metrics, a hot subscriber key with a third of the traffic, towers and
subscribers with no events, names that need quoting, and deliberately corrupted log lines.
"""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import CALENDAR, LONG_AGO, event_id, make_fact, make_log_line

CITIES = (
    "Velmora",
    "Port Askell",
    "Tarnwyck",
    'Kessim "Old", Upper',
    "Élandry",
    " velmora ",
)
PLANS = ("prepaid", "business", "postpaid", "prepaid", "trial")
REGIONS = ("North", "South", "East", "West", "Central", "north", "Offshore")

FEBRUARY = datetime(2024, 2, 2, tzinfo=UTC)
LEAP_DAY = datetime(2024, 2, 29, tzinfo=UTC)
GATEWAY_SUBSCRIBER_KEY = 5_000_000_000

SUBSCRIBERS = [
    (
        GATEWAY_SUBSCRIBER_KEY,
        "SUB-004217",
        "business",
        "Velmora",
        date(2019, 5, 5),
        True,
    )
] + [
    (
        n * 7,
        f"SUB-{n:06d}",
        PLANS[n % 5],
        CITIES[n % 6],
        date(2020, 1, 1 + n % 28),
        n % 4 > 0,
    )
    for n in range(1, 64)
]
TOWERS = [(900, "TWR-0118", "North", 12.5, -33.25)] + [
    (n * 3, f"TWR-{n:04d}", REGIONS[n % 7], 10 + n // 2 / 7, -35 + n // 2 / 3)
    for n in range(1, 40)
]


def interval_start(index):
    """Return the start of the 10-minute interval at `index`, counted from `LEAP_DAY`."""
    return LEAP_DAY + timedelta(minutes=10 * index)


def _make_facts():
    rng = random.Random(1)
    week_starts = [datetime(2024, 2, day, tzinfo=UTC) for day in (5, 12, 19, 26)]
    timestamps = [
        start + timedelta(microseconds=offset)
        for start in week_starts
        for offset in (-1, 0)
    ]
    timestamps += [
        FEBRUARY + timedelta(minutes=30 * rng.randrange(27 * 48)) for _ in range(1500)
    ]
    metric_values = {
        "voice": (None, 1, 3, 90, 86_400),
        "sms": (None, 1, 1, 2, 500),
        "data": (None, 0, 104_858, 3_000_000, 2**33),
    }
    facts = []
    for number, event_ts in enumerate(timestamps, start=10_000):
        event_type = rng.choice(list(metric_values))
        subscriber_key = (
            GATEWAY_SUBSCRIBER_KEY
            if number % 3 == 0
            else rng.choice(SUBSCRIBERS[:58])[0]
        )
        tower_key = 900 if number < 10_008 else rng.choice(TOWERS[:34])[0]
        facts.append(
            make_fact(
                number,
                event_ts,
                subscriber_key,
                tower_key,
                event_type,
                rng.choice(metric_values[event_type]),
            )
        )
    interval_by_event = {1: 0, 901: 1, 902: 2, 903: 3, 904: 20, 905: 8}
    return facts + [
        make_fact(number, interval_start(index), 7, 3)
        for number, index in interval_by_event.items()
    ]


def _make_log_rows():
    def make_lines(index, *numbers, **fields):
        return [
            make_log_line(number, interval_start(index), **fields) for number in numbers
        ]

    data_fields = {
        "event_type": "data",
        "duration_sec": None,
        "bytes_up": "0",
        "bytes_down": 2**40,
    }
    lines_by_interval = {
        0: make_lines(0, 1, duration_sec=7)
        + make_lines(0, 2, **data_fields)
        + make_lines(1, 3)
        + make_lines(5, 4, sms_count=1),
        1: ["", "   ", "\t"],
        2: ["[1]", "null", make_lines(2, 5)[0][:-9], '{"event_id": "é\r,\\""}', "{}"],
        3: make_lines(3, 6) + make_lines(3, 7, subscriber_id="SUB-999999"),
        4: make_lines(4, 8, 8, 9)
        + make_lines(4, 8, duration_sec=5, event_id=event_id(8).upper()),
        6: make_lines(6, 10)
        + make_lines(6, 11, cell_tower_id="TWR-9999")
        + make_lines(12, 12),
        7: make_lines(7, 13, 14),
        8: make_lines(8, 14, 15),
        9: make_lines(9, 904),
        10: make_lines(10, *range(100, 119)) + make_lines(9, 16),
        11: make_lines(11, *range(200, 220))
        + [" " + make_lines(11, 17)[0] + " trailing"]
        + ["?"],
        13: make_lines(13, 901),
        14: make_lines(14, 18, subscriber_id="SUB-888888", cell_tower_id="TWR-9999"),
        15: make_lines(15, 19) + ["\N{BYTE ORDER MARK}" + make_lines(15, 20)[0]],
        16: make_lines(16, 24, event_ts="1500-01-01T00:00:01Z") + make_lines(16, 25),
        287: make_lines(287, 21),
        288: make_lines(288, 22),
    }
    clock_reset_ts = datetime(2000, 1, 1, tzinfo=UTC)
    rows = [
        (interval_start(index), line)
        for index, lines in lines_by_interval.items()
        for line in lines
    ]
    return rows + [(clock_reset_ts, make_log_line(23, clock_reset_ts))]


def _make_runs(*starts):
    rates = (0.01875, 0.0, 1 / 3, 0.00005, 0.04999)
    return [
        (start, 160, 3, rates[n % 5], 157, LONG_AGO) for n, start in enumerate(starts)
    ]


def _make_selections():
    def make_selection(selection_id, date_from=None, date_to=None, **filters):
        filter_names = (
            "event_types",
            "regions",
            "plans",
            "cities",
            "towers",
            "subscribers",
        )
        return (
            selection_id,
            "a title",
            date_from,
            date_to,
            *map(filters.get, filter_names),
        )

    return [
        make_selection(0),
        make_selection(1, event_types=[], regions=[], subscribers=[]),
        make_selection(
            63,
            date(2024, 2, 5),
            date(2024, 2, 11),
            regions=["North", "North", "Nowhere"],
        ),
        make_selection(64, date(2024, 2, 20), date(2024, 2, 10)),
        make_selection(
            -1, date.min, date.max, event_types=["sms"], cities=[CITIES[3], CITIES[5]]
        ),
        make_selection(
            -65,
            date_to=date(2024, 2, 18),
            towers=["TWR-0118"],
            subscribers=["SUB-004217"],
        ),
        make_selection(
            2**63 - 1, date_from=date(2024, 2, 26), plans=["prepaid", "trial"]
        ),
        make_selection(-(2**63), subscribers=["SUB-777777"]),
        make_selection(5, date(2030, 1, 1)),
    ]


def tables():
    new_year = date(2024, 1, 1)
    run_starts = [FEBRUARY + timedelta(days=day, minutes=1430) for day in range(10, 27)]
    return {
        "usage_log_lines": _make_log_rows(),
        "fact_usage_events": _make_facts(),
        "dim_subscriber": SUBSCRIBERS,
        "dim_tower": TOWERS,
        "dim_date": CALENDAR,
        "etl_interval_metrics": _make_runs(
            *run_starts, interval_start(0), interval_start(3), interval_start(-432)
        ),
        "etl_hourly_metrics": _make_runs(FEBRUARY, FEBRUARY + timedelta(hours=5)),
        "subscriber_feed": [
            (2, "SUB-000001", "postpaid", "Newtown", new_year, False),
            (1, "SUB-000001", "trial", "Oldtown", new_year, True),
            (3, "SUB-000001", None, "Nulltown", new_year, True),
            (4, "SUB-999999", "prepaid", "Velmora", new_year, True),
            (4, "SUB-999999", "prepaid", "Velmora", new_year, True),
            (5, "sub-888888", "prepaid", "Velmora", new_year, True),
            (6, "SUB-000002 ", "prepaid", "Velmora", new_year, True),
            (7, None, "prepaid", "Velmora", new_year, True),
        ],
        "tower_feed": [
            (1, "TWR-9999", "West", 0.1 + 0.2, -0.0),
            (2, "TWR-0001", "East", 1.5, 2.5),
            (3, "TWR-0002", "East", None, 2.5),
        ],
        "saved_selections": _make_selections(),
        "alert_rules": [
            (1, "total_events", ">", 2.0),
            (2, "total_events", ">", 2.0),
            (3, "data_gb", "<", 10.0),
            (4, "voice_minutes", ">", 0.05),
            (5, "sms_messages", ">", -1.0),
            (6, "active_towers", "<", 2.0),
            (7, "active_subscribers", ">", 10.0),
            (8, "quarantine_rate_pct", ">", 1.87),
            (9, "no_such_figure", "<", 1.0),
        ],
    }
