"""Usage measure definitions shared by all reports.

A *usage row* is a fact, or an aggregate of facts, with the columns of `fact_usage`. `totals` rolls
usage rows up to a coarser grain, so reports can be built from either facts or roll-ups.
Units are converted and rounded only for display, using exact integer arithmetic.

Column expressions are immutable and slow to build from Python, so the fixed ones are cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.schemas import EVENT_TYPES

MEGABYTE = 1024**2
GIGABYTE = 1024**3

ADDITIVE_COLUMNS = (
    "event_count",
    "whole_kib",
    "spare_bytes",
    "voice_seconds",
    "sms_messages",
)
TYPE_COUNT_COLUMNS = {event_type: f"{event_type}_events" for event_type in EVENT_TYPES}

Columns = tuple[Column, ...]


@cache
def fact_usage() -> Columns:
    """Return the columns that project a fact to a usage row, treating null metrics as 0.

    Byte counts are split into whole kibibytes and a remainder. A few trillion facts would overflow
    a single 64-bit sum, and two 64-bit sums are much cheaper than one decimal sum.
    """
    bytes_up = F.zeroifnull("bytes_up")
    bytes_down = F.zeroifnull("bytes_down")
    return (
        F.lit(1).cast("long").alias("event_count"),
        (F.shiftright(bytes_up, 10) + F.shiftright(bytes_down, 10)).alias("whole_kib"),
        (bytes_up.bitwiseAND(1023) + bytes_down.bitwiseAND(1023)).alias("spare_bytes"),
        F.zeroifnull("duration_sec").cast("long").alias("voice_seconds"),
        F.zeroifnull("sms_count").cast("long").alias("sms_messages"),
        F.col("event_ts").alias("first_event"),
        F.col("event_ts").alias("last_event"),
    )


@cache
def sums() -> Columns:
    """Return aggregates that sum the `ADDITIVE_COLUMNS` of usage rows."""
    return tuple(F.sum(column).alias(column) for column in ADDITIVE_COLUMNS)


@cache
def totals() -> Columns:
    """Return the `sums` aggregates plus the first and last event timestamps."""
    first_event = F.min("first_event")
    last_event = F.max("last_event")
    return (*sums(), first_event.alias("first_event"), last_event.alias("last_event"))


@cache
def type_counts() -> Columns:
    """Return aggregates that count the events of each usage type."""
    event_count = F.col("event_count")
    event_type = F.col("event_type")
    return tuple(
        F.sum(F.when(event_type == name, event_count).otherwise(0)).alias(column)
        for name, column in TYPE_COUNT_COLUMNS.items()
    )


def unique_subscribers() -> Column:
    return F.count_distinct("subscriber_key").alias("unique_subscribers")


def active_towers() -> Column:
    return F.count_distinct("tower_key").alias("active_towers")


@cache
def total_bytes() -> Column:
    return F.col("whole_kib").cast("decimal(19, 0)") * 1024 + F.col("spare_bytes")


def rounded_ratio(numerator: Column, denominator: Column | int, places: int) -> Column:
    """Divide two integers exactly and round half up. Return a double, or null if dividing by 0.

    The quotient is truncated one digit past `places`, which is enough for half-up rounding.
    Floating-point division would round ties such as 1.005 in the wrong direction.
    """
    scale = 10 ** (places + 1)
    divisor = F.lit(denominator)
    scaled = numerator.cast("decimal(28, 0)") * scale
    return (
        F.round(F.call_function("div", scaled, F.when(divisor != 0, divisor)), -1)
        / scale
    )


def percent(part: Column, total: Column, places: int) -> Column:
    return rounded_ratio(part * 100, total, places)


@cache
def data_mb() -> Column:
    return rounded_ratio(total_bytes(), MEGABYTE, 2).alias("data_mb")


@cache
def data_gb(places: int = 2) -> Column:
    return rounded_ratio(total_bytes(), GIGABYTE, places).alias("data_gb")


@cache
def voice_minutes() -> Column:
    return rounded_ratio(F.col("voice_seconds"), 60, 2).alias("voice_minutes")


@cache
def data_mb_per(count: str) -> Column:
    """Return the data volume in megabytes divided by the column named by `count`."""
    return rounded_ratio(total_bytes(), F.col(count) * MEGABYTE, 2)


@cache
def averages(data_users: str, voice_users: str) -> Columns:
    """Return average megabytes and call minutes, each using its own subscriber count column."""
    avg_minutes = rounded_ratio(F.col("voice_seconds"), F.col(voice_users) * 60, 2)
    return data_mb_per(data_users).alias("avg_data_mb"), avg_minutes.alias(
        "avg_voice_minutes"
    )


def volumes_mb() -> Columns:
    return data_mb(), voice_minutes(), F.col("sms_messages")


def volumes_gb(places: int = 2) -> Columns:
    return data_gb(places), voice_minutes(), F.col("sms_messages")


@cache
def rate_percent(rate: str) -> Column:
    """Convert a stored rate to a percentage, rounded to two decimal places.

    The double is first converted to a decimal with 15 significant digits, so 0.01875 gives 1.88
    even though the nearest double is just below the rounding midpoint.
    """
    decimal_rate = F.format_string("%.14e", rate).try_cast("decimal(32, 22)")
    return F.round(decimal_rate * 100, 2).cast("double")
