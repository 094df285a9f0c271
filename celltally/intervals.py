"""Job argument helpers for the ten-minute UTC intervals in which logs are landed and loaded."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from heapq import nlargest
from itertools import pairwise

INTERVAL_SECONDS = 600
INTERVAL = timedelta(seconds=INTERVAL_SECONDS)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

Instant = datetime | str


def parse_aligned_utc(value: Instant, step: timedelta = INTERVAL) -> datetime:
    """Parse `value` as a datetime, requiring it to be explicitly UTC and aligned to `step`."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    if dt.utcoffset() != timedelta(0):
        raise ValueError(f"{value} is not in UTC; write it like 2024-03-01T09:20:00Z")
    if (dt - EPOCH) % step:
        raise ValueError(f"{value} is not aligned to a step of {step}")
    return dt.astimezone(UTC)


def validate_run_starts(values: Iterable[Instant]) -> list[datetime]:
    """Validate and deduplicate interval starts, returning them in chronological order."""
    return sorted({parse_aligned_utc(value) for value in values})


def from_epoch(seconds: int) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def to_epoch(moment: datetime) -> int:
    return (moment - EPOCH) // timedelta(seconds=1)


def last_completed_start(step: timedelta = INTERVAL) -> datetime:
    """Return the start of the latest completed period of length `step`."""
    return EPOCH + ((datetime.now(UTC) - EPOCH) // step - 1) * step


def between(start: Instant, end: Instant) -> list[datetime]:
    """Return every interval start in [start, end)."""
    start_dt = parse_aligned_utc(start)
    end_dt = parse_aligned_utc(end)
    if end_dt < start_dt:
        raise ValueError(f"the range ends at {end}, before it starts at {start}")
    return [start_dt + i * INTERVAL for i in range((end_dt - start_dt) // INTERVAL)]


def trailing_hour_intervals(last_hour: Instant | None, hours: int) -> list[datetime]:
    """Return the interval starts for `hours` full hours, up to and including `last_hour`.

    If `last_hour` is None, the range ends with the latest completed hour.
    """
    if hours < 1:
        raise ValueError("a backfill covers at least one hour")
    end = parse_aligned_utc(last_hour or last_completed_start(HOUR), HOUR) + HOUR
    return between(end - hours * HOUR, end)


def expand_to_periods(
    run_starts: Iterable[datetime], step: timedelta
) -> list[datetime]:
    """Expand `run_starts` to all intervals in their enclosing `step` periods, such as hours."""
    periods = sorted({start - (start - EPOCH) % step for start in run_starts})
    return [start for period in periods for start in between(period, period + step)]


def merge_into_ranges(
    run_starts: Iterable[datetime], most: int
) -> list[tuple[datetime, datetime]]:
    """Merge the intervals into up to `most` half-open ranges, splitting at the largest gaps."""
    starts = sorted(run_starts)
    if not starts:
        return []
    gaps = [
        (left + INTERVAL, right)
        for left, right in pairwise(starts)
        if right - left > INTERVAL
    ]
    largest_gaps = sorted(nlargest(most - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    bounds = [
        starts[0],
        *(bound for gap in largest_gaps for bound in gap),
        starts[-1] + INTERVAL,
    ]
    return list(zip(bounds[::2], bounds[1::2]))
