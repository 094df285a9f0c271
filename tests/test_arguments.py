"""Tests for argument validation of intervals, selections and cross-analysis specs.

The SQL injection payloads among the invalid values are synthetic test inputs.
"""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltally import Selection, intervals
from celltally.operators.cross import CrossAnalysisSpec
from tests.support import at


@pytest.mark.parametrize(
    "given_as", ["2024-03-01T09:20:00Z", "2024-03-01T09:20:00+00:00", at(20)]
)
def test_parses_aligned_utc_timestamp(given_as):
    assert intervals.parse_aligned_utc(given_as) == at(20)


@pytest.mark.parametrize(
    "text",
    [
        "2024-03-01T09:20:00",
        "2024-03-01T09:20:00+02:00",
        "2024-03-01T09:15:00Z",
        "2024-03-01T09:20:01Z",
        "2024-03-01T09:20:00.000001Z",
        "yesterday",
    ],
)
def test_rejects_non_utc_unaligned_or_malformed_timestamps(text):
    with pytest.raises(ValueError):
        intervals.parse_aligned_utc(text)


def test_backfill_range_includes_last_hour():
    assert intervals.trailing_hour_intervals(at(60), 2) == [
        at(10 * step) for step in range(12)
    ]


def test_backfill_range_ends_with_last_full_hour_by_default():
    run_starts = intervals.trailing_hour_intervals(None, 48)
    end = run_starts[-1] + intervals.INTERVAL
    assert len(run_starts) == 288 and end.minute == 0
    assert 0 <= (datetime.now(UTC) - end).total_seconds() < 3660


@pytest.mark.parametrize("last_hour, hours", [(at(10), 1), (at(0), 0)])
def test_backfill_rejects_unaligned_or_empty_range(last_hour, hours):
    with pytest.raises(ValueError):
        intervals.trailing_hour_intervals(last_hour, hours)


@settings(database=None, deadline=None)
@given(st.sets(st.integers(-300, 300)), st.integers(1, 5))
def test_merged_ranges_respect_limit_and_cover_all_intervals(steps, max_ranges):
    run_starts = [at(10 * step) for step in steps]
    ranges = intervals.merge_into_ranges(run_starts, max_ranges)
    assert len(ranges) <= max_ranges
    assert all(
        sum(start <= ts < end for start, end in ranges) == 1 for ts in run_starts
    )


def test_merged_ranges_split_at_largest_gap():
    ranges = intervals.merge_into_ranges([at(0), at(20), at(1000)], most=2)
    assert ranges == [(at(0), at(30)), (at(1000), at(1010))]


def test_selection_normalizes_date_strings_scalars_and_duplicates():
    selection = Selection(
        "2024-02-05", region="North", plan=["prepaid", "trial", "prepaid"]
    )
    assert selection == Selection(
        date(2024, 2, 5), region=("North",), plan=("prepaid", "trial")
    )
    assert (
        selection.describe() == "from 2024-02-05; region: North; plan: prepaid, trial"
    )
    assert selection.only("plan") == selection.without("region")
    assert Selection().describe() == "all data"


@pytest.mark.parametrize(
    "fields",
    [
        {"date_from": "2024-02-30"},
        {"date_to": "soon"},
        {"event_type": "fax"},
        {"tower": "TWR-1"},
        {"tower": "TWR-0001\n"},
        {"subscriber": "SUB-000001' OR 1=1"},
        {"subscriber": [f"SUB-{number:06d}" for number in range(51)]},
    ],
)
def test_rejects_invalid_selections(fields):
    with pytest.raises(ValueError):
        Selection(**fields)


@pytest.mark.parametrize(
    "choice",
    [
        {"dimension": "latitude"},
        {"dimension": "city", "split": "city"},
        {"split": "1; DROP TABLE dim_tower"},
        {"measure": "profit"},
        {"limit": 2},
        {"limit": 21},
    ],
)
def test_rejects_invalid_cross_analysis_specs(choice):
    with pytest.raises(ValueError):
        CrossAnalysisSpec(**choice)
