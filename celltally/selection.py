"""Filter criteria for analyst queries: a date range and optional values for six fields."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import all_of
from celltally.schemas import EVENT_TYPES, SUBSCRIBER_ID_FORMAT, TOWER_ID_FORMAT

# Filter fields mapped to their column names, in display order.
FIELD_COLUMNS = {
    "event_type": "event_type",
    "region": "region",
    "plan": "plan_type",
    "city": "city",
    "tower": "cell_tower_id",
    "subscriber": "subscriber_id",
}
TOWER_FIELDS = ("region", "tower")
CUSTOMER_FIELDS = ("plan", "city", "subscriber")
ID_FORMATS = {"tower": TOWER_ID_FORMAT, "subscriber": SUBSCRIBER_ID_FORMAT}
MAX_SELECTED_IDS = 50


def validate_choice(param_name: str, value: object, choices: Collection) -> None:
    """Raise `ValueError` if a request parameter's value is not in `choices`."""
    if value not in choices:
        is_range = isinstance(choices, range)
        allowed = f"{choices[0]} to {choices[-1]}" if is_range else ", ".join(choices)
        raise ValueError(f"{value!r} is no valid {param_name}; choose from {allowed}")


@dataclass(frozen=True)
class Selection:
    """Filter criteria combined with OR within a field and AND across fields.

    Unset fields apply no filter. Both date bounds are inclusive UTC dates and accept ISO strings.
    Each filter field accepts a single value or a collection of values.
    """

    date_from: date | None = None
    date_to: date | None = None
    event_type: tuple[str, ...] = ()
    region: tuple[str, ...] = ()
    plan: tuple[str, ...] = ()
    city: tuple[str, ...] = ()
    tower: tuple[str, ...] = ()
    subscriber: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for bound in ("date_from", "date_to"):
            day = getattr(self, bound)
            if day is not None:
                object.__setattr__(self, bound, date.fromisoformat(str(day)))
        for field in FIELD_COLUMNS:
            raw_value = getattr(self, field) or ()
            values = (
                (raw_value,)
                if isinstance(raw_value, str)
                else tuple(dict.fromkeys(raw_value))
            )
            object.__setattr__(self, field, values)
        for event_type in self.event_type:
            validate_choice("usage type", event_type, EVENT_TYPES)
        for field, id_format in ID_FORMATS.items():
            if len(self.values(field)) > MAX_SELECTED_IDS:
                raise ValueError(f"select at most {MAX_SELECTED_IDS} {field} ids")
            for value in self.values(field):
                if not re.fullmatch(id_format, value):
                    raise ValueError(f"{value!r} is no {field} id")

    @property
    def is_dated(self) -> bool:
        return self.date_from is not None or self.date_to is not None

    def covers(self, day: date) -> bool:
        return (self.date_from or day) <= day <= (self.date_to or day)

    def values(self, field: str) -> tuple[str, ...]:
        return getattr(self, field)

    def restricts(self, *fields: str) -> bool:
        return any(self.values(field) for field in fields)

    def columns(self) -> list[str]:
        """Return the column names of the fields with an active filter."""
        return [column for field, column in FIELD_COLUMNS.items() if self.values(field)]

    def without(self, *fields: str) -> Selection:
        """Return a copy with the filters on `fields` cleared."""
        return replace(self, **dict.fromkeys(fields, ()))

    def only(self, *fields: str) -> Selection:
        """Return a copy that keeps only the date range and the filters on `fields`."""
        return self.without(*(field for field in FIELD_COLUMNS if field not in fields))

    def holds(self, *fields: str) -> Column:
        """Build a predicate that is true for rows matching the filters on `fields`."""
        return all_of(
            F.col(FIELD_COLUMNS[field]).isin(*self.values(field))
            for field in fields
            if self.values(field)
        )

    def keep(self, df: DataFrame, *fields: str) -> DataFrame:
        """Return the rows matching the filters on `fields`."""
        return df.filter(self.holds(*fields)) if self.restricts(*fields) else df

    def keep_period(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Filter to the date range using simple comparisons that allow predicate pushdown."""
        in_date_range = clock.within_days(
            timestamp_column, self.date_from, self.date_to
        )
        return df.filter(in_date_range) if self.is_dated else df

    def describe(self) -> str:
        """Return the human-readable, one-line summary shown on exports."""
        bounds = (("from", self.date_from), ("to", self.date_to))
        parts = [f"{label} {day}" for label, day in bounds if day]
        parts += [
            f"{field}: {', '.join(self.values(field))}"
            for field in FIELD_COLUMNS
            if self.values(field)
        ]
        return "; ".join(parts) or "all data"


UNFILTERED = Selection()
