"""Search filter values and the tower and subscriber tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.frames import any_of, rank_rows
from celltally.operators.filters import all_value_counts
from celltally.operators.usage import usage_by
from celltally.selection import UNFILTERED, FIELD_COLUMNS, Selection, validate_choice
from celltally.sources.star import Star

SEARCHED_FIELDS = ("tower", "subscriber")

MAX_SEARCH_LENGTH = 64
SEARCH_LIMITS = range(1, 101)
DEFAULT_SEARCH_LIMIT = 30
SMART_SEARCH_HITS = 12
TOWER_PAGE_ROWS = 25


def _contains(column: str, text: Column) -> Column:
    return F.contains(F.lower(column), F.lower(text))


def _id_counts(star: Star, selection: Selection, field: str) -> DataFrame:
    """Count events per tower or subscriber id, applying all filters except the one on `field`."""
    column = FIELD_COLUMNS[field]
    return usage_by(star, selection.without(field), column).select(
        column, "event_count"
    )


def search_values(
    star: Star,
    field: str,
    text: str = "",
    selection: Selection = UNFILTERED,
    limit: int = DEFAULT_SEARCH_LIMIT,
) -> DataFrame:
    """Return the top towers or subscribers by event count whose id contains `text`.

    Matching is case-insensitive and supports the SQL LIKE wildcards `_` and `%`. The filter on
    `field` itself is not applied; it only sets the `selected` flag.
    """
    validate_choice("search field", field, SEARCHED_FIELDS)
    validate_choice("limit", limit, SEARCH_LIMITS)
    if len(text) > MAX_SEARCH_LENGTH:
        raise ValueError(f"a search text has at most {MAX_SEARCH_LENGTH} characters")
    value = F.col(FIELD_COLUMNS[field])
    pattern = "%{}%".format(text.replace("\\", "\\\\"))
    matches = _id_counts(star, selection, field).filter(value.ilike(pattern))
    top_matches = rank_rows(matches, [F.desc("event_count"), value], limit)
    return top_matches.withColumn("selected", value.isin(list(selection.values(field))))


def smart_search(
    star: Star,
    texts: Sequence[str],
    selection: Selection = UNFILTERED,
    limit: int = SMART_SEARCH_HITS,
) -> DataFrame:
    """Return up to `limit` case-insensitive substring matches per text across all six fields.

    Matches rank by field: listed values alphabetically, then towers and subscribers by event count.
    """
    validate_choice("limit", limit, SEARCH_LIMITS)
    search_terms = F.lit(list(dict.fromkeys(texts))).cast("array<string>")
    matches = (
        all_value_counts(star, selection)
        .withColumn("search_text", F.explode(search_terms))
        .filter(_contains("field_value", F.col("search_text")))
    )
    field_name = F.col("field_name")
    order = [
        F.array_position(F.lit(list(FIELD_COLUMNS)), field_name),
        F.when(field_name.isin(*SEARCHED_FIELDS), F.col("event_count")).desc(),
        "field_value",
    ]
    return rank_rows(matches, order, limit, within=["search_text"]).select(
        "search_text", "rank_no", "field_name", "field_value", "event_count"
    )


def search_table(
    table: DataFrame,
    text: str,
    search_columns: Sequence[str],
    sort_by: str,
    descending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Filter a ranked table to rows containing `text` and re-rank them by `sort_by`.

    `text` is matched against `search_columns` as a literal, case-insensitive substring. Ties are
    broken by the original rank, and `limit` is applied after filtering.
    """
    validate_choice("sort column", sort_by, table.columns)
    matches = table.filter(
        any_of(_contains(column, F.lit(text)) for column in search_columns)
    )
    with_sort_key = matches.withColumn("sort_key", F.col(sort_by)).withColumnRenamed(
        "rank_no", "place"
    )
    order = [F.desc("sort_key") if descending else F.asc("sort_key"), "place"]
    return rank_rows(with_sort_key, order, limit).drop("sort_key", "place")


def search_tower_table(
    table: DataFrame, text: str = "", sort_by: str = "rank_no", descending: bool = False
) -> DataFrame:
    """Search `network.tower_table` by id or region and return the first page of results."""
    towers = table.drop("latitude", "longitude")
    search_columns = ("cell_tower_id", "region")
    return search_table(
        towers, text, search_columns, sort_by, descending, TOWER_PAGE_ROWS
    )


def search_subscriber_table(
    table: DataFrame, text: str = "", sort_by: str = "rank_no", descending: bool = False
) -> DataFrame:
    """Search `customers.subscriber_table` by id, city or plan."""
    return search_table(
        table, text, ("subscriber_id", "city", "plan_type"), sort_by, descending
    )
