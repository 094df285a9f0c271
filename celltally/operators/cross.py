"""Cross analysis: a governed measure for the top N values of one dimension, split by another."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions import measures
from celltally.functions.frames import (
    grouping_sets,
    create_literal_df,
    explode_key_values,
    rank_rows,
    union_all,
)
from celltally.operators.usage import Grouping, usage_by, usage_rows
from celltally.selection import UNFILTERED, FIELD_COLUMNS, Selection, validate_choice
from celltally.sources.scratch import checkpointed, staged
from celltally.sources.star import Star

MEASURES = ("events", "data_mb", "voice_minutes", "sms_messages", "subscribers")
SPLIT_FIELDS = ("event_type", "region", "tower", "plan", "city")
DRILL_PATHS = {
    "geography": ("region", "tower"),
    "customer": ("plan", "city", "subscriber"),
    "service": ("event_type", "region", "tower"),
}
LIMITS = range(3, 21)
DEFAULT_LIMIT = 10
NO_SPLIT = "none"
TOTAL_SERIES_LABEL = "All"


@dataclass(frozen=True)
class CrossAnalysisSpec:
    """Cross analysis parameters, validated so that only governed measures can be requested."""

    dimension: str = "region"
    split: str | None = None
    measure: str = "events"
    limit: int = DEFAULT_LIMIT

    def __post_init__(self) -> None:
        validate_choice("dimension", self.dimension, FIELD_COLUMNS)
        if self.split is not None:
            valid_splits = [field for field in FIELD_COLUMNS if field != self.dimension]
            validate_choice("split", self.split, valid_splits)
        validate_choice("measure", self.measure, MEASURES)
        validate_choice("limit", self.limit, LIMITS)

    @property
    def columns(self) -> list[str]:
        return [FIELD_COLUMNS[field] for field in (self.dimension, self.split) if field]

    def grouping(self, selection: Selection) -> Grouping:
        """Return the grouping whose totals this analysis can be computed from."""
        return Grouping(selection, _base_grain_columns(self.columns, self.measure))


def _base_grain_columns(columns: Sequence[str], measure: str) -> Sequence[str]:
    return [*columns, "subscriber_key"] if measure == "subscribers" else columns


def _measure_expressions() -> dict[str, Column]:
    """Map each measure to its expression over usage totals and `unique_subscribers`."""
    return {
        "events": F.col("event_count"),
        "data_mb": measures.data_mb(),
        "voice_minutes": measures.voice_minutes(),
        "sms_messages": F.col("sms_messages"),
        "subscribers": F.col("unique_subscribers"),
    }


def _rollup_measure(
    star: Star,
    selection: Selection,
    columns: Sequence[str],
    measure: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the measure as `metric_value` for each non-empty prefix of `columns`.

    Coarser values are never summed from finer ones, which would compound rounding errors and
    double-count subscribers. Facts are pre-aggregated at the finest grain before being expanded
    to the other levels.
    """
    if totals is None:
        read_usage = usage_rows if len(columns) == 1 else usage_by
        totals = read_usage(star, selection, *_base_grain_columns(columns, measure))
    levels = [columns[: depth + 1] for depth in range(len(columns))]
    grouped = (
        totals.groupBy(*columns) if len(columns) == 1 else grouping_sets(totals, levels)
    )
    aggs = (
        [measures.unique_subscribers()] if measure == "subscribers" else measures.sums()
    )
    return grouped.agg(*aggs).select(
        *columns, _measure_expressions()[measure].alias("metric_value")
    )


def _rank_top_values(
    totals: DataFrame, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    return rank_rows(totals, [F.desc("metric_value"), "dimension_value"], limit, within)


def cross_analysis(
    star: Star,
    spec: CrossAnalysisSpec,
    selection: Selection = UNFILTERED,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per top-N dimension value and series, with the value's rank and total.

    The fact scan is skipped if precomputed `totals` for `spec.grouping` are provided.
    """
    values = _rollup_measure(star, selection, spec.columns, spec.measure, totals)
    if spec.split is None:
        cells = _rank_top_values(
            values.toDF("dimension_value", "metric_value"), spec.limit
        ).withColumns(
            {
                "series_value": F.lit(TOTAL_SERIES_LABEL),
                "total_value": F.col("metric_value"),
            }
        )
    else:
        values = checkpointed(
            values.toDF("dimension_value", "series_value", "metric_value")
        )
        top_n = _rank_top_values(
            values.filter("series_value IS NULL"), spec.limit
        ).selectExpr("rank_no", "dimension_value", "metric_value AS total_value")
        # Safe to broadcast: `top_n` has at most 20 rows.
        cells = values.filter("series_value IS NOT NULL").join(
            F.broadcast(top_n), "dimension_value"
        )
    return cells.select(
        "rank_no", "dimension_value", "series_value", "metric_value", "total_value"
    )


def add_row_numbers(analysis: DataFrame) -> DataFrame:
    """Replace `rank_no` with a global `row_no`, ordered by rank and then descending metric value.

    A split by subscriber has too many rows to number in a single partition. Rows are sorted across
    partitions instead, and each partition's numbers are offset by the preceding row counts.
    """
    df = analysis.orderBy("rank_no", F.desc("metric_value"), "series_value")
    position_cols = {
        "task": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    df = checkpointed(df.withColumns(position_cols))
    offsets = df.groupBy("task").agg(
        F.count("*").alias("rows"), F.max("place").alias("last")
    )
    offsets = offsets.withColumn(
        "shift", F.sum("rows").over(Window.orderBy("task")) - F.col("last")
    )
    row_no = (F.col("place") + F.col("shift")).cast("int").alias("row_no")
    return df.join(F.broadcast(offsets), "task").select(
        row_no, *analysis.drop("rank_no").columns
    )


def pivot_series(analysis: DataFrame, series_cols: Mapping[str, str]) -> DataFrame:
    """Pivot to one column per series. `series_cols` maps series values to column names."""
    pivoted = (
        analysis.groupBy("rank_no", "dimension_value", "total_value")
        .pivot("series_value", list(series_cols))
        .sum("metric_value")
    )
    renamed = pivoted.withColumnsRenamed(dict(series_cols)).fillna(0)
    return renamed.select(
        "rank_no", "dimension_value", *series_cols.values(), "total_value"
    )


def drill(
    star: Star,
    path: str,
    measure: str = "events",
    selection: Selection = UNFILTERED,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Drill down a hierarchy, following the top-ranked value at each level.

    All levels come from a single fact scan: the top N children of every parent are ranked, and
    that small result is then filtered to the parents that were drilled into. To drill into a
    different value, add it to the selection.
    """
    validate_choice("drill path", path, DRILL_PATHS)
    validate_choice("measure", measure, MEASURES)
    validate_choice("limit", limit, LIMITS)
    fields = DRILL_PATHS[path]
    columns = [FIELD_COLUMNS[field] for field in fields]
    node_path = F.array_compact(F.array(*columns))
    nodes = _rollup_measure(star, selection, columns, measure).select(
        F.size(node_path).alias("level_no"),
        F.slice(node_path, 1, F.size(node_path) - 1).alias("parents"),
        F.element_at(node_path, -1).alias("dimension_value"),
        "metric_value",
    )

    nodes = _rank_top_values(nodes, limit, within=["parents"])
    level_no = F.col("level_no")
    for level in range(1, len(fields)):
        top_value = F.when(
            (level_no == level) & (F.col("rank_no") == 1), F.col("dimension_value")
        )
        nodes = nodes.withColumn(
            "drilled", F.max(top_value).over(Window.partitionBy())
        ).filter(
            (level_no <= level) | (F.get("parents", level - 1) == F.col("drilled"))
        )
    name = F.element_at(F.lit(list(fields)), level_no).alias("dimension_name")
    return nodes.select("level_no", name, "rank_no", "dimension_value", "metric_value")


def _required_grain(*fields: str) -> str:
    """Return the event type and location grain required to group by `fields`."""
    location = (
        "tower" if "tower" in fields else "region" if "region" in fields else "any"
    )
    return f"{'event_type' if 'event_type' in fields else 'any'}/{location}"


def _subscriber_totals(star: Star, selection: Selection) -> DataFrame:
    """Aggregate per subscriber at all six `_required_grain` levels, with all field columns."""
    locations = ([], ["region"], ["region", "cell_tower_id"])
    types = ([], ["event_type"])
    grains = [
        ["subscriber_key", *loc, *event_type]
        for loc, event_type in product(locations, types)
    ]
    totals = grouping_sets(usage_by(star, selection, *grains[-1]), grains).agg(
        *measures.sums()
    )

    def first_non_null(*fields: str) -> Column:
        names = (F.when(F.isnotnull(FIELD_COLUMNS[field]), field) for field in fields)
        return F.coalesce(*names, F.lit("any"))

    grain = F.concat_ws(
        "/", first_non_null("event_type"), first_non_null("tower", "region")
    )
    enriched = staged(totals.withColumn("grain", grain), "subscriber-totals").join(
        star.subscribers, "subscriber_key"
    )
    return enriched.withColumn("unique_subscribers", F.lit(1).cast("long"))


def _explode_dimension_splits(
    totals: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Replicate each row of `totals` for every (dimension, split) pair that requires its grain."""
    pairs = product(dimensions, (NO_SPLIT, *SPLIT_FIELDS))
    grain_lookup = create_literal_df(
        totals.sparkSession,
        "grain string, dimension_name string, split_name string",
        [
            (_required_grain(field, split), field, split)
            for field, split in pairs
            if field != split
        ],
    )

    def get_field_value(name: Column, fields: Sequence[str]) -> Column:
        values = (
            F.when(name == field, F.col(FIELD_COLUMNS[field])) for field in fields
        )
        return F.coalesce(*values, F.lit(TOTAL_SERIES_LABEL))

    return totals.join(F.broadcast(grain_lookup), "grain").select(
        "dimension_name",
        "split_name",
        get_field_value(F.col("dimension_name"), dimensions).alias("dimension_value"),
        get_field_value(F.col("split_name"), SPLIT_FIELDS).alias("series_value"),
        *measures.ADDITIVE_COLUMNS,
        "unique_subscribers",
    )


def _unpivot_measures(totals: DataFrame, *keys: str) -> DataFrame:
    values = {
        name: value.cast("double") for name, value in _measure_expressions().items()
    }
    return totals.select(
        *keys, explode_key_values(values, "measure_name", "metric_value")
    )


def compute_all_cross_analyses(
    star: Star, selection: Selection = UNFILTERED, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Compute the cross analysis for every dimension, supported split and measure in one fact scan.

    Each subscriber has one plan and one city, so even distinct counts are additive over those two.
    Only location (tower, region, any) and event type (one, any) need separate distinct counts: six
    grouping sets rather than one for each of the 31 (dimension, split) pairs. The subscriber
    dimension is split only after it has been filtered to the top N.
    """
    validate_choice("limit", limit, LIMITS)
    per_subscriber = _subscriber_totals(star, selection)
    aggs = (*measures.sums(), F.sum("unique_subscribers").alias("unique_subscribers"))
    keys = ("dimension_name", "split_name", "dimension_value", "series_value")
    segments = per_subscriber.groupBy(
        "grain", *map(FIELD_COLUMNS.get, SPLIT_FIELDS)
    ).agg(*aggs)
    cells = checkpointed(
        _explode_dimension_splits(segments, SPLIT_FIELDS).groupBy(*keys).agg(*aggs)
    )

    subscribers = per_subscriber.filter(
        F.col("grain") == _required_grain()
    ).withColumns(
        {
            "dimension_name": F.lit("subscriber"),
            "dimension_value": F.col("subscriber_id"),
        }
    )
    unsplit = union_all([cells.filter(F.col("split_name") == NO_SPLIT), subscribers])
    totals = _unpivot_measures(unsplit, "dimension_name", "dimension_value")
    top_n = checkpointed(
        _rank_top_values(totals, limit, within=["dimension_name", "measure_name"])
    )

    # Safe to broadcast: `top_n` has at most `limit` rows per dimension and measure.
    top_ids = top_n.filter("dimension_name = 'subscriber'").selectExpr(
        "dimension_value AS subscriber_id"
    )
    top_subscribers = per_subscriber.join(
        F.broadcast(top_ids), "subscriber_id", "left_semi"
    )
    values = _unpivot_measures(
        union_all([cells, _explode_dimension_splits(top_subscribers, ["subscriber"])]),
        *keys,
    )
    ranks = F.broadcast(top_n.withColumnRenamed("metric_value", "total_value"))
    return values.join(
        ranks, ["dimension_name", "measure_name", "dimension_value"]
    ).select(
        "dimension_name",
        "split_name",
        "measure_name",
        "rank_no",
        "dimension_value",
        "series_value",
        "metric_value",
        "total_value",
    )
