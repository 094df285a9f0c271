"""DataFrame helpers used throughout the library."""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from celltally.intervals import from_epoch


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def explode_key_values(
    values: Mapping[str, Column], key_col: str, value_col: str
) -> Column:
    """Unpivot `values` into one row per entry, with the columns `key_col` and `value_col`."""
    stack_args = (
        arg for name, column in values.items() for arg in (F.lit(name), column)
    )
    return F.stack(F.lit(len(values)), *stack_args).alias(key_col, value_col)


def grouping_sets(rows: DataFrame, sets: Sequence[Sequence[str]]) -> GroupedData:
    """Group by several key sets in one pass. Columns outside a row's grouping set are null."""
    return rows.groupingSets(sets, *dict.fromkeys(key for keys in sets for key in keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns of the DataFrames by `keys`, with 0 where a key has no value.

    Equivalent to aggregating each DataFrame and outer-joining the results, but in a single shuffle.
    """
    union_df = union_all(dfs)
    value_cols = (column for column in union_df.columns if column not in keys)
    return union_df.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in value_cols)
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all their columns."""
    union_df = union_all(dfs)
    return union_df.agg(*(F.max(column).alias(column) for column in union_df.columns))


def rank_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    limit: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Prepend a 1-based `rank_no` column and keep the top `limit` rows per `within` group.

    With a limit, each task emits only its local top rows. Without one, each group is ranked in a
    single task, which is only suitable for small inputs such as regions, cities and towers.
    """
    if limit is not None and not within:
        rows = rows.orderBy(*order_by).limit(limit)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    ranked_df = rows.select(rank.alias("rank_no"), "*")
    return (
        ranked_df.filter(F.col("rank_no") <= limit)
        if limit is not None and within
        else ranked_df
    )


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literals. Unlike `createDataFrame`, this needs no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row)) for row in rows], default=datetime.isoformat
    )
    return spark.tvf.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))


def create_interval_df(
    spark: SparkSession, run_starts: Collection[datetime]
) -> DataFrame:
    """Create a DataFrame with one `run_start` row per interval."""
    return create_literal_df(spark, "run_start timestamp", zip(run_starts))


def counts_per_interval(
    rows: DataFrame, condition: Column | bool = True
) -> dict[datetime, int]:
    """Count rows matching `condition` per `run_start`. Collects at most 144 entries per day."""
    counts = (
        rows.groupBy(F.unix_seconds("run_start"))
        .agg(F.count_if(F.lit(condition)))
        .collect()
    )
    return {from_epoch(seconds): count for seconds, count in sorted(counts)}


def intervals_of(rows: DataFrame) -> list[datetime]:
    """Return the distinct `run_start` values of `rows` in chronological order."""
    return list(counts_per_interval(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are rebuilt from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
