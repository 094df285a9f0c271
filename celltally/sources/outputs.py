"""Output helpers: report sections as Parquet or JSON, and exports as CSV."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.frames import union_all
from celltally.session import run_concurrently

# Include a header, escape quotes by doubling them, preserve whitespace and use UTC timestamps.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _write_section(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_sections(
    sections: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite `<folder>/<name>.parquet` for each section and read the results back."""
    spark = next(iter(sections.values())).sparkSession
    write_jobs = (
        partial(_write_section, df, f"{folder}/{name}.parquet")
        for name, df in sections.items()
    )
    return dict(zip(sections, run_concurrently(spark, write_jobs)))


def row_to_json() -> Column:
    """Serialize a row to a JSON object, keeping null fields and formatting timestamps in UTC."""
    return F.to_json(F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})


def to_json_documents(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sections into rows of section name and JSON document, for a client to render."""
    document = row_to_json().alias("document")
    return union_all(
        df.select(F.lit(name).alias("section"), document)
        for name, df in sections.items()
    )


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as CSV to the new folder `path`, and read the files back.

    All fields are quoted and nulls are written as empty fields. Rows are sorted by the first
    column if it is `rank_no` or `row_no`. An empty field is read back as an empty string in a
    string column and as null in any other.
    """
    ordered_df = (
        rows.orderBy(rows.columns[0])
        if rows.columns[0] in ("rank_no", "row_no")
        else rows
    )
    ordered_df.write.options(quoteAll=True, **_CSV_DIALECT).csv(path)
    reader = rows.sparkSession.read.schema(rows.schema)
    return (
        reader.options(multiLine=True, mode="FAILFAST", **_CSV_DIALECT)
        .csv(path)
        .fillna("")
    )
