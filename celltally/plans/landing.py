"""Jobs that process raw lines without modifying the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions.frames import cached, intervals_of
from celltally.operators import validation
from celltally.operators.resplit import resplit_hours
from celltally.sources import files
from celltally.sources.logs import Quarantine, RawLogs
from celltally.sources.scratch import checkpointed


def write_quarantine(lines: DataFrame, quarantine: Quarantine) -> None:
    """Overwrite the quarantine of each interval in `lines`, clearing it if no line is rejected."""
    with cached(validation.rejected_lines(validation.check_lines(lines))) as rejected:
        quarantine.replace(rejected, intervals_of(lines))


def resplit_hourly_files(lines: DataFrame, target: RawLogs) -> DataFrame:
    """Write `lines` to `target`, splitting hourly files into ten-minute intervals.

    Returns the total, moved-in and valid line counts for each interval after the split.
    """
    is_new_target = not files.exists(target.spark, target.path)
    if not is_new_target and set(lines.inputFiles()) & set(target.read().inputFiles()):
        raise ValueError(
            "the original files must stay as they are; choose another target"
        )
    checked = validation.validate_parsed_lines(
        resplit_hours(validation.parse_lines(lines))
    )
    with cached(
        checked.select("run_start", "raw_record", "moved", "is_valid")
    ) as resplit_lines:
        target.land(resplit_lines)
        counts = resplit_lines.groupBy("run_start").agg(
            F.count("*").alias("raw_rows"),
            F.count_if("moved").alias("moved_in"),
            F.count_if("is_valid").alias("valid_rows"),
        )
        return checkpointed(counts)
