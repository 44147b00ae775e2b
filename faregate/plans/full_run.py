"""Run the cleaning and aggregation stages under one base path, with support for resume and reset."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faregate.functions.clock import timestamp_ntz_literal
from faregate.plans.cleaning import (
    REPORT_FILE,
    compute_input_fingerprint,
    write_cleaned,
)
from faregate.plans.hourly import read_hourly, write_hourly
from faregate.schemas import DEFAULT_YEAR
from faregate.sources.files import StoragePath, generate_unique_name
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.tables import read_raw_lines
from faregate.sources.text import is_write_complete, read_part_files

log = logging.getLogger(__name__)

CLEANED = "cleaned"
STATION_HOURLY = "station_hourly"
ARCHIVE = "_archive"


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. `stage` names it, and the cause is chained."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"the {stage} stage failed: {cause}")
        self.stage = stage


def run_both_stages(
    lines: DataFrame,
    base: str,
    years: Collection[int] = (DEFAULT_YEAR,),
    ordered: bool = False,
) -> dict[str, int]:
    """Clean `lines` into `base/cleaned`, aggregate into `base/station_hourly`, and return counters.

    An interrupted run can be restarted. If it reached stage two, it resumes from the completed
    cleaned folder, provided the input lines and options match. Any other existing output is left
    untouched and raises FileExistsError; call `reset_output` first.
    """
    spark = lines.sparkSession
    root = StoragePath(spark, base)
    cleaned_path = root / CLEANED
    hourly_path = root / STATION_HOURLY
    was_interrupted = is_write_complete(cleaned_path) and not is_write_complete(
        hourly_path
    )
    if not was_interrupted and (_has_output(cleaned_path) or _has_output(hourly_path)):
        raise FileExistsError(
            f"{base} holds the output of an earlier run; reset it first"
        )

    if was_interrupted and (cleaned_path / REPORT_FILE).exists():
        report = (cleaned_path / REPORT_FILE).read_json()
        if report["origin"] != compute_input_fingerprint(lines, years, ordered):
            raise FileExistsError(
                f"{base} holds a run of other lines or options; reset it first"
            )
        counters = report["counters"]
    else:
        with _stage("cleaning"):
            _archive(root, [CLEANED])
            counters = write_cleaned(lines, str(cleaned_path), years, ordered)

    with _stage("aggregation"):
        _archive(root, [STATION_HOURLY])
        write_hourly(
            read_part_files(spark, str(cleaned_path)), str(hourly_path), ordered
        )
    return counters


def reset_output(spark: SparkSession, base: str) -> str | None:
    """Archive both output folders of `base` to allow a new run; a missing base is a no-op.

    Nothing is deleted: the folders move to `base/_archive`, so resetting the wrong path can be
    undone. Returns the archive path, or None if there was nothing to archive.
    """
    # Move the cleaned folder first: if an interruption left only it, the run would look resumable.
    return _archive(StoragePath(spark, base), [CLEANED, STATION_HOURLY])


def list_archived_runs(spark: SparkSession, base: str) -> list[str]:
    """List the folders archived by resets and restarts, oldest first, for a retention job."""
    archive_path = StoragePath(spark, base) / ARCHIVE
    return [str(archive_path / name) for name in archive_path.names()]


def _has_output(folder: StoragePath) -> bool:
    """Check whether `folder` contains more than the temporary files of an uncommitted write."""
    return any(name != "_temporary" for name in folder.names())


def _archive(root: StoragePath, names: Collection[str]) -> str | None:
    existing_names = [name for name in names if (root / name).exists()]
    if not existing_names:
        return None
    archive_path = root / f"{ARCHIVE}/{generate_unique_name()}"
    for name in existing_names:
        (root / name).move_to(archive_path / name)
    log.info("earlier output kept in %s", archive_path)
    return str(archive_path)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error


def ridership_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines into one folder, aggregate them into another, and return the totals."""
    base = create_scratch_folder(spark, "run")
    run_both_stages(read_raw_lines(spark, data_dir), base)
    return read_hourly(spark, f"{base}/{STATION_HOURLY}")


def reset_and_rerun(
    spark: SparkSession, data_dir: str, initial_cutoff: str = "2024-07-01"
) -> DataFrame:
    """Run on deliveries before the cutoff, reset, rerun on all of them, and return the output lines."""
    base = create_scratch_folder(spark, "rerun")
    lines = read_raw_lines(spark, data_dir)
    run_both_stages(
        lines.filter(col("landed_at") < timestamp_ntz_literal(initial_cutoff)), base
    )
    reset_output(spark, base)
    run_both_stages(lines, base)
    cleaned_df, hourly_df = (
        read_part_files(spark, f"{base}/{name}").select(
            lit(name).alias("folder"), "line"
        )
        for name in (CLEANED, STATION_HOURLY)
    )
    return cleaned_df.unionByName(hourly_df)
