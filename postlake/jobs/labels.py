"""Jobs that load annotations into the label log and report on consensus and annotator agreement."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.cells import build_run_id, utc_timestamp_literal
from postlake.jobs.inputs import RUN_TIMESTAMP
from postlake.operators import agreement, consensus, labels, skill
from postlake.operators.labels import SheetLayout
from postlake.plans import gold
from postlake.plans.warehouse import Warehouse
from postlake.scaling import checkpoint
from postlake.sources.sheets import decode_sheets
from postlake.sources.tables import read_table

SHARED_SHEET = SheetLayout(annotator_column="annotator")
MIXED_FILES = SheetLayout(annotator_column="annotator", default_annotator="rater_1")
SINGLE_ANNOTATOR_FILES = SheetLayout(
    default_annotator="rater_1", ignored_columns=("post_id",), guideline_ver="v1_single"
)


def gold_load_label_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    layout: SheetLayout = MIXED_FILES,
    clock: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Append annotation files with varying schemas to the label history and return the full log."""
    target = Warehouse(spark, warehouse)
    files = read_table(spark, data_dir, "label_files")
    gold.start_log(target, read_table(spark, data_dir, "label_history"))
    gold.load_labels(target, files, layout, clock)
    return gold.label_log(target)


def gold_load_multi_annotator(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    layout: SheetLayout = SHARED_SHEET,
    clock: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Load the large multi-annotator sheet and return the label log."""
    target = Warehouse(spark, warehouse)
    gold.load_labels(target, read_table(spark, data_dir, "label_sheet"), layout, clock)
    return gold.label_log(target)


def gold_load_single_annotator(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    layout: SheetLayout = SINGLE_ANNOTATOR_FILES,
    clock: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Load files that have no annotator column under the default annotator and return the log."""
    target = Warehouse(spark, warehouse)
    files = read_table(spark, data_dir, "label_files")
    is_single_annotator = ~F.array_contains("header", "annotator")
    gold.load_labels(target, files, layout, clock, only_files=is_single_annotator)
    return gold.label_log(target)


def gold_reload_and_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    clock: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Simulate failure recovery: load the shared sheet three times, timestamped an hour apart,
    leaving the first load staged but uncommitted. Return the log's growth for each attempt.
    """
    target = Warehouse(spark, warehouse)
    sheet = read_table(spark, data_dir, "label_sheet")
    gold.start_log(target, read_table(spark, data_dir, "label_history"))
    timestamps = [clock + timedelta(hours=hours) for hours in range(3)]
    counts = [gold.label_log(target).count()]

    gold.stage_labels(
        target.gold.draft(), sheet, SHARED_SHEET, utc_timestamp_literal(timestamps[0])
    )
    counts.append(gold.label_log(target).count())
    for retry_timestamp in timestamps[1:]:
        gold.load_labels(target, sheet, SHARED_SHEET, retry_timestamp)
        counts.append(gold.label_log(target).count())

    attempts = spark.createDataFrame(
        pa.table(
            {
                "attempt": [1, 2, 3],
                "clock": timestamps,
                "before": counts[:-1],
                "after": counts[1:],
            }
        ),
        "attempt int, clock timestamp_ntz, before bigint, after bigint",
    )
    return attempts.withColumn(
        "run_id", build_run_id("gold", F.col("clock"))
    ).selectExpr(
        "attempt", "run_id", "after - before AS events_added", "after AS log_events"
    )


def label_file_check(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    layout: SheetLayout = MIXED_FILES,
) -> DataFrame:
    """Return each annotation file's validation status and event count, and record rejections."""
    decoded = decode_sheets(
        read_table(spark, data_dir, "label_files"), layout.missing_markers
    )
    validation_results = checkpoint(labels.check_label_sheets(decoded, layout))
    reports = Warehouse(spark, warehouse).store("reports")
    reports.save("refused_label_files", validation_results.filter("status != 'loaded'"))
    return validation_results.select("path", "status", "n_rows", "n_events")


def label_task_columns(
    spark: SparkSession, data_dir: str, layout: SheetLayout = MIXED_FILES
) -> DataFrame:
    """List each annotation file's columns and roles to spot metadata that would load as labels."""
    decoded = decode_sheets(
        read_table(spark, data_dir, "label_files"), layout.missing_markers
    )
    return labels.column_roles(decoded, layout)


def label_preview(spark: SparkSession, data_dir: str, n_events: int = 20) -> DataFrame:
    """Return up to ``n_events`` rows of the label log as a preview."""
    return _read_label_history(spark, data_dir).limit(n_events)


def label_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the label log by load: size, growth and duplicates of earlier events."""
    return consensus.summarise_loads(_read_label_history(spark, data_dir))


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest label for each annotator, item and task."""
    return consensus.get_latest_labels(_read_label_history(spark, data_dir))


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority-vote label for each item and task, or null on a tie."""
    return consensus.majority_vote(_read_current_votes(spark, data_dir))


def skill_weighted_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label per item and task, weighting annotators by skill (Dawid-Skene)."""
    return skill.dawid_skene(_read_current_votes(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement (Cohen's kappa) for each annotator pair and task."""
    return agreement.cohen_kappa(_read_current_votes(spark, data_dir))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator reliability (Krippendorff's alpha) for each task."""
    return agreement.krippendorff_alpha(_read_current_votes(spark, data_dir))


def label_changes_between_guidelines(
    spark: SparkSession, data_dir: str, old: str = "v1", new: str = "v2"
) -> DataFrame:
    """Report label changes for items that the same annotator relabelled under a newer guideline."""
    return consensus.compare_guideline_versions(
        _read_label_history(spark, data_dir), old, new
    )


def _read_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_history")


def _read_current_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus.get_latest_votes(_read_label_history(spark, data_dir))
