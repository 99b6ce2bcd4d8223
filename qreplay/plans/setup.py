"""Preparing a replay: results table, log source, exclusion list, audit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.schemas import RESULT_SCHEMA
from qreplay.sources.logcsv import read_query_log
from qreplay.sources.patterns import load_exclusion_patterns
from qreplay.functions.sqltext import glob_regex


@dataclass(frozen=True)
class ReplaySetup:
    results_path: str
    log: DataFrame
    patterns: DataFrame
    audit: DataFrame


def results_folder(spark: SparkSession, results_path: str) -> str | None:
    """The folder below ``results_path`` that holds the current results table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(results_path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    resets = [int(n.removeprefix("reset-")) for n in names if n.startswith("reset-")]
    return f"{results_path}/reset-{max(resets)}" if resets else None


def reset_results(spark: SparkSession, results_path: str, erase: bool = False) -> DataFrame:
    """Prepare the results table below ``results_path`` for new runs.

    A missing table is created.  An existing one is kept, unless ``erase`` is
    chosen: then a new, empty one takes its place.  The old files stay in their
    own folder until someone removes them."""
    current = results_folder(spark, results_path)
    if current is None or erase:
        number = int(current.rsplit("-", 1)[1]) + 1 if current else 1
        current = f"{results_path}/reset-{number}"
        spark.createDataFrame([], RESULT_SCHEMA).write.parquet(current)
    return spark.read.schema(RESULT_SCHEMA).parquet(current)


def source_audit(log: DataFrame, expected: str) -> DataFrame:
    """Files the log source reads, their record counts, and whether each file
    name matches the configured name (``*``/``?`` wildcards)."""
    base = F.substring_index(F.col("file_path"), "/", -1)
    return log.groupBy("file_path").agg(F.count(F.lit(1)).alias("records")).select(
        "file_path", "records", F.coalesce(base.rlike(glob_regex(expected)), F.lit(False)).alias("is_expected")
    )


def replay_setup(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    pattern_file: str,
    results_path: str,
    patterns_path: str,
    expected_log_name: str,
    log_root: str | None = None,
) -> ReplaySetup:
    """Create the results table if it is missing, define the log source over ``log_paths``,
    replace the exclusion pattern table from ``pattern_file`` and audit which
    files the source reads."""
    reset_results(spark, results_path)
    log = read_query_log(spark, log_paths, root=log_root)
    patterns = load_exclusion_patterns(spark, pattern_file, patterns_path)
    return ReplaySetup(results_folder(spark, results_path), log, patterns, source_audit(log, expected_log_name))
