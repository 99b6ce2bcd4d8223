"""Reports over the replay results table.

A run is the set of results sharing ``run_timestamp``.  Every report is one
grouped aggregate (partial aggregation absorbs the run that holds a third of
the rows); run selection ("the run with the most rows") is an aggregate
reduced to one row and joined back, never a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qreplay.functions.sqltext import error_signature, statement_type, without_explain
from qreplay.operators.ordinal import asc, desc, rank_within
from qreplay.schemas import RESULT_COLUMNS


def _not_success():
    """Success is not true: a NULL success counts as a failure."""
    return ~F.coalesce(F.col("success"), F.lit(False))


def for_run(results: DataFrame, run_timestamp, success: bool | None = None) -> DataFrame:
    """Results of one run (and optionally one outcome).  With results
    partitioned by run_timestamp the filter prunes partitions."""
    rows = results.where(F.col("run_timestamp") == F.lit(run_timestamp))
    if success is not None:
        rows = rows.where(F.col("success") == F.lit(success))
    return rows


def executed_count(results: DataFrame, run_timestamp) -> int:
    """Number of statements a run executed."""
    return for_run(results, run_timestamp).count()


def run_statistics(results: DataFrame) -> DataFrame:
    """Executed, succeeded and failed statements of each run (NULL success
    counts as failed)."""
    return (
        results.groupBy("run_timestamp")
        .agg(F.count(F.lit(1)).alias("executed"), F.count_if(F.col("success")).alias("succeeded"))
        .withColumn("failed", F.col("executed") - F.col("succeeded"))
    )


def error_summary(results: DataFrame) -> DataFrame:
    """Failures (success false) of each run, by error signature."""
    failed = results.where(F.col("success") == F.lit(False))
    return failed.groupBy("run_timestamp", error_signature("output").alias("signature")).agg(
        F.count(F.lit(1)).alias("n")
    )


def busiest_runs(results: DataFrame, count: int = 1, failed_only: bool = False) -> DataFrame:
    """The ``count`` runs with the most rows (or failed rows), earliest on ties."""
    base = results.where(F.col("success") == F.lit(False)) if failed_only else results
    per_run = base.where(F.col("run_timestamp").isNotNull()).groupBy("run_timestamp").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_run.orderBy(F.col("_rows").desc(), F.col("run_timestamp").asc()).limit(count).select(
        "run_timestamp"
    )


def ranked_error_summary(results: DataFrame, run: DataFrame) -> DataFrame:
    """One run's error summary ordered by n descending, then signature (NULL
    last); ``rank`` is the 1-based place.  Signatures can name objects, so there
    may be many, and several tasks number them."""
    summary = error_summary(results).join(F.broadcast(run), "run_timestamp", "left_semi")
    order = [desc("n"), asc("signature", nulls_last=True)]
    ranked = rank_within(summary, by=[], order=order, out="rank", method="row_number", broadcast_offsets=True)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "signature", "n")


def run_failures(results: DataFrame, run: DataFrame) -> DataFrame:
    """One run's failed statements with their error signatures."""
    rows = results.join(F.broadcast(run), "run_timestamp", "left_semi").where(F.col("success") == F.lit(False))
    return rows.select("sequence", "userquery", "statement", "output", error_signature("output").alias("signature"))


def compare_runs(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Statement-by-statement comparison of two runs (A the earlier).

    ``runs`` holds the two run timestamps.  One pass over both runs' rows,
    keyed by (user, statement without EXPLAIN).
    """
    pair = runs.select(
        "run_timestamp",
        (F.col("run_timestamp") == F.min("run_timestamp").over(Window.partitionBy())).alias("_is_a"),
    )
    both = results.join(F.broadcast(pair), "run_timestamp", "inner")
    a, failed = F.col("_is_a"), _not_success()
    agg = both.groupBy("userquery", without_explain("statement").alias("key_text")).agg(
        F.count_if(a).alias("a_rows"),
        F.count_if(a & failed).alias("a_failed"),
        F.count_if(~a).alias("b_rows"),
        F.count_if(~a & failed).alias("b_failed"),
    )
    status = (
        F.when(F.col("b_rows") == 0, "only_a")
        .when(F.col("a_rows") == 0, "only_b")
        .when((F.col("a_failed") == 0) & (F.col("b_failed") > 0), "new_failure")
        .when((F.col("a_failed") > 0) & (F.col("b_failed") == 0), "fixed")
        .otherwise("same")
    )
    return agg.withColumn("status", status).where(F.col("status") != "same")


def failure_rate_by_type(results: DataFrame) -> DataFrame:
    """Each run's failure rate per statement type (EXPLAIN prefix removed)."""
    return (
        results.groupBy("run_timestamp", statement_type(without_explain("statement")).alias("statement_type"))
        .agg(F.count(F.lit(1)).alias("executed"), F.count_if(_not_success()).alias("failed"))
        .withColumn("fail_rate", F.col("failed") / F.col("executed"))
    )


def user_failure_summary(results: DataFrame) -> DataFrame:
    """Per run and logged user: executed, failed, distinct failed statements
    and distinct error signatures."""
    failed = _not_success()
    return results.groupBy("run_timestamp", "userquery").agg(
        F.count(F.lit(1)).alias("executed"),
        F.count_if(failed).alias("failed"),
        F.count_distinct(F.when(failed, F.col("statement"))).alias("distinct_failed"),
        F.count_distinct(F.when(failed, error_signature("output"))).alias("signatures"),
    )


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Collapse rows equal in everything but sequence (retried tasks)."""
    rest = [c for c in RESULT_COLUMNS if c != "sequence"]
    return results.groupBy(*rest).agg(
        F.min("sequence").alias("sequence"), F.count(F.lit(1)).alias("copies")
    ).select("sequence", *rest, "copies")


def seconds_between(start: str, end: str):
    """Whole seconds from ``start`` to ``end`` (may be negative).

    Local timestamps are subtracted as an interval, so no time zone (and no
    daylight-saving shift) enters the difference."""
    iv = F.col(end) - F.col(start)
    return (
        F.extract(F.lit("DAY"), iv).cast("long") * 86400
        + F.extract(F.lit("HOUR"), iv).cast("long") * 3600
        + F.extract(F.lit("MINUTE"), iv).cast("long") * 60
        + F.extract(F.lit("SECOND"), iv).cast("long")
    )


def slowest_replayed(results: DataFrame, top: int = 20) -> DataFrame:
    """The longest-running replayed statements of every run."""
    base = results.where(
        F.col("run_timestamp").isNotNull() & F.col("timestamp_start").isNotNull() & F.col("timestamp_end").isNotNull()
    ).withColumn("seconds", seconds_between("timestamp_start", "timestamp_end"))
    w = Window.partitionBy("run_timestamp").orderBy(F.col("seconds").desc(), F.col("sequence").asc())
    return (
        base.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("run_timestamp", "rank", "sequence", "userquery", "statement", "seconds", "success")
    )


def run_report(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Each configured run with its settings and its result counts."""
    stats = run_statistics(results)
    mode_used = F.when(F.col("mode") == "session", "session").otherwise("distinct")
    return runs.join(stats, "run_timestamp", "left").select(
        "run_timestamp", "result_table", "replay_database", "log_file_name", "mode",
        mode_used.alias("mode_used"), "lanes", "optimizer", "statement_timeout",
        "standard_conforming_strings", "run_explain", "ended_at",
        F.coalesce("executed", F.lit(0)).alias("executed"),
        F.coalesce("succeeded", F.lit(0)).alias("succeeded"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
    )
