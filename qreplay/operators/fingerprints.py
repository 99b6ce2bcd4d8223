"""Statement templates ("fingerprints") and replay regressions.

A fingerprint is the statement with comments removed, literals, numbers and
bind placeholders replaced by ``?``, lower-cased and whitespace collapsed, so
executions that differ only in their values share one template.  Both reports
are grouped aggregates joined on (user or database, fingerprint); no step
gathers a template's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qreplay.operators.commands import command_durations
from qreplay.operators.prediction import statement_shape
from qreplay.schemas import COMMAND_KEY


def _is_statement():
    msg = F.col("event_message")
    return (msg.startswith("statement: ") | msg.startswith("execute ")) & F.col("debug_query_string").isNotNull()


def statement_fingerprints(log: DataFrame) -> DataFrame:
    """Per database and fingerprint: statement records, distinct users and
    commands, logged time of those commands, and one example text (the
    smallest in code-point order)."""
    stmts = log.where(_is_statement()).select(
        "database_name", "user_name", *COMMAND_KEY, "debug_query_string",
        statement_shape("debug_query_string").alias("fingerprint"),
    )
    usage = stmts.groupBy("database_name", "fingerprint").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user_name").alias("users"),
        F.count_distinct(F.struct(*COMMAND_KEY)).alias("commands"),
        F.min("debug_query_string").alias("example"),
    )
    timed = (
        command_durations(log)
        .where(F.col("debug_query_string").isNotNull())
        .groupBy("database_name", statement_shape("debug_query_string").alias("fingerprint"))
        .agg(F.sum("duration_ms").alias("total_ms"), F.count(F.lit(1)).alias("timed_commands"))
    )
    joined = usage.join(
        timed,
        usage["database_name"].eqNullSafe(timed["database_name"]) & (usage["fingerprint"] == timed["fingerprint"]),
        "left",
    )
    return joined.select(
        usage["database_name"], usage["fingerprint"], "records", "users", "commands",
        F.coalesce("timed_commands", F.lit(0)).alias("timed_commands"),
        F.coalesce("total_ms", F.lit(0.0)).alias("total_ms"),
        "example",
    )


def replay_regressions(results: DataFrame, log: DataFrame) -> DataFrame:
    """Per run, user and fingerprint with at least one failed replay: replay
    rows and failures beside the source's logged commands of that user and
    fingerprint and how many of them logged an ERROR.  ``regression`` marks
    templates that fail on replay although every logged execution succeeded."""
    per_command = log.where(F.col("debug_query_string").isNotNull()).groupBy(*COMMAND_KEY).agg(
        F.max("user_name").alias("user_name"),
        F.max("debug_query_string").alias("_text"),
        F.max((F.col("event_severity") == "ERROR").cast("int")).alias("_err"),
    )
    source = per_command.groupBy(F.col("user_name").alias("_u"), statement_shape("_text").alias("_fp")).agg(
        F.count(F.lit(1)).alias("source_commands"), F.sum("_err").cast("long").alias("source_errors")
    )
    failed = ~F.coalesce(F.col("success"), F.lit(False))
    replayed = results.groupBy("run_timestamp", "userquery", statement_shape("statement").alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("replay_rows"), F.count_if(failed).alias("replay_failed")
    ).where(F.col("replay_failed") > 0)
    joined = replayed.join(
        source, F.col("userquery").eqNullSafe(F.col("_u")) & (F.col("fingerprint") == F.col("_fp")), "left"
    )
    commands = F.coalesce("source_commands", F.lit(0))
    errors = F.coalesce("source_errors", F.lit(0))
    return joined.select(
        "run_timestamp", "userquery", "fingerprint", "replay_rows", "replay_failed",
        commands.alias("source_commands"), errors.alias("source_errors"),
        ((commands > 0) & (errors == 0)).alias("regression"),
    )


def replay_vs_source_timing(results: DataFrame, log: DataFrame) -> DataFrame:
    """Per run, user and fingerprint: replayed statements and their mean and
    longest duration in whole seconds, beside the source's timed commands of
    that user and fingerprint with their mean and longest logged duration in
    milliseconds; ``slowdown`` is the replay mean over the source mean (NULL
    without source timings or when the source mean is 0)."""
    from qreplay.operators.results import seconds_between

    source = (
        command_durations(log)
        .where(F.col("debug_query_string").isNotNull())
        .groupBy(F.col("user_name").alias("_u"), statement_shape("debug_query_string").alias("_fp"))
        .agg(
            F.count(F.lit(1)).alias("source_commands"),
            F.avg("duration_ms").alias("source_avg_ms"),
            F.max("duration_ms").alias("source_max_ms"),
        )
    )
    timed = results.where(
        F.col("run_timestamp").isNotNull() & F.col("timestamp_start").isNotNull()
        & F.col("timestamp_end").isNotNull() & F.col("statement").isNotNull()
    )
    replayed = timed.groupBy("run_timestamp", "userquery", statement_shape("statement").alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("replay_rows"),
        F.avg(seconds_between("timestamp_start", "timestamp_end")).alias("replay_avg_seconds"),
        F.max(seconds_between("timestamp_start", "timestamp_end")).alias("replay_max_seconds"),
    )
    joined = replayed.join(
        source, F.col("userquery").eqNullSafe(F.col("_u")) & (F.col("fingerprint") == F.col("_fp")), "left"
    )
    slowdown = F.when(F.col("source_avg_ms") > 0, F.col("replay_avg_seconds") * 1000.0 / F.col("source_avg_ms"))
    return joined.select(
        "run_timestamp", "userquery", "fingerprint", "replay_rows", "replay_avg_seconds", "replay_max_seconds",
        F.coalesce("source_commands", F.lit(0)).alias("source_commands"), "source_avg_ms", "source_max_ms",
        slowdown.alias("slowdown"),
    )
