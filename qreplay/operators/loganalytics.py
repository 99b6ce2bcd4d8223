"""Reports over the raw log: volumes, durations, errors, duplicates.

All of these are grouped aggregates with map-side partial aggregation, so a
hot user or database (a connection pool writing a tenth of the log) is
pre-aggregated in every task before the shuffle.  Top-k reports use a
row-number filter, which Spark plans as a partial per-task group limit
before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qreplay.functions.sqltext import error_signature, statement_type
from qreplay.schemas import BIND_PREFIX, COMMAND_KEY, LOG_TABLE_COLUMNS


def _command_struct():
    return F.struct(*[F.col(k) for k in COMMAND_KEY])


def bind_list_variety(log: DataFrame) -> DataFrame:
    """How many different bind lists each prepared statement was logged with."""
    prepared = log.where(F.col("event_detail").startswith(BIND_PREFIX))
    return prepared.groupBy("user_name", "database_name", "debug_query_string").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("event_detail").alias("bind_lists"),
        F.max("event_detail").alias("kept_list"),
    )


def duration_percentiles(durations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of command durations per database and user.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregate combines map-side; the rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        durations.groupBy("database_name", "user_name")
        .agg(F.count(F.lit(1)).alias("commands"), F.sum("duration_ms").alias("total_ms"), q.alias("_q"))
        .select(
            "database_name", "user_name", "commands", "total_ms",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
        )
    )


def slowest_statements(durations: DataFrame, top: int = 20) -> DataFrame:
    """The statements that consumed the most logged time, per database."""
    per_stmt = durations.groupBy("database_name", "user_name", "debug_query_string").agg(
        F.count(F.lit(1)).alias("commands"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
    )
    w = Window.partitionBy("database_name").orderBy(
        F.col("total_ms").desc_nulls_last(),
        F.col("debug_query_string").asc_nulls_last(),
        F.col("user_name").asc_nulls_last(),
    )
    return (
        per_stmt.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("database_name", "rank", "user_name", "debug_query_string", "commands", "total_ms", "max_ms")
    )


def approx_distinct_statements(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and database, records and an HyperLogLog++ estimate of the
    number of distinct statement texts."""
    base = log.where(F.col("event_time").isNotNull() & F.col("debug_query_string").isNotNull())
    return base.groupBy(F.substring("event_time", 1, 10).alias("log_day"), "database_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("debug_query_string", rsd).cast("double").alias("distinct_statements"),
    )


def daily_workload_volume(log: DataFrame) -> DataFrame:
    """Daily records, commands, statements and errors per database and user."""
    base = log.where(F.col("event_time").isNotNull())
    command = F.when(F.col("gp_command_count").isNotNull(), _command_struct())
    msg = F.col("event_message")
    return base.groupBy(F.substring("event_time", 1, 10).alias("log_day"), "database_name", "user_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(command).alias("commands"),
        F.count_if(msg.startswith("statement: ") | msg.startswith("execute ")).alias("statements"),
        F.count_if(F.col("event_severity") == "ERROR").alias("errors"),
    )


def statement_type_mix(log: DataFrame) -> DataFrame:
    """Logged statements per database by lower-cased first word."""
    msg = F.col("event_message")
    base = log.where(
        (msg.startswith("statement: ") | msg.startswith("execute ")) & F.col("debug_query_string").isNotNull()
    )
    return base.groupBy("database_name", statement_type("debug_query_string").alias("statement_type")).agg(
        F.count(F.lit(1)).alias("statements"), F.count_distinct("user_name").alias("users")
    )


def logged_errors(log: DataFrame) -> DataFrame:
    """Errors the source database logged, by database, state and signature."""
    errors = log.where(F.col("event_severity") == "ERROR")
    return errors.groupBy(
        "database_name", "sql_state_code", error_signature("event_message").alias("signature")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(_command_struct()).alias("commands"),
        F.count_distinct("user_name").alias("users"),
    )


def repeated_log_records(log: DataFrame) -> DataFrame:
    """Records occurring more than once, with their number of copies."""
    return (
        log.groupBy(*LOG_TABLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# The start stamp in a log file name: srvlog-YYYY-MM-DD_HHMMSS.
_FILE_START = r"(?s).*srvlog-([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})"


def file_start(path) -> "F.Column":
    """'YYYY-MM-DD HH:MM:SS' from the last srvlog-... stamp of a path, or NULL."""
    p = F.col(path) if isinstance(path, str) else path
    ok = p.rlike(_FILE_START)
    stamp = F.concat(
        F.regexp_extract(p, _FILE_START, 1), F.lit(" "),
        F.regexp_extract(p, _FILE_START, 2), F.lit(":"),
        F.regexp_extract(p, _FILE_START, 3), F.lit(":"),
        F.regexp_extract(p, _FILE_START, 4),
    )
    return F.when(ok, stamp)


def late_log_records(log: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per log file, the records written before the file began.

    The file table is small next to the log (one row per delivered file), so
    the join is left to adaptive execution, which broadcasts it when it is.
    """
    files = log_files.select("file_id", "file_path", file_start("file_path").alias("file_start"))
    joined = log.select("file_id", "event_time").join(files, "file_id", "left")
    late = F.substring("event_time", 1, 19) < F.col("file_start")
    return joined.groupBy("file_id").agg(
        F.first("file_path", ignorenulls=True).alias("file_path"),
        F.first("file_start", ignorenulls=True).alias("file_start"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_records"),
        F.min("event_time").alias("earliest_event"),
    )


def log_delivery_gaps(log: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per host, each distinct log file and the next one by start stamp: the
    last second the file's records cover and the seconds from there to the
    next file's start (positive: a span no delivered file covers; negative:
    the files overlap).

    Files are the distinct paths of the file table with a start stamp in their
    name; records are attributed to a path through their file id.  The log is
    reduced to one row per file before anything is ordered, and the ordering
    window runs over files per host, never over records.
    """
    from qreplay.operators.results import seconds_between

    last_seen = log.groupBy("file_id").agg(F.max(F.substring("event_time", 1, 19)).alias("_last"))
    files = log_files.select("file_id", "host", "file_path", file_start("file_path").alias("file_start"))
    per_path = (
        files.join(last_seen, "file_id", "left")
        .where(F.col("file_start").isNotNull())
        .groupBy("host", "file_path")
        .agg(F.min("file_start").alias("file_start"), F.max("_last").alias("_last"))
    )
    covered = F.greatest(F.col("file_start"), F.coalesce(F.col("_last"), F.col("file_start")))
    w = Window.partitionBy("host").orderBy("file_start", "file_path")
    ordered = per_path.select(
        "host", "file_path", "file_start", covered.alias("covered_until"),
        F.lead("file_path").over(w).alias("next_file_path"),
        F.lead("file_start").over(w).alias("next_start"),
    ).where(F.col("next_file_path").isNotNull())
    stamped = ordered.withColumn("_a", F.to_timestamp_ntz("covered_until")).withColumn(
        "_b", F.to_timestamp_ntz("next_start")
    )
    return stamped.select(
        "host", "file_path", "file_start", "covered_until", "next_file_path", "next_start",
        seconds_between("_a", "_b").alias("gap_seconds"),
    )
