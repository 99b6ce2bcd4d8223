"""Replay workloads: what to run, on which lane, in which order.

Session mode keeps the first record of every command and replays each
session on one lane in logged order.  Distinct mode replays each
(user, database, text) once, spread round-robin over lanes.  Both produce the
same columns (``WORKLOAD_COLUMNS``).

Scale notes: noise filters run in the scan; the per-command step is a
map-side-combined aggregate plus a join; exclusion is a map-side filter with
the patterns compiled into the plan; lane sizes are an aggregate over a
bounded number of lanes, broadcast back.  The workload is staged (reliable
checkpoint) before positions are assigned, and positions come from the
skew-safe ``rank_within``, so a lane (a tenth of the log with ten lanes)
never sits in one task and the log is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qreplay.functions.sqltext import bind_list
from qreplay.operators.commands import first_records_with_binds
from qreplay.operators.exclusion import compile_patterns, exclude_statements
from qreplay.operators.logfilters import noise_free
from qreplay.operators.ordinal import asc, rank_within
from qreplay.schemas import WORKLOAD_COLUMNS

SESSION_LANES = 10
DISTINCT_LANES = 20


def _lane_sizes(df: DataFrame) -> DataFrame:
    """Attach lane_size: rows per lane.  The lane table has at most n rows."""
    sizes = df.groupBy("lane").agg(F.count(F.lit(1)).alias("lane_size"))
    return df.join(F.broadcast(sizes), "lane", "inner")


def session_commands(log: DataFrame, database: str) -> DataFrame:
    """Session mode before exclusion: first record of every command of the
    database (ties kept), carrying the command's greatest bind list."""
    records = log.where(noise_free() & (F.col("database_name") == F.lit(database))).select(
        "event_time", "user_name", "database_name", "session_start_time", "gp_session_id",
        "process_id", "gp_command_count", "event_detail", "debug_query_string",
    )
    return first_records_with_binds(records)


def assign_session_lanes(df: DataFrame, lanes: int, session_id: str = "session_id") -> DataFrame:
    """Lane = session number mod ``lanes`` (0 when the id is not an integer),
    so a session never splits across lanes."""
    return df.withColumn(
        "lane", F.coalesce(F.pmod(F.col(session_id).try_cast("int"), F.lit(lanes)), F.lit(0)).cast("int")
    )


def session_rows(log: DataFrame, patterns: DataFrame, database: str, lanes: int = SESSION_LANES) -> DataFrame:
    """Session-mode rows with their lane, before lane sizes and positions:
    user_name, database_name, debug_query_string, event_detail, session_id,
    lane, command_no, query_length, session_start_time, event_time."""
    firsts = exclude_statements(session_commands(log, database), patterns)
    keyed = firsts.select(
        "user_name", "database_name", "debug_query_string", "event_detail",
        F.expr("substr(gp_session_id, 4)").alias("session_id"),
        F.expr("substr(gp_command_count, 4)").try_cast("int").alias("command_no"),
        F.length("debug_query_string").alias("query_length"),
        "session_start_time", "event_time",
    )
    return assign_session_lanes(keyed, lanes).select(
        "user_name", "database_name", "debug_query_string", "event_detail", "session_id", "lane",
        "command_no", "query_length", "session_start_time", "event_time",
    )


def session_workload(log: DataFrame, patterns: DataFrame, database: str, lanes: int = SESSION_LANES) -> DataFrame:
    """Session-mode workload: lanes by session number mod ``lanes``; position
    is the rank in the lane ordering session id as text, command number,
    session start and event time.

    The rows are staged (reliable checkpoint) first: lane sizes and the range
    sample behind the positions then read the staged table instead of
    scanning the log again."""
    staged = session_rows(log, patterns, database, lanes).checkpoint(eager=True)
    ranked = rank_within(
        _lane_sizes(staged),
        by=["lane"],
        order=[
            asc("session_id", nulls_last=True),
            asc("command_no", nulls_last=True),
            asc("session_start_time", nulls_last=True),
            asc("event_time", nulls_last=True),
        ],
        out="position",
        method="rank",
        broadcast_offsets=True,
    )
    return ranked.select(*WORKLOAD_COLUMNS)


def statement_groups(log: DataFrame, database: str) -> DataFrame:
    """(user, database, exact text) groups of kept records with the greatest
    bind list and the number of records."""
    kept = log.where(noise_free() & (F.col("database_name") == F.lit(database)))
    return kept.groupBy("user_name", "database_name", "debug_query_string").agg(
        F.max(bind_list("event_detail")).alias("event_detail"),
        F.count(F.lit(1)).alias("records"),
    )


def distinct_statements(log: DataFrame, patterns: DataFrame, database: str) -> DataFrame:
    """Distinct statements per user against one database, minus exclusions."""
    return exclude_statements(statement_groups(log, database), patterns)


def distinct_workload(
    log: DataFrame, patterns: DataFrame, database: str, lanes: int = DISTINCT_LANES
) -> DataFrame:
    """Distinct-mode workload: rows numbered 1..N by (user, database, text) in
    code-point order, lane = number mod ``lanes``; lane sizes differ by at
    most one."""
    groups = distinct_statements(log, patterns, database).drop("records").checkpoint(eager=True)
    numbered = rank_within(
        groups,
        by=[],
        order=[asc("user_name", nulls_last=True), asc("database_name"), asc("debug_query_string")],
        out="_n",
        method="row_number",
        broadcast_offsets=True,
    )
    shaped = numbered.select(
        "user_name", "database_name", "debug_query_string", "event_detail",
        F.lit(None).cast("string").alias("session_id"),
        F.pmod(F.col("_n"), F.lit(lanes)).cast("int").alias("lane"),
        F.lit(0).alias("command_no"),
        F.length("debug_query_string").alias("query_length"),
        (F.floor((F.col("_n") - 1) / F.lit(lanes)) + 1).cast("long").alias("position"),
    )
    return _lane_sizes(shaped).select(*WORKLOAD_COLUMNS)


def lane_loads(workload: DataFrame, mode: str) -> DataFrame:
    """Statements and sessions per lane, and each lane's share of the mode."""
    per_lane = workload.groupBy("lane").agg(
        F.count(F.lit(1)).alias("statements"), F.count_distinct("session_id").alias("sessions")
    )
    # One row per lane: a bounded table, so a global window is harmless.
    total = F.sum("statements").over(Window.partitionBy())
    return per_lane.select(
        F.lit(mode).alias("mode"), "lane", "statements", "sessions",
        (F.col("statements") / total).alias("share"),
    )


def lane_sizes(
    log: DataFrame, patterns: DataFrame, database: str,
    session_lanes: int = SESSION_LANES, distinct_lanes: int = DISTINCT_LANES,
) -> DataFrame:
    """Lane loads of both modes side by side, to choose a mode and lane count."""
    s = session_rows(log, patterns, database, session_lanes)
    d = distinct_workload(log, patterns, database, distinct_lanes)
    return lane_loads(s, "session").unionByName(lane_loads(d, "distinct"))


def lane_progress(workload: DataFrame, checkpoints: int = 40) -> DataFrame:
    """Progress checkpoints of each lane: every max(1, size div 40) statements
    and at the lane's end."""
    lanes = workload.groupBy("lane").agg(F.count(F.lit(1)).alias("_s"))
    step = F.greatest(F.lit(1), F.floor(F.col("_s") / F.lit(checkpoints))).cast("long")
    done = F.array_union(F.sequence(step, F.col("_s").cast("long"), step), F.array(F.col("_s").cast("long")))
    return lanes.select("lane", "_s", F.explode(done).alias("done")).select(
        "lane", "done", (F.col("done") / F.col("_s")).alias("fraction")
    )


def mode_comparison(log: DataFrame, patterns: DataFrame, lanes_session: int = SESSION_LANES) -> DataFrame:
    """Per database: rows session and distinct replay would run, before and
    after exclusion.  All databases in one pass."""
    compiled = compile_patterns(patterns)
    kept = log.where(noise_free() & F.col("database_name").isNotNull())
    records = kept.select(
        "event_time", "user_name", "database_name", "session_start_time", "gp_session_id",
        "process_id", "gp_command_count", "event_detail", "debug_query_string",
    )
    firsts = first_records_with_binds(
        records, ["database_name", "session_start_time", "gp_session_id", "process_id", "gp_command_count"]
    )
    session = firsts.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("session_before"),
        F.count_if(~compiled.match_any("debug_query_string")).alias("session_rows"),
    )
    groups = kept.groupBy("user_name", "database_name", "debug_query_string").agg(F.count(F.lit(1)).alias("_r"))
    distinct = groups.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("distinct_before"),
        F.count_if(~compiled.match_any("debug_query_string")).alias("distinct_rows"),
    )
    return session.join(distinct, "database_name", "full_outer").select(
        "database_name",
        F.coalesce("session_before", F.lit(0)).alias("session_before"),
        F.coalesce("session_rows", F.lit(0)).alias("session_rows"),
        F.coalesce("distinct_before", F.lit(0)).alias("distinct_before"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
    )
