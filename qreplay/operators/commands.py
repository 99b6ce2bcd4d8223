"""Per-command and per-session steps over the log.

A command is every record sharing (session_start_time, gp_session_id,
process_id, gp_command_count), NULL parts equal.  Per-command facts (the
first time, the bind list) are computed with a grouped aggregate and joined
back on the null-safe key, rather than with a window: the aggregate combines
map-side, and adaptive execution can split a hot key in the join, whereas a
window would put a whole oversized command into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import bind_list
from qreplay.schemas import COMMAND_KEY, LOG_TABLE_COLUMNS


def _key_alias(i: int) -> str:
    return f"_key_{i}"


def _key_parts(keys: Sequence[str]) -> list[Column]:
    """Text keys as columns without NULLs, in which equal keys stay equal and
    NULL keys match each other.  Grouping and joining on the same expressions
    needs one exchange of the facts."""
    return [part for k in keys for part in (F.coalesce(F.col(k), F.lit("")), F.col(k).isNull())]


def _per_key(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*[part.alias(_key_alias(i)) for i, part in enumerate(_key_parts(keys))]).agg(*aggs)


def _key_match(keys: Sequence[str]) -> list[Column]:
    return [part == F.col(_key_alias(i)) for i, part in enumerate(_key_parts(keys))]


def parse_session_keys(log: DataFrame) -> DataFrame:
    """Session and command numbers, statement length and bind list per record."""
    session_id = F.expr("substr(gp_session_id, 4)")
    return log.select(
        "event_time", "user_name", "database_name", "process_id", "session_start_time",
        "gp_session_id", "gp_command_count",
        session_id.alias("session_id"),
        session_id.try_cast("int").alias("session_no"),
        F.expr("substr(gp_command_count, 4)").try_cast("int").alias("command_no"),
        F.length("debug_query_string").alias("query_length"),
        bind_list("event_detail").alias("bind_list"),
    )


def propagate_parameters(log: DataFrame, keys: Sequence[str] = COMMAND_KEY) -> DataFrame:
    """Every record gets its command's greatest bind list (code-point order)."""
    binds = _per_key(log, keys, F.max(bind_list("event_detail")).alias("bind_list"))
    joined = log.join(binds, _key_match(keys), "inner")
    return joined.select(*log.columns, "bind_list")


def first_records(log: DataFrame, keys: Sequence[str] = COMMAND_KEY, keep_ties: bool = True) -> DataFrame:
    """Records whose event_time text is the smallest of their command.

    Ties are all kept (rank semantics).  A NULL time sorts after every text, so
    NULL-time records stay only when all of the command's times are NULL.
    With ``keep_ties=False`` an arbitrary single record per command is kept.
    """
    firsts = _per_key(log, keys, F.min("event_time").alias("_first_time"))
    at_first = (F.col("event_time") == F.col("_first_time")) | F.col("_first_time").isNull()
    kept = log.join(firsts, _key_match(keys) + [at_first], "left_semi")
    if keep_ties:
        return kept
    return kept.dropDuplicates(list(keys))


def first_record_per_command(log: DataFrame) -> DataFrame:
    return first_records(log, COMMAND_KEY)


def first_records_with_binds(records: DataFrame, keys: Sequence[str] = COMMAND_KEY) -> DataFrame:
    """First records of each command, carrying the command's greatest bind list
    in ``event_detail`` (one aggregate, one join)."""
    facts = _per_key(
        records,
        keys,
        F.min("event_time").alias("_first_time"),
        F.max(bind_list("event_detail")).alias("_bind"),
    )
    at_first = (F.col("event_time") == F.col("_first_time")) | F.col("_first_time").isNull()
    joined = records.join(facts, _key_match(keys) + [at_first], "inner")
    cols = [c for c in records.columns if c != "event_detail"]
    return joined.select(*cols, F.col("_bind").alias("event_detail"))


def tied_commands(log: DataFrame) -> DataFrame:
    """Commands whose first records tie on time (they would replay twice)."""
    base = log.where(F.col("debug_query_string").isNotNull() & F.col("event_time").isNotNull())
    firsts = first_records(base)
    per_record = firsts.groupBy(*LOG_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_record.groupBy(*COMMAND_KEY)
        .agg(
            F.first("event_time").alias("first_time"),
            F.sum("_copies").alias("tied"),
            F.count(F.lit(1)).alias("distinct_records"),
        )
        .where(F.col("tied") >= 2)
    )


def reused_session_ids(log: DataFrame) -> DataFrame:
    """Session ids seen with more than one session start."""
    base = log.where(F.col("gp_session_id").isNotNull() & F.col("session_start_time").isNotNull())
    return (
        base.groupBy("gp_session_id")
        .agg(
            F.count_distinct("session_start_time").alias("starts"),
            F.min("session_start_time").alias("first_start"),
            F.max("session_start_time").alias("last_start"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.col("starts") >= 2)
    )


# A duration record: 'duration: X ms' with X a decimal number.
_DURATION = r"^duration: ([0-9]+(?:\.[0-9]+)?) ms$"


def command_durations(log: DataFrame) -> DataFrame:
    """Each command's recorded duration in milliseconds (the greatest, if
    several), with user, database and text from its duration records."""
    keyed = log.where(
        F.col("session_start_time").isNotNull()
        & F.col("gp_session_id").isNotNull()
        & F.col("process_id").isNotNull()
        & F.col("gp_command_count").isNotNull()
        & F.col("event_message").rlike(_DURATION)
    )
    ms = F.regexp_extract("event_message", _DURATION, 1).cast("double")
    return keyed.groupBy(*COMMAND_KEY).agg(
        F.max("user_name").alias("user_name"),
        F.max("database_name").alias("database_name"),
        F.max("debug_query_string").alias("debug_query_string"),
        F.max(ms).alias("duration_ms"),
    )


def timeout_candidates(durations: DataFrame, timeout_seconds: float = 15.0) -> DataFrame:
    """Commands that ran at least as long as the replay statement timeout."""
    return durations.where(F.col("duration_ms") >= F.lit(1000.0 * timeout_seconds))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per logged session: who, where, how much, when."""
    base = log.where(F.col("gp_session_id").isNotNull())
    return base.groupBy("session_start_time", "gp_session_id", "process_id").agg(
        F.max("user_name").alias("user_name"),
        F.max("database_name").alias("database_name"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("gp_command_count").alias("commands"),
        F.count_if(F.col("event_severity") == "ERROR").alias("errors"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
