"""How logged sessions load the source: temp tables they depend on, commands
running at the same time, and what ran when a command failed."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qreplay.functions.sqltext import strip_comments
from qreplay.schemas import COMMAND_KEY, SESSION_KEY

_WORD = r"[\p{L}\p{N}_]"
_CREATES = (
    rf"(?i)(?<!{_WORD})CREATE\s+(?:(?:GLOBAL|LOCAL)\s+)?(?:TEMP|TEMPORARY)\s+TABLE\s+"
    rf"(?:IF\s+NOT\s+EXISTS\s+)?+({_WORD}++)(?!\s*\.)"
)
_USES = rf"(?<!{_WORD})(?<!\.){_WORD}+"


def session_temp_tables(log: DataFrame) -> DataFrame:
    """Temp tables each session creates, with the later commands that name them."""
    texts = (
        log.select(*SESSION_KEY, F.expr("try_cast(substr(gp_command_count, 4) AS int)").alias("command_no"), "debug_query_string")
        .dropna()
        .distinct()
        .withColumn("text", strip_comments("debug_query_string"))
        .withColumn("text", F.regexp_replace("text", r"'(?:[^']|'')*+'", " "))
        .select(*SESSION_KEY, "command_no", "text")
    )
    names = F.transform(F.regexp_extract_all("text", F.lit(_CREATES), 1), F.lower)
    created = (
        texts.select(*SESSION_KEY, "command_no", F.explode(names).alias("table_name"))
        .groupBy(*SESSION_KEY, "table_name")
        .agg(F.min("command_no").alias("created_by"))
    )
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_USES), 0), F.lower))
    named = (
        texts.join(created.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi")
        .select(*SESSION_KEY, "command_no", F.explode(words).alias("table_name"))
        .distinct()
    )
    later = F.when(F.col("command_no") > F.col("created_by"), F.col("command_no"))
    return (
        created.join(named, [*SESSION_KEY, "table_name"], "left")
        .groupBy(*SESSION_KEY, "table_name", "created_by")
        .agg(F.count_distinct(later).alias("later_uses"), F.max(later).alias("last_use"))
    )


_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6} UTC\z"
_SECOND, _HOUR = 1_000_000, 3_600_000_000


def event_micros() -> Column:
    """Microseconds since 1970 of a valid ``event_time``, else NULL."""
    micros = F.expr("unix_micros(try_cast(concat(substr(event_time, 1, 26), '+00:00') AS timestamp))")
    return F.when(F.col("event_time").rlike(_TIME), micros)


def _floored(value: str, unit: int) -> str:
    """SQL for ``value`` in whole units, also before 1970."""
    return f"(({value}) - pmod({value}, {unit})) div {unit}"


def source_concurrency(log: DataFrame) -> DataFrame:
    """Commands running at the same time, per database and clock hour.

    Starts and ends are summed second by second first; an hour then has at most
    3,600 rows to run through, however busy it was."""
    runs = (
        log.select(*COMMAND_KEY, "database_name", event_micros().alias("at"))
        .dropna(subset=COMMAND_KEY)
        .groupBy(*COMMAND_KEY)
        .agg(F.max("database_name").alias("database_name"), F.min("at").alias("start"), F.max("at").alias("end"))
        .where("start IS NOT NULL")
    )
    hours = runs.withColumn("hour", F.explode(F.expr(f"sequence({_floored('start', _HOUR)}, {_floored('end', _HOUR)})")))
    inside = hours.select(
        "database_name", "hour",
        F.greatest("start", F.col("hour") * _HOUR).alias("first"),
        F.least("end", (F.col("hour") + 1) * _HOUR).alias("until"), "end",
    )
    key = ["database_name", "hour"]
    totals = inside.groupBy(*key).agg(F.count(F.lit(1)).alias("commands"), F.sum(F.col("until") - F.col("first")).alias("busy"))
    # A command still runs in the microsecond of its end.
    ends = inside.where(f"end + 1 < (hour + 1) * {_HOUR}").select(*key, (F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    steps = inside.select(*key, F.col("first").alias("at"), F.lit(1).alias("change")).unionByName(ends)
    steps = steps.groupBy(*key, "at").agg(F.sum("change").alias("change"))
    second = F.expr(_floored("at", _SECOND))
    within = Window.partitionBy(*key, "second").orderBy("at")
    seconds = (
        steps.withColumn("second", second)
        .withColumn("running", F.sum("change").over(within))
        .groupBy(*key, "second")
        .agg(F.sum("change").alias("change"), F.max("running").alias("highest"))
    )
    before = Window.partitionBy(*key).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (
        seconds.withColumn("highest", F.col("highest") + F.coalesce(F.sum("change").over(before), F.lit(0)))
        .groupBy(*key)
        .agg(F.max("highest").alias("peak"))
    )
    both = totals.alias("t").join(
        peaks.alias("p"), F.col("t.database_name").eqNullSafe(F.col("p.database_name")) & (F.col("t.hour") == F.col("p.hour"))
    )
    return both.select(
        "t.database_name",
        F.expr("TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, int(t.hour))").alias("hour"),
        "commands", "peak", (F.col("busy") / F.lit(float(_HOUR))).alias("average"),
    )


_FAILED = ("error_session_start", "error_session_id", "error_process_id", "error_command")
_LOWEST, _HIGHEST = 20, 60


def commands_at_error(log: DataFrame, files: DataFrame) -> DataFrame:
    """For every logged error, the other commands that ran on the same server.

    Times are cut into buckets of 2^level microseconds, and a command is filed at
    the lowest level (a second or more) where one bucket is as long as it.  So
    it lies in two buckets at most, and an error looks into one for each level,
    however long commands run."""
    hosts = files.select("file_id", "host")
    records = (
        log.dropna(subset=COMMAND_KEY).join(hosts, "file_id", "left")
        .select("host", *COMMAND_KEY, "user_name", "database_name", "debug_query_string", "event_severity", "sql_state_code", event_micros().alias("at"))
    )
    bucket = F.expr("array_distinct(array(shiftright(start, level), shiftright(end, level)))")
    commands = (
        records.groupBy("host", *COMMAND_KEY)
        .agg(
            F.min("at").alias("start"), F.max("at").alias("end"),
            *[F.max(c).alias(c) for c in ("user_name", "database_name", "debug_query_string")],
        )
        .where("start IS NOT NULL")
        .withColumn("level", F.greatest(F.lit(_LOWEST), F.length(F.bin(F.col("end") - F.col("start")))))
        .withColumn("bucket", F.explode(bucket))
    )
    failed = [c.alias(name) for c, name in zip(map(F.col, COMMAND_KEY), _FAILED)]
    errors = (
        records.where("event_severity = 'ERROR' AND at IS NOT NULL")
        .select(F.col("host").alias("error_host"), "at", "sql_state_code", *failed).distinct()
        .withColumn("error_level", F.explode(F.sequence(F.lit(_LOWEST), F.lit(_HIGHEST))))
        .withColumn("error_bucket", F.expr("shiftright(at, error_level)"))
    )
    same_command = [F.col(c) == F.col(name) for c, name in zip(COMMAND_KEY, _FAILED)]
    running = errors.join(
        commands,
        F.col("host").eqNullSafe(F.col("error_host")) & (F.col("level") == F.col("error_level"))
        & (F.col("bucket") == F.col("error_bucket")) & F.col("at").between(F.col("start"), F.col("end"))
        & ~reduce(and_, same_command),
    )
    time = F.expr("TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, CAST(at AS decimal(20, 0)) / 1000000)")
    return running.select(
        "host", time.alias("error_time"), "sql_state_code", *_FAILED, *COMMAND_KEY, "user_name", "database_name", "debug_query_string"
    )
