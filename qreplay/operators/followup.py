"""What to do about a replay's outcomes: objects to import, statements still
failing, plans that changed, and runs that are not complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qreplay.functions.sqltext import bind_list, without_explain
from qreplay.operators.commands import first_records_with_binds
from qreplay.operators.exclusion import exclude_statements
from qreplay.operators.logfilters import noise_free
from qreplay.operators.statements import EXPLAINED_TYPES, prepare_statements
from qreplay.schemas import COMMAND_KEY

_MISSING = r"(?s)\AERROR:  ([^ ]+) (.+) does not exist\z"


def missing_objects(results: DataFrame) -> DataFrame:
    """Objects that each run's failures name as missing on the target."""
    first_line = F.substring_index("output", "\n", 1)
    failed = results.where((F.col("success") == F.lit(False)) & first_line.rlike(_MISSING))
    return failed.groupBy(
        "run_timestamp", "database",
        F.regexp_extract(first_line, _MISSING, 1).alias("kind"),
        F.regexp_extract(first_line, _MISSING, 2).alias("name"),
    ).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("statement").alias("statements"),
        F.count_distinct("userquery").alias("users"),
    )


def open_failures(results: DataFrame) -> DataFrame:
    """Statements whose latest run failed, and since which run they fail.

    A run fails a statement if any of its outcomes did.  Outcomes are reduced
    to one row per statement and run first, so a statement's history is as
    long as the number of runs."""
    key = ["database", "userquery", "key_text"]
    failed = ~F.coalesce("success", F.lit(False))
    per_run = (
        results.where(F.col("run_timestamp").isNotNull())
        .groupBy("database", "userquery", without_explain("statement").alias("key_text"), "run_timestamp")
        .agg(F.max(F.when(failed, F.struct("sequence", "output"))).alias("failure"))
    )
    run, passed = F.col("run_timestamp"), F.col("failure").isNull()
    history = per_run.groupBy(*key).agg(
        F.max(run).alias("last_run"),
        F.max(F.when(passed, run)).alias("last_passed"),
        F.collect_list(F.when(~passed, run)).alias("failing"),
        F.max_by("failure", run).alias("failure"),
    )
    since = F.filter("failing", lambda r: F.col("last_passed").isNull() | (r > F.col("last_passed")))
    return history.where("failure IS NOT NULL").withColumn("failing", since).select(
        *key,
        F.array_min("failing").alias("failing_since"), "last_run", "last_passed",
        F.size("failing").cast("long").alias("failed_runs"), F.col("failure.output").alias("output"),
    )


_COST = r"\(cost=[0-9]+(?:\.[0-9]+)?\.\.([0-9]+(?:\.[0-9]+)?) "


def plan_changes(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Explained statements whose plan has another shape than in the run before.

    The shape is the plan's operator lines without their estimates, so new
    estimates alone are no change."""
    first_line = F.substring_index("output", "\n", 1)
    lines = F.filter(F.split("output", "\n"), lambda x: x.contains("(cost="))
    plans = (
        results.where(
            F.col("success") & F.col("run_timestamp").isNotNull()
            & F.col("statement").startswith("EXPLAIN ") & first_line.rlike(_COST)
        )
        .groupBy("database", "statement", "run_timestamp")
        .agg(F.max_by("output", "sequence").alias("output"))
        .select(
            "database", "statement", "run_timestamp",
            F.array_join(F.transform(lines, lambda x: F.substring_index(x, "(cost=", 1)), "\n").alias("shape"),
            F.regexp_extract(first_line, _COST, 1).cast("double").alias("cost"),
        )
    )
    earlier = Window.partitionBy("database", "statement").orderBy("run_timestamp")
    changed = (
        plans.withColumn("previous_run", F.lag("run_timestamp").over(earlier))
        .withColumn("previous_shape", F.lag("shape").over(earlier))
        .withColumn("previous_cost", F.lag("cost").over(earlier))
        .where("shape != previous_shape")
    )
    used = runs.groupBy("run_timestamp").agg(F.max("optimizer").alias("optimizer"))
    return (
        changed.join(used, "run_timestamp", "left")
        .join(used.toDF("previous_run", "previous_optimizer"), "previous_run", "left")
        .select(
            "database", "statement", "run_timestamp", "previous_run", "optimizer", "previous_optimizer",
            "shape", "previous_shape", "cost", "previous_cost",
        )
    )


def run_completeness(
    runs: DataFrame, log: DataFrame, log_files: DataFrame, patterns: DataFrame, results: DataFrame
) -> DataFrame:
    """For each run, the statements its settings call for against those with a
    recorded outcome.

    Runs that share log, database, mode and explain flag share one workload,
    which is built once.  Repeated statements are counted, not paired row by
    row: of n planned and m recorded copies, the smaller number has a partner."""
    scope = ["log_name", "replay_database", "by_session", "explain"]
    configured = runs.select(
        "run_timestamp",
        F.substring_index("log_file_name", "/", -1).alias("log_name"), "replay_database",
        F.coalesce(F.col("mode") == "session", F.lit(False)).alias("by_session"),
        F.coalesce(F.lower("run_explain").isin("true", "yes", "on", "1"), F.lit(False)).alias("explain"),
    )
    # '*' and '?' are the wildcards of log names.
    like = F.translate(F.regexp_replace("log_name", r"([%_\\])", r"\\$1"), "*?", "%_")
    scopes = configured.select(*scope).distinct().withColumn("pattern", like)
    file_name = F.substring_index("file_path", "/", -1)
    read = log_files.join(scopes, F.like(file_name, F.col("pattern"))).select("file_id", *scope).distinct()
    records = log.where(noise_free()).join(read, "file_id").where("database_name = replay_database")

    in_session = records.where("by_session").withColumn("explain", F.col("explain").cast("string"))
    commands = first_records_with_binds(in_session, [*COMMAND_KEY, "log_name", "replay_database", "explain"])
    grouped = (
        records.where("NOT by_session")
        .groupBy(*scope, "user_name", "debug_query_string")
        .agg(F.max(bind_list("event_detail")).alias("event_detail"))
    )
    columns = [*scope, "user_name", "debug_query_string", "event_detail"]
    work = commands.withColumn("explain", F.col("explain").cast("boolean")).select(*columns).unionByName(grouped.select(*columns))
    sent = prepare_statements(exclude_statements(work, patterns), explain=True)
    plain = F.when(F.col("explain"), F.col("statement")).otherwise(
        F.when(F.col("statement_type").isin(*EXPLAINED_TYPES), F.expr("substr(statement, 9)")).otherwise(F.col("statement"))
    )
    planned = sent.groupBy(*scope, F.col("user_name").alias("user"), plain.alias("text")).agg(F.count(F.lit(1)).alias("n"))
    planned = planned.checkpoint(eager=True)

    done = results.groupBy("run_timestamp", F.col("userquery").alias("u"), F.col("statement").alias("t")).agg(
        F.count(F.lit(1)).alias("m")
    )
    same = [F.col("user").eqNullSafe(F.col("u")), F.col("text").eqNullSafe(F.col("t"))]
    paired = (
        done.join(configured, "run_timestamp").alias("d")
        .join(planned.alias("p"), [F.col(f"d.{c}") == F.col(f"p.{c}") for c in scope] + same)
        .groupBy("run_timestamp").agg(F.sum(F.least("n", "m")).alias("paired"))
    )
    totals = planned.groupBy(*scope).agg(F.sum("n").alias("planned"))
    recorded = done.groupBy("run_timestamp").agg(F.sum("m").alias("recorded"))
    zero = F.lit(0).cast("long")
    planned_n, recorded_n, paired_n = (F.coalesce(c, zero) for c in ("planned", "recorded", "paired"))
    return (
        configured.join(totals, scope, "left").join(recorded, "run_timestamp", "left").join(paired, "run_timestamp", "left")
        .select(
            "run_timestamp", planned_n.alias("planned"), recorded_n.alias("recorded"),
            (planned_n - paired_n).alias("missing"), (recorded_n - paired_n).alias("unplanned"),
        )
    )
