"""Ready-to-run jobs over the stored tables.

Every job takes a SparkSession and the folder holding the Parquet tables
(``query_log``, ``log_files``, ``exclusion_patterns``, ``replay_runs``,
``replay_results``, ``result_spool``) and returns a DataFrame.  Settings
default to the standard replay profile and can be overridden by keyword.
Jobs that write (archives, staged workloads, exports) put their output below
the cluster's checkpoint folder unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.operators import (
    commands, coverage, durations, errorshapes, exclusion, followup, loganalytics, logfilters, results, sessionload,
    suggestions, transactions, workload,
)
from qreplay.operators.statements import prepare_statements as _prepare, prepare_statements_compat as _prepare_compat
from qreplay.functions import sqltext
from qreplay.schemas import LOG_TABLE_COLUMNS
from qreplay.sources import logcsv, spool
from qreplay.tables import table, work_dir

DATABASE = "retail_dw"
SESSION_LANES = 10
DISTINCT_LANES = 20
TIMEOUT_SECONDS = 15.0
EXPECTED_LOG = "srvlog-2026-03-1*.csv.gz"


def _log(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "query_log")


def _patterns(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "exclusion_patterns")


def _results(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "replay_results")


# --- log filters -------------------------------------------------------------

def drop_duration_records(spark, d):
    return logfilters.drop_duration_records(_log(spark, d))


def drop_prepared_inserts(spark, d):
    return logfilters.drop_prepared_inserts(_log(spark, d))


def drop_transaction_control(spark, d):
    return logfilters.drop_transaction_control(_log(spark, d))


def replayable_records(spark, d, database: str = DATABASE):
    return logfilters.replayable_records(_log(spark, d), database)


# --- commands and sessions ---------------------------------------------------

def parse_session_keys(spark, d):
    return commands.parse_session_keys(_log(spark, d))


def propagate_parameters(spark, d):
    out = commands.propagate_parameters(_log(spark, d))
    return out.select(
        "event_time", "session_start_time", "gp_session_id", "process_id", "gp_command_count",
        "event_message", "bind_list",
    )


def first_record_per_command(spark, d):
    return commands.first_record_per_command(_log(spark, d)).select(*LOG_TABLE_COLUMNS)


def tied_commands(spark, d):
    return commands.tied_commands(_log(spark, d))


def reused_session_ids(spark, d):
    return commands.reused_session_ids(_log(spark, d))


def command_durations(spark, d):
    return commands.command_durations(_log(spark, d)).select(
        "session_start_time", "gp_session_id", "process_id", "gp_command_count",
        "user_name", "database_name", "debug_query_string", "duration_ms",
    )


def timeout_candidates(spark, d, timeout_seconds: float = TIMEOUT_SECONDS):
    return commands.timeout_candidates(command_durations(spark, d), timeout_seconds)


def session_summary(spark, d):
    return commands.session_summary(_log(spark, d))


# --- workloads ---------------------------------------------------------------

def session_workload(spark, d, database: str = DATABASE, lanes: int = SESSION_LANES):
    """The staged session-mode workload (staged before positions are set)."""
    return workload.session_workload(_log(spark, d), _patterns(spark, d), database, lanes)


def distinct_workload(spark, d, database: str = DATABASE, lanes: int = DISTINCT_LANES):
    """The staged distinct-mode workload (staged before numbering)."""
    return workload.distinct_workload(_log(spark, d), _patterns(spark, d), database, lanes)


def distinct_statements(spark, d, database: str = DATABASE):
    return workload.distinct_statements(_log(spark, d), _patterns(spark, d), database).select(
        "user_name", "database_name", "debug_query_string", "event_detail", "records"
    )


def lane_sizes(spark, d, database: str = DATABASE):
    return workload.lane_sizes(_log(spark, d), _patterns(spark, d), database, SESSION_LANES, DISTINCT_LANES)


def lane_progress(spark, d, database: str = DATABASE, lanes: int = SESSION_LANES):
    return workload.lane_progress(workload.session_rows(_log(spark, d), _patterns(spark, d), database, lanes))


def mode_comparison(spark, d):
    return workload.mode_comparison(_log(spark, d), _patterns(spark, d))


def prepare_statements(spark, d, database: str = DATABASE, lanes: int = SESSION_LANES, explain: bool = True):
    return _prepare(session_workload(spark, d, database, lanes), explain)


def prepare_statements_compat(spark, d, database: str = DATABASE, lanes: int = SESSION_LANES, explain: bool = True):
    return _prepare_compat(session_workload(spark, d, database, lanes), explain)


def balanced_session_lanes(spark, d, database: str = DATABASE, lanes: int = SESSION_LANES):
    from qreplay.operators.balance import balanced_session_lanes as _balance

    return _balance(workload.session_rows(_log(spark, d), _patterns(spark, d), database, lanes), lanes)


# --- exclusion ---------------------------------------------------------------

def exclude_statements(spark, d):
    return exclusion.exclude_statements(_log(spark, d), _patterns(spark, d))


def excluded_statements(spark, d):
    return exclusion.excluded_statements(_log(spark, d), _patterns(spark, d))


def pattern_hit_counts(spark, d):
    return exclusion.pattern_hit_counts(_log(spark, d), _patterns(spark, d))


# --- statement text ----------------------------------------------------------

def _bind_base(spark, d):
    log = _log(spark, d).where(F.col("debug_query_string").isNotNull())
    return log.select("event_time", "gp_session_id", "gp_command_count", "debug_query_string", "event_detail")


def extract_parameters(spark, d):
    log = _log(spark, d).where(F.col("event_detail").startswith("parameters: $1 = "))
    return log.select(
        "event_time", "process_id", "gp_session_id", "gp_command_count", "event_detail",
        sqltext.extract_parameters("event_detail").alias("params"),
    )


def bind_parameters(spark, d):
    return _bind_base(spark, d).withColumn(
        "bound", sqltext.bind_parameters("debug_query_string", "event_detail")
    )


def bind_parameters_compat(spark, d):
    return _bind_base(spark, d).withColumn(
        "bound", sqltext.bind_parameters_compat("debug_query_string", "event_detail")
    )


def _distinct_texts(spark, d):
    return _log(spark, d).where(F.col("debug_query_string").isNotNull()).select("debug_query_string").distinct()


def strip_comments(spark, d):
    return _distinct_texts(spark, d).withColumn("stripped", sqltext.strip_comments("debug_query_string"))


def strip_comments_compat(spark, d):
    return _distinct_texts(spark, d).withColumn("stripped", sqltext.strip_comments_compat("debug_query_string"))


# --- log reports -------------------------------------------------------------

def bind_list_variety(spark, d):
    return loganalytics.bind_list_variety(_log(spark, d))


def duration_percentiles(spark, d):
    return loganalytics.duration_percentiles(command_durations(spark, d))


def slowest_statements(spark, d):
    return loganalytics.slowest_statements(command_durations(spark, d))


def approx_distinct_statements(spark, d):
    return loganalytics.approx_distinct_statements(_log(spark, d))


def daily_workload_volume(spark, d):
    return loganalytics.daily_workload_volume(_log(spark, d))


def statement_type_mix(spark, d):
    return loganalytics.statement_type_mix(_log(spark, d))


def logged_errors(spark, d):
    return loganalytics.logged_errors(_log(spark, d))


def repeated_log_records(spark, d):
    return loganalytics.repeated_log_records(_log(spark, d))


def late_log_records(spark, d):
    return loganalytics.late_log_records(_log(spark, d), table(spark, d, "log_files"))


def log_source_audit(spark, d, expected: str = EXPECTED_LOG):
    return logcsv.log_source_audit(_log(spark, d), table(spark, d, "log_files"), expected)


def archive_logs(spark, d, path: str | None = None):
    path = path or work_dir(spark, "archive")
    files = table(spark, d, "log_files").select("file_id", "log_date")
    return logcsv.archive_logs(_log(spark, d), files, path)


# --- results reports ---------------------------------------------------------

def run_statistics(spark, d):
    return results.run_statistics(_results(spark, d))


def error_summary(spark, d):
    return results.error_summary(_results(spark, d))


def run_failures(spark, d):
    r = _results(spark, d)
    return results.run_failures(r, results.busiest_runs(r))


def export_error_summary(spark, d, path: str | None = None):
    r = _results(spark, d)
    ranked = results.ranked_error_summary(r, results.busiest_runs(r, failed_only=True))
    path = path or work_dir(spark, "error-summary")
    (
        ranked.coalesce(1)
        .sortWithinPartitions("rank")
        .select("signature", "n")
        .write.mode("errorifexists")
        .options(header="false", quote='"', escape='"', nullValue="", emptyValue='""')
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
    return ranked


def compare_runs(spark, d):
    r = _results(spark, d)
    return results.compare_runs(r, results.busiest_runs(r, count=2))


def failure_rate_by_type(spark, d):
    return results.failure_rate_by_type(_results(spark, d))


def user_failure_summary(spark, d):
    return results.user_failure_summary(_results(spark, d))


def deduplicate_results(spark, d):
    return results.deduplicate_results(_results(spark, d))


def slowest_replayed(spark, d):
    return results.slowest_replayed(_results(spark, d))


def run_report(spark, d):
    return results.run_report(table(spark, d, "replay_runs"), _results(spark, d))


# --- spool -------------------------------------------------------------------

def _spool_parsed(spark, d):
    return spool.spool_records(table(spark, d, "result_spool"))


def load_results(spark, d, results_path: str | None = None):
    base = results_path or work_dir(spark, "results")
    parsed = _spool_parsed(spark, d).checkpoint(eager=True)
    spool.load_results(parsed, f"{base}/results", f"{base}/rejects")
    return spark.read.parquet(f"{base}/results")


def rejected_rows(spark, d):
    return spool.rejected_records(_spool_parsed(spark, d))


def write_results_spool(spark, d, path: str | None = None):
    r = _results(spark, d)
    run_rows = r.join(F.broadcast(results.busiest_runs(r)), "run_timestamp", "left_semi")
    return spool.write_results_spool(run_rows, path or work_dir(spark, "spool"))


# --- catalog, prediction -----------------------------------------------------

def statement_catalog_upsert(spark, d, catalog_path: str | None = None, files_per_merge: int = 1):
    """Merge every log file into the statement catalog, one file per version."""
    from qreplay.streaming.catalog import upsert_statement_catalog

    path = catalog_path or work_dir(spark, "statement-catalog")
    return upsert_statement_catalog(spark, _log(spark, d), path, files_per_merge)


def failure_prediction(spark, d, prior: float = 5.0):
    """Score every distinct replayable statement of the log by its predicted
    chance to fail, learnt from all recorded outcomes; risk_rank orders each
    database's statements riskiest first."""
    from qreplay.operators.ordinal import asc, desc, rank_within
    from qreplay.operators.prediction import score, train

    shapes, types, overall = train(_results(spark, d), prior)
    log = _log(spark, d).where(logfilters.noise_free() & F.col("database_name").isNotNull())
    statements = log.groupBy("user_name", "database_name", "debug_query_string").agg(
        F.count(F.lit(1)).alias("records")
    )
    scored = score(statements, shapes, types, overall, text="debug_query_string")
    ranked = rank_within(
        scored,
        by=["database_name"],
        order=[desc("failure_probability"), asc("debug_query_string"), asc("user_name", nulls_last=True)],
        out="risk_rank",
        method="row_number",
    )
    return ranked.select(
        "database_name", "risk_rank", "user_name", "debug_query_string", "records", "shape",
        "statement_type", "evidence", "failure_probability",
    )


# --- replay ------------------------------------------------------------------

def _profile(spark, d, session_mode: bool):
    """The most recent configured run of the wanted mode (mode exactly
    'session' is session mode; anything else is distinct mode)."""
    runs = table(spark, d, "replay_runs")
    is_session = F.col("mode") == "session"
    pick = runs.where(is_session if session_mode else ~is_session).orderBy(F.col("run_timestamp").desc()).limit(1)
    return pick.first()


def _run_replay(spark, d, row, results_path=None, recorded=None):
    """Replay the workload that a run's profile calls for and append the outcomes,
    as the run proceeds, to the results table at ``results_path``.  With
    ``recorded`` outcomes the run goes on after them."""
    from qreplay.plans import replay as r

    build = session_workload if row.mode == "session" else distinct_workload
    prepared = _prepare(build(spark, d, row.replay_database, row.lanes), r.is_explain_on(row.run_explain))
    sequence = 1
    if recorded is not None:
        sequence = (recorded.agg(F.max("sequence")).first()[0] or 0) + 1
        prepared = r.remaining_after(prepared, recorded.where(F.col("run_timestamp") == F.lit(row.run_timestamp)))
    profile = table(spark, d, "replay_runs").where(F.col("run_timestamp") == F.lit(row.run_timestamp))
    setup = tuple(s.statement for s in r.connection_settings(profile).orderBy("step").collect())
    settings = r.ReplaySettings(row.replay_database, setup, r.parse_timeout(row.statement_timeout))
    path = results_path or work_dir(spark, "replay-results")
    return r.replay_recording(prepared, r.duckdb_target(skipped=setup), settings, row.lanes, row.run_timestamp, path, sequence)


def session_replay(spark, d, results_path: str | None = None):
    """Replay the session workload of the latest session-mode run profile
    against a private in-process DuckDB target (a dry run: statements that
    touch missing objects fail and are recorded as failures).  The outcomes
    carry the profile's run timestamp."""
    return _run_replay(spark, d, _profile(spark, d, session_mode=True), results_path)


def distinct_replay(spark, d, results_path: str | None = None):
    """Replay the distinct workload of the latest distinct-mode run profile."""
    return _run_replay(spark, d, _profile(spark, d, session_mode=False), results_path)


def replay_resume(spark, d, results_path: str | None = None):
    """Continue the latest recorded run with its own settings: each lane goes on
    at its first statement without an outcome.

    ``results_path`` is the results table of the interrupted run, which gets the
    other outcomes too.  Without it the run is one of the stored results, and
    its further outcomes go to a table of their own."""
    from qreplay.plans.replay import recorded_outcomes

    recorded = recorded_outcomes(spark, results_path) if results_path else _results(spark, d)
    runs = table(spark, d, "replay_runs").join(recorded.select("run_timestamp").distinct(), "run_timestamp", "left_semi")
    return _run_replay(spark, d, runs.orderBy(F.col("run_timestamp").desc()).first(), results_path, recorded)


def replay_settings(spark, d):
    """Set-up statements of every run's connections."""
    from qreplay.plans.replay import connection_settings

    return connection_settings(table(spark, d, "replay_runs"))


def finish_replay(spark, d, path: str | None = None):
    """Load spooled outcomes below ``path``, keep rejects and error summaries
    there, and report every run."""
    return spool.finish_replay(_spool_parsed(spark, d).checkpoint(eager=True), _results(spark, d), path or work_dir(spark, "finished"))


# --- follow-up ---------------------------------------------------------------

def missing_objects(spark, d):
    return followup.missing_objects(_results(spark, d))


def open_failures(spark, d):
    return followup.open_failures(_results(spark, d))


def plan_changes(spark, d):
    return followup.plan_changes(_results(spark, d), table(spark, d, "replay_runs"))


def run_completeness(spark, d):
    return followup.run_completeness(
        table(spark, d, "replay_runs"), _log(spark, d), table(spark, d, "log_files"), _patterns(spark, d), _results(spark, d)
    )


def session_temp_tables(spark, d):
    return sessionload.session_temp_tables(_log(spark, d))


def source_concurrency(spark, d):
    return sessionload.source_concurrency(_log(spark, d))


def logged_transactions(spark, d):
    return transactions.logged_transactions(_log(spark, d))


def covering_statements(spark, d, database: str = DATABASE):
    statements = workload.distinct_statements(_log(spark, d), _patterns(spark, d), database).drop("records")
    return coverage.covering_statements(statements.checkpoint(eager=True))


def error_templates(spark, d):
    return errorshapes.error_templates(_results(spark, d))


def commands_at_error(spark, d):
    return sessionload.commands_at_error(_log(spark, d), table(spark, d, "log_files"))


def duration_shifts(spark, d):
    return durations.duration_shifts(_log(spark, d))


def stored_duration_sketches(spark, d, path: str | None = None):
    """Store one summary of durations for each day, and answer from these."""
    path = path or work_dir(spark, "daily-durations")
    durations.daily_duration_sketches(_log(spark, d)).write.parquet(path)
    return durations.period_durations(spark.read.parquet(path))


def object_suggestions(spark, d):
    return suggestions.object_suggestions(missing_objects(spark, d), _log(spark, d))


# --- templates -----------------------------------------------------------------

def statement_fingerprints(spark, d):
    """Logged statements grouped by template, with usage and logged time."""
    from qreplay.operators.fingerprints import statement_fingerprints as _fingerprints

    return _fingerprints(_log(spark, d))


def replay_regressions(spark, d):
    """Templates that fail on replay although their logged executions succeeded."""
    from qreplay.operators.fingerprints import replay_regressions as _regressions

    return _regressions(_results(spark, d), _log(spark, d))


def replay_vs_source_timing(spark, d):
    """Replayed durations beside logged durations per run, user and template."""
    from qreplay.operators.fingerprints import replay_vs_source_timing as _timing

    return _timing(_results(spark, d), _log(spark, d))


def log_delivery_gaps(spark, d):
    """Spans between consecutive log files of a host that no file covers."""
    return loganalytics.log_delivery_gaps(_log(spark, d), table(spark, d, "log_files"))
