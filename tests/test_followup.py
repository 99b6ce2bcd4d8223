"""Follow-up reports on small inputs made up for these tests."""

import datetime as dt

from qreplay.operators import followup, sessionload
from qreplay.plans.replay import connection_settings, remaining_after
from qreplay.plans.setup import reset_results, results_folder
from qreplay.schemas import LOG_COLUMNS, RESULT_SCHEMA
from qreplay.sources import spool
from qreplay.tables import work_dir

DAY = [dt.datetime(2026, 3, d) for d in range(1, 10)]


def _results(spark, *rows):
    """Rows of (sequence, run, user, statement, success, output)."""
    return spark.createDataFrame(
        [(n, run, user, "db", text, 1, ok, out, None, None) for n, run, user, text, ok, out in rows], RESULT_SCHEMA
    )


def _log(spark, *records):
    return spark.createDataFrame(
        [tuple({"file_id": "f", **r}.get(c) for c in [*LOG_COLUMNS, "file_id"]) for r in records],
        ", ".join(f"{c} string" for c in [*LOG_COLUMNS, "file_id"]),
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_missing_objects_names_the_object(spark):
    found = followup.missing_objects(_results(
        spark,
        (1, DAY[0], "ana", "a", False, 'ERROR:  relation "s.t" does not exist\nLINE 1'),
        (2, DAY[0], "bob", "a", False, 'ERROR:  relation "s.t" does not exist'),
        (3, DAY[0], None, None, False, "ERROR:  function f(integer, text) does not exist"),
        (4, DAY[0], "ana", "a", False, "ERROR: relation x does not exist"),
        (5, DAY[0], "ana", "a", True, "ERROR:  relation x does not exist"),
    ))
    assert _rows(found) == [
        (DAY[0], "db", "function", "f(integer, text)", 1, 0, 0), (DAY[0], "db", "relation", '"s.t"', 2, 1, 2),
    ]


def test_open_failures_count_from_the_last_pass(spark):
    found = followup.open_failures(_results(
        spark,
        (1, DAY[0], "ana", "EXPLAIN q", False, "old"), (2, DAY[1], "ana", "q", True, ""),
        (3, DAY[2], "ana", "q", False, "x"), (4, DAY[3], "ana", "q", True, ""), (5, DAY[3], "ana", "q", None, "y"),
        (6, DAY[0], None, "r", False, None), (7, DAY[0], "ana", "fixed", False, "x"), (8, DAY[1], "ana", "fixed", True, ""),
        (9, None, "ana", "no run", False, "x"),
    ))
    assert _rows(found) == [
        ("db", "ana", "q", DAY[2], DAY[3], DAY[1], 2, "y"), ("db", None, "r", DAY[0], DAY[0], None, 1, None),
    ]


def test_plan_changes_ignore_estimates(spark):
    def plan(cost, step):
        return f"Gather  (cost=0.00..{cost} rows=1)\n  ->  {step}  (cost=0.00..1 rows=1)\nSettings: x"

    runs = spark.createDataFrame([(DAY[0], "on"), (DAY[2], "off")], "run_timestamp timestamp_ntz, optimizer string")
    found = followup.plan_changes(_results(
        spark,
        (1, DAY[0], "a", "EXPLAIN q", True, plan("5.5", "Seq Scan")), (2, DAY[1], "a", "EXPLAIN q", True, plan("9", "Seq Scan")),
        (3, DAY[2], "a", "EXPLAIN q", True, plan("7", "Index Scan")), (4, DAY[3], "a", "EXPLAIN q", True, "no plan"),
    ), runs)
    shape = "Gather  \n  ->  {}  "
    assert _rows(found) == [
        ("db", "EXPLAIN q", DAY[2], DAY[1], "off", None, shape.format("Index Scan"), shape.format("Seq Scan"), 7.0, 9.0)
    ]


def test_run_completeness_pairs_copies_once(spark):
    runs = spark.createDataFrame(
        [(DAY[0], "/logs/day_?.csv", "db", "session", "yes"), (DAY[1], "day_1.csv", "db", "Session", "false"), (DAY[2], "day%.csv", "db", "session", "true"), (DAY[3], "day_1.csv", "db", "Session", " true")],
        "run_timestamp timestamp_ntz, log_file_name string, replay_database string, mode string, run_explain string",
    )
    files = spark.createDataFrame([("f", "/x/day_1.csv"), ("f", "/y/day_1.csv")], "file_id string, file_path string")
    patterns = spark.createDataFrame([(1, "vacuum%")], "pattern_no int, query_pattern string")
    base = {"database_name": "db", "user_name": "ana", "session_start_time": "s", "gp_session_id": "con1", "process_id": "p1", "event_message": "statement"}
    log = _log(spark, *[
        {**base, "gp_command_count": f"cmd{i}", "event_time": f"{i}", "debug_query_string": text}
        for i, text in enumerate(["select 1", "select 1", "set x", "vacuum t"])
    ])
    results = _results(
        spark, (1, DAY[0], "ana", "EXPLAIN select 1", True, ""), (2, DAY[0], "ana", "select 1", True, ""), (3, DAY[1], "ana", "select 1", True, ""),
    )
    found = followup.run_completeness(runs, log, files, patterns, results)
    assert _rows(found) == [(DAY[0], 3, 2, 2, 1), (DAY[1], 2, 1, 1, 0), (DAY[2], 0, 0, 0, 0), (DAY[3], 2, 0, 2, 0)]


def test_temp_tables_and_their_later_uses(spark):
    base = {"session_start_time": "s", "gp_session_id": "con1", "process_id": "p1"}
    texts = [
        "create /* x */ TEMP table if not exists Tmp_1 as select 1", "select * from tmp_1, x.tmp_1", "select 'tmp_1'",
        "select s.tmp_1, tmp_12", "drop table TMP_1", "create temp table s.other (a int)",
    ]
    log = _log(spark, *[{**base, "gp_command_count": f"cmd{i}", "debug_query_string": t} for i, t in enumerate(texts)] * 2)
    assert _rows(sessionload.session_temp_tables(log)) == [("s", "con1", "p1", "tmp_1", 0, 2, 4)]


def test_concurrency_counts_the_last_microsecond(spark):
    def command(n, *times):
        key = {"session_start_time": "s", "gp_session_id": "con1", "process_id": "p1", "gp_command_count": f"cmd{n}"}
        return [{**key, "database_name": "db", "event_time": f"2026-03-02 {t} UTC"} for t in times]

    log = _log(
        spark, *command(1, "10:00:00.000000", "10:00:10.000000"), *command(2, "10:00:10.000000", "10:00:10.000000"),
        *command(3, "10:00:10.000001", "11:00:01.000000"), *command(4, "25:00:00.000000"),
    )
    first, second = _rows(sessionload.source_concurrency(log))
    assert first[:4] == ("db", dt.datetime(2026, 3, 2, 10), 3, 2) and second[:4] == ("db", dt.datetime(2026, 3, 2, 11), 1, 1)
    assert abs(first[4] * 3600 - (10 + 3589.999999)) < 1e-6 and abs(second[4] * 3600 - 1) < 1e-9


def test_concurrency_before_1970(spark):
    key = {"session_start_time": "s", "gp_session_id": "con1", "process_id": "p1", "gp_command_count": "cmd1"}
    log = _log(spark, *[{**key, "event_time": f"1969-12-31 22:{m}:00.000000 UTC"} for m in (15, 45)])
    assert _rows(sessionload.source_concurrency(log)) == [(None, dt.datetime(1969, 12, 31, 22), 1, 1, 0.5)]


def test_connection_settings_in_order(spark):
    runs = spark.createDataFrame(
        [(DAY[0], "on", "15s", "off")],
        "run_timestamp timestamp_ntz, optimizer string, statement_timeout string, standard_conforming_strings string",
    )
    assert [r.statement for r in connection_settings(runs).orderBy("step").collect()] == [
        "set optimizer=on;", "set statement_timeout='15s';", "set application_name='replay';", "set standard_conforming_strings=off;",
    ]


def test_resume_leaves_out_no_repeated_statement(spark):
    work = spark.createDataFrame(
        [("a", "set x", 0, 1), ("a", "q", 0, 2), ("a", "set x", 0, 3), ("a", "r", 0, 4), ("a", "set x", 1, 1)],
        "user_name string, statement string, lane int, position long",
    )
    recorded = spark.createDataFrame([("a", "set x")] * 2 + [("a", "q")], "userquery string, statement string")
    # One of three copies is open, and it may be that of either lane.
    assert _rows(remaining_after(work, recorded).select("lane", "position")) == [(0, 3), (0, 4), (1, 1)]
    placed = spark.createDataFrame([(0, 1), (0, 2)], "lane int, position long")
    assert _rows(remaining_after(work, placed).select("lane", "position")) == [(0, 3), (0, 4), (1, 1)]


def test_reset_erases_only_by_choice(spark):
    path = work_dir(spark, "reset-test")
    assert reset_results(spark, path).count() == 0
    _results(spark, (1, DAY[0], "a", "q", True, "")).write.mode("append").parquet(results_folder(spark, path))
    assert reset_results(spark, path).count() == 1
    assert reset_results(spark, path, erase=True).count() == 0


def test_finish_replay_loads_each_file_once(spark):
    line = '20260301  00:00:00~"ana"~"db"~"q"~1~"{}"~"{}"~20260301 00:00:00~20260301 00:00:01'
    lines = [("f1", 1, line.format("False", "ERROR:  b")), ("f1", 2, line.format("True", "")), ("f1", 3, "bad")]
    parsed = spool.spool_records(spark.createDataFrame(lines, "spool_file string, line_no long, line string"))
    results = _results(spark, (7, DAY[0], "ana", "q", False, "ERROR:  a"), (8, None, "ana", "q", True, ""))
    path = work_dir(spark, "finish-test")
    expected = [(DAY[0], 2, 3, 1, 2, 2, "ERROR:  a"), (None, 0, 1, 1, 0, 0, None)]
    for _ in range(2):
        assert _rows(spool.finish_replay(parsed, results, path)) == sorted(expected, key=str)
    assert sorted(r.sequence for r in spark.read.parquet(f"{path}/results").collect()) == [9, 10]
    assert spark.read.parquet(f"{path}/rejects").count() == 1
