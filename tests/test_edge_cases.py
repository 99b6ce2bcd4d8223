"""Edge cases of workload building and replay on hand-made logs."""

from qreplay.operators.workload import session_workload
from qreplay.plans.replay import ReplaySettings, duckdb_target, replay
from qreplay.schemas import LOG_COLUMNS, LOG_TABLE_COLUMNS


def _log(spark, rows):
    """Made-up log records: dicts of the fields that matter, the rest NULL."""
    full = [tuple(r.get(c) for c in LOG_COLUMNS) + (1,) for r in rows]
    schema = ", ".join(f"{c} string" for c in LOG_COLUMNS) + ", file_id long"
    return spark.createDataFrame(full, schema).select(*LOG_TABLE_COLUMNS)


def _record(session, cmd, text, time, user="u", start="2026-03-02 00:00:00 UTC"):
    return {
        "event_time": time, "user_name": user, "database_name": "db", "process_id": "p1",
        "session_start_time": start, "gp_session_id": session, "gp_command_count": cmd,
        "event_message": f"statement: {text}", "debug_query_string": text,
    }


def test_session_ids_order_as_text_within_a_lane(spark):
    # con9 and con19 share lane 9 of 10; '19' sorts before '9' as text.
    log = _log(spark, [
        _record("con9", "cmd1", "SELECT 9", "2026-03-02 00:00:01 UTC"),
        _record("con19", "cmd1", "SELECT 19", "2026-03-02 00:00:02 UTC"),
        _record("con19", "cmd2", "SELECT 19b", "2026-03-02 00:00:03 UTC"),
    ])
    patterns = spark.createDataFrame([], "pattern_no long, query_pattern string")
    rows = session_workload(log, patterns, "db", 10).orderBy("position").collect()
    assert [(r.session_id, r.position, r.lane, r.lane_size) for r in rows] == [
        ("19", 1, 9, 3), ("19", 2, 9, 3), ("9", 3, 9, 3),
    ]


def test_tied_first_records_replay_twice_and_keep_their_rank(spark):
    log = _log(spark, [
        _record("con1", "cmd1", "SELECT 1", "2026-03-02 00:00:01 UTC"),
        _record("con1", "cmd1", "SELECT 1", "2026-03-02 00:00:01 UTC"),
        _record("con1", "cmd2", "SELECT 2", "2026-03-02 00:00:02 UTC"),
    ])
    patterns = spark.createDataFrame([], "pattern_no long, query_pattern string")
    rows = session_workload(log, patterns, "db", 4).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 1, 3]


def test_empty_workload_replays_to_no_results(spark):
    empty = spark.createDataFrame(
        [], "user_name string, statement string, query_length int, lane int, position long"
    )
    assert replay(empty, duckdb_target(), ReplaySettings(database="db"), lanes=3).count() == 0
