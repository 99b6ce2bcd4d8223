"""Replaying against an in-process DuckDB target per lane."""

import datetime as dt
import os
import threading

import pandas as pd
import pytest

from qreplay.plans.replay import (
    ReplaySettings, _lane_runner, duckdb_target, number_results, parse_timeout, recorded_outcomes, remaining_after, replay,
    replay_recording, with_steps,
)
from qreplay.plans.setup import reset_results, results_folder


@pytest.fixture()
def statements(spark):
    rows = [
        ("ana", "CREATE TEMP TABLE t AS SELECT 1 AS a UNION ALL SELECT 2", 10, 0, 1),
        ("ana", "SELECT a FROM t ORDER BY a", 10, 0, 2),
        ("ana", "SELECT * FROM missing_table", 10, 0, 3),
        ("bob", "SELECT a FROM t", 10, 1, 1),
        ("bob", "SELECT 42", 9, 1, 2),
    ]
    return spark.createDataFrame(rows, "user_name string, statement string, query_length int, lane int, position long")


def test_lanes_share_a_connection_and_failures_are_recorded(spark, statements):
    out = replay(statements, duckdb_target(), ReplaySettings(database="target"), lanes=2)
    got = {(r.lane, r.position): (r.success, r.output) for r in out.collect()}
    assert got[(0, 2)] == (True, "1\n2")
    assert got[(0, 3)][0] is False and "missing_table" in got[(0, 3)][1]
    assert got[(1, 1)][0] is False  # the temp table lives on lane 0's connection only
    assert got[(1, 2)] == (True, "42")
    numbered = number_results(out).orderBy("sequence").collect()
    assert [(r.lane, r.position) for r in numbered] == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2)]


def test_resume_skips_recorded_prefix(spark, statements):
    recorded = spark.createDataFrame(
        [("ana", "CREATE TEMP TABLE t AS SELECT 1 AS a UNION ALL SELECT 2"), ("ana", "SELECT a FROM t ORDER BY a")],
        "userquery string, statement string",
    )
    todo = remaining_after(statements, recorded)
    assert sorted((r.lane, r.position) for r in todo.collect()) == [(0, 3), (1, 1), (1, 2)]


def test_interrupted_run_leaves_its_steps_and_resumes_after_them(spark, tmp_path):
    # Made-up sessions; every one repeats the same first statement and uses its own temp table.
    rows = [
        ("ana", text, 9, session % 2, (session // 2) * 3 + i + 1, f"s{session}")
        for session in range(8)
        for i, text in enumerate(["SELECT 1", "CREATE TEMP TABLE t AS SELECT 7 AS a", "SELECT a FROM t"])
    ]
    statements = spark.createDataFrame(
        rows, "user_name string, statement string, query_length int, lane int, position long, session_id string"
    )
    steps = with_steps(statements, 3).collect()
    assert {r["step"] for r in steps} == {0, 1, 2}
    assert len({(r["session_id"], r["step"]) for r in steps}) == 8

    reset_results(spark, str(tmp_path / "results"))
    path = results_folder(spark, str(tmp_path / "results"))
    stop, stamp = str(tmp_path / "stop"), dt.datetime(2026, 3, 20, 12)
    files = lambda: [name for name in os.listdir(path) if name.startswith("part-")]
    empty = files()
    open(stop, "w").close()
    target = duckdb_target()

    def connect():
        # The target goes away once the first outcomes are stored.
        if os.path.exists(stop) and files() != empty:
            raise ConnectionError("target is down")
        return target()

    settings = ReplaySettings(database="target")
    with pytest.raises(Exception, match="target is down"):
        replay_recording(statements, connect, settings, 2, stamp, path, steps=3)
    os.remove(stop)
    recorded = recorded_outcomes(spark, path)
    done = recorded.count()
    assert 0 < done < len(rows)
    rest = remaining_after(statements, recorded)
    whole = replay_recording(rest, connect, settings, 2, stamp, path, done + 1, steps=3).collect()
    assert sorted((r["lane"], r["position"]) for r in whole) == sorted((r[3], r[4]) for r in rows)
    assert sorted(r["sequence"] for r in whole) == list(range(1, len(rows) + 1))
    assert all(r["output"] == "7" for r in whole if r["statement"] == "SELECT a FROM t")


def test_parse_timeout():
    assert parse_timeout("15s") == 15.0
    assert parse_timeout("15000") == 15.0
    assert parse_timeout("0") is None
    assert parse_timeout("2min") == 120.0


def test_one_thread_limits_all_statements_of_a_connection(monkeypatch):
    started = []
    start = threading.Thread.start
    monkeypatch.setattr(threading.Thread, "start", lambda self: (started.append(self), start(self))[1])

    class Connection:
        """Runs statements at once, except "slow", which lasts until interrupted."""

        description = None

        def __init__(self):
            self.interrupted = threading.Event()
            self.interrupt = self.interrupted.set

        def cursor(self):
            return self

        def execute(self, statement):
            if statement == "slow" and self.interrupted.wait(20):
                self.interrupted.clear()
                raise RuntimeError("interrupted")

        def close(self):
            pass

    statements = ["fast", "slow", "fast", "slow", "fast"]
    steps = pd.DataFrame({"user_name": "ann", "statement": statements, "query_length": 4, "lane": 0, "position": range(5)})
    run = _lane_runner(Connection, ReplaySettings(database="dw", timeout_seconds=0.2), dt.datetime(2026, 3, 10))
    (outcomes,) = run(iter([steps]))
    assert list(outcomes["success"]) == [True, False, True, False, True]
    assert len(started) == 1
