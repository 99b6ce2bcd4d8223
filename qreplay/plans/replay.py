"""Replaying a prepared workload against a target database from executors.

Each lane becomes one partition (``repartitionById``), sorted by position, and
``mapInPandas`` runs it in order on one DB-API connection, so sessions in a
lane share a connection exactly as a single replay worker would.  Lanes run
in parallel as Spark tasks.  A failing statement becomes an outcome row and
never stops its lane.

Replaying has side effects on the target: a retried task or a second action
re-runs statements.  Outcomes are therefore checkpointed once (reliable
checkpoint in the cluster's checkpoint folder) and every report reads that
materialised table.  Delivery is at-least-once; run with speculation off.
"""

from __future__ import annotations

import datetime as _dt
import sys
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.operators.ordinal import asc, rank_within
from qreplay.schemas import RECORDED_SCHEMA, RESULT_COLUMNS
from qreplay.tables import work_dir

# This module's functions run inside Python tasks; ship them with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_SCHEMA = (
    "run_timestamp timestamp_ntz, userquery string, database string, statement string, "
    "query_length int, success boolean, output string, timestamp_start timestamp_ntz, "
    "timestamp_end timestamp_ntz, lane int, position long"
)


@dataclass(frozen=True)
class ReplaySettings:
    """Per-connection settings of a replay run.

    ``setup`` statements run once when a lane opens its connection (see
    :func:`connection_settings`); if the target refuses one, the run stops.  ``timeout_seconds``
    additionally interrupts a statement from the client side when the
    cursor supports ``interrupt()``.
    """

    database: str
    setup: Sequence[str] = field(default_factory=tuple)
    timeout_seconds: float | None = None


def parse_timeout(text: str | None) -> float | None:
    """A statement_timeout setting in seconds: '15s', '2min', '15000' (ms);
    '0' or empty means no timeout."""
    if text is None:
        return None
    t = text.strip().lower()
    units = {"ms": 0.001, "s": 1.0, "min": 60.0, "h": 3600.0}
    for unit in ("ms", "min", "s", "h"):
        if t.endswith(unit):
            value = float(t[: -len(unit)] or 0) * units[unit]
            return value or None
    value = float(t or 0) / 1000.0
    return value or None


def is_explain_on(text: str | None) -> bool:
    return (text or "").strip().lower() in ("true", "yes", "on", "1")


def connection_settings(runs: DataFrame) -> DataFrame:
    """The statements, in order of ``step``, that each connection of a run sends
    first: optimizer, statement timeout, application name and string mode."""
    texts = F.array(
        F.concat(F.lit("set optimizer="), "optimizer", F.lit(";")),
        F.concat(F.lit("set statement_timeout='"), "statement_timeout", F.lit("';")),
        F.lit("set application_name='replay';"),
        F.concat(F.lit("set standard_conforming_strings="), "standard_conforming_strings", F.lit(";")),
    )
    return runs.select("run_timestamp", F.posexplode(texts).alias("step", "statement")).withColumn("step", F.col("step") + 1)


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def _flatten(rows) -> str:
    return "\n".join(str(r[0]) for r in rows)


class _TimeLimit:
    """Interrupts statements of one cursor that run longer than ``seconds``.

    One thread serves all statements of a connection.  It wakes once in
    ``seconds``, or when the running statement's time is up.
    """

    def __init__(self, cursor, seconds: float):
        self._cursor, self._seconds = cursor, seconds
        self._deadline, self._lock, self._closed = None, threading.Lock(), threading.Event()
        threading.Thread(target=self._watch, daemon=True).start()

    def _watch(self) -> None:
        wait = self._seconds
        while not self._closed.wait(wait):
            with self._lock:
                wait = self._seconds if self._deadline is None else self._deadline - time.monotonic()
                if wait <= 0:
                    self._cursor.interrupt()
                    self._deadline, wait = None, self._seconds

    def __enter__(self) -> None:
        with self._lock:
            self._deadline = time.monotonic() + self._seconds

    def __exit__(self, *exc) -> None:
        with self._lock:
            self._deadline = None

    def close(self) -> None:
        self._closed.set()


def _execute(cursor, statement: str, limit) -> tuple[bool, str]:
    try:
        with limit:
            cursor.execute(statement)
            if cursor.description is None:
                return True, "No error"
            return True, _flatten(cursor.fetchall())
    except Exception as exc:  # every statement error becomes an outcome
        return False, str(exc)


def _lane_runner(connect: Callable[[], object], settings: ReplaySettings, run_ts: _dt.datetime):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cursor = limit = current_lane = None
        with ExitStack() as opened:
            for pdf in batches:
                out = []
                for row in pdf.itertuples(index=False):
                    if row.lane != current_lane:
                        opened.close()
                        conn = connect()
                        opened.callback(conn.close)
                        cursor = conn.cursor()
                        for stmt in settings.setup:
                            cursor.execute(stmt)
                        limit = nullcontext()
                        if settings.timeout_seconds and hasattr(cursor, "interrupt"):
                            limit = _TimeLimit(cursor, settings.timeout_seconds)
                            opened.callback(limit.close)
                        current_lane = row.lane
                    start = _now()
                    ok, output = _execute(cursor, row.statement, limit)
                    out.append((
                        run_ts, row.user_name, settings.database, row.statement,
                        None if pd.isna(row.query_length) else int(row.query_length),
                        ok, output, start, _now(), int(row.lane), int(row.position),
                    ))
                yield pd.DataFrame(out, columns=[f.split()[0] for f in OUTCOME_SCHEMA.split(", ")])

    return run


def replay(
    statements: DataFrame,
    connect: Callable[[], object],
    settings: ReplaySettings,
    lanes: int,
    run_timestamp: _dt.datetime | None = None,
) -> DataFrame:
    """Run prepared statements lane by lane and return their outcomes.

    ``statements`` needs user_name, statement, query_length, lane, position.
    ``connect`` is called on the executor to open one DB-API connection per
    lane.  The outcomes are checkpointed before they are returned.
    """
    run_ts = run_timestamp or _now()
    placed = (
        statements.select("user_name", "statement", "query_length", "lane", "position")
        .repartitionById(lanes, F.col("lane"))
        .sortWithinPartitions("lane", "position")
    )
    outcomes = placed.mapInPandas(_lane_runner(connect, settings, run_ts), OUTCOME_SCHEMA)
    return outcomes.checkpoint(eager=True)


def number_results(outcomes: DataFrame, first_sequence: int = 1) -> DataFrame:
    """Results-table rows with sequence increasing in lane and position."""
    numbered = rank_within(
        outcomes, by=[], order=[asc("lane"), asc("position")], out="_n", method="row_number"
    )
    return numbered.select(
        (F.col("_n") + F.lit(first_sequence - 1)).cast("long").alias("sequence"), *RESULT_COLUMNS[1:], "lane", "position"
    )


def with_steps(statements: DataFrame, steps: int) -> DataFrame:
    """Add ``step``, from 0 to ``steps`` - 1: parts of each lane in order, cut
    only between sessions, so that a session keeps its connection.  Statements
    without a session can be cut anywhere."""
    starts = statements.where(F.col("session_id").isNotNull()).groupBy("lane", "session_id").agg(F.min("position").alias("_start"))
    spans = statements.groupBy("lane").agg(F.min("position").alias("_low"), F.max("position").alias("_high"))
    placed = statements.join(starts, ["lane", "session_id"], "left").join(F.broadcast(spans), "lane")
    before = F.coalesce("_start", "position") - F.col("_low")
    step = F.floor(before * steps / (F.col("_high") - F.col("_low") + 1)).cast("int")
    return placed.select(*[F.col(c) for c in statements.columns], step.alias("step"))


def replay_recording(
    statements: DataFrame,
    connect: Callable[[], object],
    settings: ReplaySettings,
    lanes: int,
    run_timestamp: _dt.datetime,
    results_path: str,
    first_sequence: int = 1,
    steps: int = 3,
) -> DataFrame:
    """Replay in ``steps`` and append the outcomes of each to the results table
    at ``results_path`` before the next begins.  Returns this run's rows there.

    An interrupted run leaves all finished steps behind; pass them to
    :func:`remaining_after` to go on.  More steps lose less work, but the lanes
    wait for each other after every one.
    """
    spark = statements.sparkSession
    staged = work_dir(spark, "replay-steps")
    with_steps(statements, steps).write.partitionBy("step").parquet(staged)
    schema = "user_name string, statement string, query_length int, lane int, position long, step int"
    planned = spark.read.schema(schema).parquet(staged)
    for step in range(steps):
        outcomes = replay(planned.where(F.col("step") == step), connect, settings, lanes, run_timestamp)
        number_results(outcomes, first_sequence).write.mode("append").parquet(results_path)
        first_sequence += outcomes.count()
    return recorded_outcomes(spark, results_path).where(F.col("run_timestamp") == F.lit(run_timestamp))


def recorded_outcomes(spark: SparkSession, results_path: str) -> DataFrame:
    """The results table that replays write.  Its columns are fixed, because
    files from other sources can lack a statement's lane and position."""
    return spark.read.schema(RECORDED_SCHEMA).parquet(results_path)


def remaining_after(prepared: DataFrame, recorded: DataFrame) -> DataFrame:
    """Workload rows from each lane's first statement without an outcome on.

    Where all of ``recorded`` has a lane and position, they say how far each lane
    came.  Otherwise outcomes are counted: a lane's k-th copy of a statement
    has surely run only if the recorded copies suffice for it and for all copies
    in other lanes.  So a statement may run twice, but none is left out."""
    if {"lane", "position"} <= set(recorded.columns) and recorded.where("lane IS NULL OR position IS NULL").isEmpty():
        reached = recorded.groupBy("lane").agg(F.max("position").alias("_last"))
        rest = prepared.join(F.broadcast(reached), "lane", "left")
        return rest.where(F.col("_last").isNull() | (F.col("position") > F.col("_last"))).drop("_last")
    key = ["user_name", "statement"]
    ran = recorded.groupBy(F.col("userquery").alias("_u"), F.col("statement").alias("_s")).agg(F.count(F.lit(1)).alias("_ran"))
    in_lane = prepared.groupBy(*key, "lane").agg(F.count(F.lit(1)).alias("_here"))
    in_all = in_lane.groupBy(F.col("user_name").alias("_au"), F.col("statement").alias("_as")).agg(F.sum("_here").alias("_all"))
    counts = in_lane.join(in_all, F.col("user_name").eqNullSafe(F.col("_au")) & F.col("statement").eqNullSafe(F.col("_as"))).join(
        ran, F.col("user_name").eqNullSafe(F.col("_u")) & F.col("statement").eqNullSafe(F.col("_s")), "left"
    )
    sure = F.coalesce("_ran", F.lit(0)) - F.col("_all") + F.col("_here")
    sure = counts.select(F.col("user_name").alias("_cu"), F.col("statement").alias("_cs"), F.col("lane").alias("_cl"), sure.alias("_sure"))
    copies = rank_within(prepared.select(*key, "lane", "position"), by=[*key, "lane"], order=[asc("position")], out="_copy", method="row_number")
    same = F.col("user_name").eqNullSafe(F.col("_cu")) & F.col("statement").eqNullSafe(F.col("_cs")) & (F.col("lane") == F.col("_cl"))
    first = copies.join(sure, same).where("_copy > _sure").groupBy("lane").agg(F.min("position").alias("_first"))
    return prepared.join(F.broadcast(first), "lane").where("position >= _first").drop("_first")


class _DryRunCursor:
    """A DuckDB cursor that skips settings which only the real target knows."""

    def __init__(self, cursor, skipped: Sequence[str]):
        self._cursor, self._skipped = cursor, frozenset(skipped)

    def execute(self, statement: str):
        return self if statement in self._skipped else self._cursor.execute(statement)

    def __getattr__(self, name: str):
        return getattr(self._cursor, name)


class _DryRunConnection:
    def __init__(self, connection, skipped: Sequence[str]):
        self._connection, self._skipped = connection, skipped

    def cursor(self):
        return _DryRunCursor(self._connection.cursor(), self._skipped)

    def close(self) -> None:
        self._connection.close()


def duckdb_target(skipped: Sequence[str] = ()) -> Callable[[], object]:
    """A connect callable for a private, in-process DuckDB database per lane,
    a disposable target for dry runs.  It takes the ``skipped`` statements as
    done."""

    def connect():
        import duckdb

        return _DryRunConnection(duckdb.connect(), skipped)

    return connect
