"""Error templates and the commands running at an error, against plain Python."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import tables_dir
from qreplay.operators import errorshapes, sessionload
from qreplay.schemas import COMMAND_KEY

TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6} UTC")


def plain_templates(rows, words):
    first = lambda output: next((line for line in (output or "").split("\n") if line.strip()), None)
    shapes = {m: tuple(re.sub('"[^"]*"', "*", m).split()) for m in {first(r[3]) for r in rows} if m is not None}
    while True:
        seen = defaultdict(set)
        for shape in set(shapes.values()):
            for i, word in enumerate(shape):
                seen[shape[:i], shape[i + 1 :]].add(word)
        after = {m: tuple("*" if len(seen[s[:i], s[i + 1 :]]) > words else w for i, w in enumerate(s)) for m, s in shapes.items()}
        if after == shapes:
            break
        shapes = after
    groups = defaultdict(list)
    for _, run, statement, output in rows:
        message = first(output)
        groups[run, None if message is None else " ".join(shapes[message])].append((statement, message))
    return sorted(
        ((*key, len(found), len({s for s, _ in found} - {None}), min((m for _, m in found if m is not None), default=None))
         for key, found in groups.items()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_templates_of_recorded_failures(spark, scale):
    results = spark.read.parquet(f"{tables_dir(scale)}/replay_results.parquet")
    rows = [tuple(r) for r in results.where("NOT success").select("sequence", "run_timestamp", "statement", "output").collect()]
    assert sorted(map(tuple, errorshapes.error_templates(results).collect()), key=str) == plain_templates(rows, 10)


def test_varying_words_of_made_up_messages(spark):
    pick = random.Random(4)
    outputs = [f"ERROR:  {pick.choice('ab')} line {pick.randrange(6)} of {pick.randrange(5)}{pick.choice(['', ' rows'])}" for _ in range(200)]
    outputs += [None, "", " \n\t\n", '\n \n column "a b" of  relation "t" does\tnot exist \nLINE 1', 'open "quote', "*", "line", "line"]
    rows = [(i, i % 3, f"s{i % 7}" if i % 5 else None, output) for i, output in enumerate(outputs)]
    results = spark.createDataFrame(rows, "sequence int, run_timestamp int, statement string, output string")
    found = errorshapes.error_templates(results.selectExpr("*", "false AS success"), words=3)
    assert sorted(map(tuple, found.collect()), key=str) == plain_templates(rows, 3)
    assert errorshapes.error_templates(results.selectExpr("*", "true AS success")).collect() == []


def plain_running(log, files):
    host = {f["file_id"]: f["host"] for f in files}
    commands, errors = defaultdict(list), set()
    for r in log:
        key = (host.get(r["file_id"]), *(r[k] for k in COMMAND_KEY))
        if None in key[1:]:
            continue
        text = r["event_time"] or ""
        at = dt.datetime.fromisoformat(text[:26]) if TIME.fullmatch(text) else None
        commands[key].append((at, r["user_name"], r["database_name"], r["debug_query_string"]))
        if r["event_severity"] == "ERROR" and at:
            errors.add((key, at, r["sql_state_code"]))
    spans = {}
    for key, records in commands.items():
        if times := [r[0] for r in records if r[0]]:
            spans[key] = min(times), max(times), *(max((r[i] for r in records if r[i] is not None), default=None) for i in (1, 2, 3))
    return Counter(
        (key[0], at, code, *key[1:], *other[1:], *facts)
        for key, at, code in errors for other, (start, end, *facts) in spans.items()
        if other[0] == key[0] and other != key and start <= at <= end
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_commands_running_at_an_error(spark, scale):
    log, files = (spark.read.parquet(f"{tables_dir(scale)}/{name}.parquet") for name in ("query_log", "log_files"))
    assert Counter(map(tuple, sessionload.commands_at_error(log, files).collect())) == plain_running(log.collect(), files.collect())


def test_long_and_short_commands_meet_an_error(spark):
    """Made-up log: one command runs for years, one for a microsecond."""
    times = {"p1": ("1969-12-31 23:59:59.000001", "2026-03-02 10:00:00.000000"), "p2": ("2026-03-02 10:00:00.000000",) * 2,
             "p3": ("2026-03-02 09:59:59.999999",) * 2, "p4": ("2026-03-02 10:00:00.000000", "2026-03-02 10:00:01.000000")}
    rows = [("s", "con1", p, "cmd1", f"{t} UTC", "ERROR" if p == "p2" else "LOG", f) for p, ts in times.items() for t in ts for f in (1, 2)]
    names = [*COMMAND_KEY, "event_time", "event_severity", "file_id", "user_name", "database_name", "debug_query_string", "sql_state_code"]
    log = spark.createDataFrame([(*r, None, None, None, None) for r in rows], ", ".join(f"{n} {'int' if n == 'file_id' else 'string'}" for n in names))
    files = spark.createDataFrame([(1, "h")], "file_id int, host string")
    found = sessionload.commands_at_error(log, files)
    assert Counter(map(tuple, found.collect())) == plain_running(log.collect(), files.collect())
    assert sorted((str(r["host"]), r["process_id"]) for r in found.collect()) == [("None", "p1"), ("None", "p4"), ("h", "p1"), ("h", "p4")]
