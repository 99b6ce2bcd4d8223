"""Statement templates and replay regressions against plain Python."""

import re
from collections import defaultdict

from conftest import tables_dir
from qreplay.operators import fingerprints, prediction
from qreplay.operators.prediction import statement_shape


def strip_comments_py(text):
    out, i = [], 0
    while i < len(text):
        if text[i] == "'":
            j = text.find("'", i + 1)
            j = len(text) if j < 0 else j + 1
            out.append(text[i:j])
            i = j
        elif text.startswith("/*", i) and text.find("*/", i + 2) >= 0:
            out.append(" ")
            i = text.find("*/", i + 2) + 2
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def shape_py(text):
    t = text[8:] if text.startswith("EXPLAIN ") else text
    t = strip_comments_py(t)
    t = re.sub(r"'(?:[^']|'')*'", "?", t)
    t = re.sub(r"\$\d+", "?", t)
    t = re.sub(r"(?<!\w)[-+]?[0-9]+(?:\.[0-9]+)?(?!\w)", "?", t)
    t = re.sub(r"\s+", " ", t.lower())
    return t.strip()


KEY = ("session_start_time", "gp_session_id", "process_id", "gp_command_count")


def test_fingerprints_match_python(spark):
    d = tables_dir("odd")
    log = spark.read.parquet(f"{d}/query_log.parquet")
    rows = log.collect()
    usage = defaultdict(lambda: {"records": 0, "users": set(), "commands": set(), "example": None})
    for r in rows:
        msg, text = r.event_message, r.debug_query_string
        if text is None or msg is None or not (msg.startswith("statement: ") or msg.startswith("execute ")):
            continue
        u = usage[(r.database_name, shape_py(text))]
        u["records"] += 1
        if r.user_name is not None:
            u["users"].add(r.user_name)
        u["commands"].add(tuple(r[k] for k in KEY))
        u["example"] = text if u["example"] is None else min(u["example"], text)
    got = {(r.database_name, r.fingerprint): r for r in fingerprints.statement_fingerprints(log).collect()}
    assert set(got) == set(usage)
    for k, u in usage.items():
        g = got[k]
        assert (g.records, g.users, g.commands, g.example) == (u["records"], len(u["users"]), len(u["commands"]), u["example"])


def test_regressions_match_python(spark):
    d = tables_dir("sf0.01")
    log = spark.read.parquet(f"{d}/query_log.parquet")
    res = spark.read.parquet(f"{d}/replay_results.parquet")
    commands = {}
    for r in log.collect():
        if r.debug_query_string is None:
            continue
        k = tuple(r[c] for c in KEY)
        c = commands.setdefault(k, {"user": None, "text": None, "err": 0})
        if r.user_name is not None and (c["user"] is None or r.user_name > c["user"]):
            c["user"] = r.user_name
        if c["text"] is None or r.debug_query_string > c["text"]:
            c["text"] = r.debug_query_string
        c["err"] |= int(r.event_severity == "ERROR")
    source = defaultdict(lambda: [0, 0])
    for c in commands.values():
        s = source[(c["user"], shape_py(c["text"]))]
        s[0] += 1
        s[1] += c["err"]
    replay = defaultdict(lambda: [0, 0])
    for r in res.collect():
        rr = replay[(r.run_timestamp, r.userquery, shape_py(r.statement) if r.statement is not None else None)]
        rr[0] += 1
        rr[1] += int(r.success is not True)
    expected = {}
    for (run, user, fp), (rows, failed) in replay.items():
        if failed == 0:
            continue
        sc, se = source.get((user, fp), [0, 0]) if fp is not None else (0, 0)
        expected[(run, user, fp)] = (rows, failed, sc, se, sc > 0 and se == 0)
    got = {(r.run_timestamp, r.userquery, r.fingerprint): (r.replay_rows, r.replay_failed, r.source_commands,
                                                           r.source_errors, r.regression)
           for r in fingerprints.replay_regressions(res, log).collect()}
    assert got == expected


DURATION = re.compile(r"duration: ([0-9]+(?:\.[0-9]+)?) ms")


def test_timing_matches_python(spark):
    d = tables_dir("sf0.01")
    log = spark.read.parquet(f"{d}/query_log.parquet")
    res = spark.read.parquet(f"{d}/replay_results.parquet")
    per_command = {}
    for r in log.collect():
        if any(r[k] is None for k in KEY) or r.event_message is None:
            continue
        m = DURATION.fullmatch(r.event_message)
        if not m:
            continue
        c = per_command.setdefault(tuple(r[k] for k in KEY), {"ms": None, "user": None, "text": None})
        c["ms"] = max(c["ms"] or float(m.group(1)), float(m.group(1)))
        for field, value in (("user", r.user_name), ("text", r.debug_query_string)):
            if value is not None and (c[field] is None or value > c[field]):
                c[field] = value
    source = defaultdict(list)
    for c in per_command.values():
        if c["text"] is not None:
            source[(c["user"], shape_py(c["text"]))].append(c["ms"])
    replay = defaultdict(list)
    for r in res.collect():
        if None in (r.run_timestamp, r.timestamp_start, r.timestamp_end, r.statement):
            continue
        replay[(r.run_timestamp, r.userquery, shape_py(r.statement))].append(
            int((r.timestamp_end - r.timestamp_start).total_seconds()))
    got = {(r.run_timestamp, r.userquery, r.fingerprint): r for r in
           fingerprints.replay_vs_source_timing(res, log).collect()}
    assert set(got) == set(replay)
    for key, secs in replay.items():
        g = got[key]
        assert g.replay_rows == len(secs) and g.replay_max_seconds == max(secs)
        assert abs(g.replay_avg_seconds - sum(secs) / len(secs)) < 1e-9
        src = source.get((key[1], key[2]), [])
        assert g.source_commands == len(src)
        if src:
            assert abs(g.source_avg_ms - sum(src) / len(src)) < 1e-6 and g.source_max_ms == max(src)


def test_templates_written_by_hand(spark):
    cases = {
        "SELECT * FROM sales_2025 WHERE id = 7": "select * from sales_2025 where id = ?",
        "SELECT * FROM sales_2026 WHERE id = -7.5": "select * from sales_2026 where id = ?",
        "SELECT 'O''Brien', x-1": "select ?, x-?",
        "SELECT  'x' , $2": "select ? , ?",
    }
    df = spark.createDataFrame(list(cases.items()), "text string, expected string")
    for row in df.select("expected", statement_shape("text").alias("shape")).collect():
        assert row["shape"] == row["expected"]


def test_each_statement_gets_one_score(spark):
    rows = [("/* note */ SELECT 1", True), ("SELECT 1", False), ("select 2", True), ("DROP TABLE a", False)]
    results = spark.createDataFrame(rows, "statement string, success boolean")
    scored = prediction.score(results, *prediction.train(results)).collect()
    assert len(scored) == len(rows)
    assert len({r["failure_probability"] for r in scored if "drop" not in r["shape"]}) == 1
