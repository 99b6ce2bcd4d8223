"""Logged transactions against a plain walk through every session."""

import re
from collections import defaultdict

import pytest

from conftest import tables_dir
from qreplay.operators import ordinal, transactions
from qreplay.schemas import LOG_COLUMNS, SESSION_KEY


def walk(rows):
    sessions = defaultdict(lambda: defaultdict(lambda: [None, 0]))
    for r in rows:
        key, count = tuple(r[k] for k in SESSION_KEY), re.fullmatch(r"\s*([-+]?\d+)\s*", (r["gp_command_count"] or "")[3:])
        if None in key or not count:
            continue
        command = sessions[key][int(count[1])]
        text = r["debug_query_string"]
        command[0] = max(filter(lambda t: t is not None, (command[0], text)), default=None)
        command[1] |= r["event_severity"] == "ERROR"
    found = []
    for key, commands in sessions.items():
        opened, number = None, 0

        def close(last, ended):
            inside = [n for n in commands if opened <= n <= last]
            found.append((*key, number, opened, last, len(inside), sum(commands[n][1] for n in inside), ended))

        for n in sorted(commands):
            code = re.sub(r"(')[^']*'?|/\*.*?\*/|--[^\n]*", lambda m: (m[1] or "") + " ", commands[n][0] or "", flags=re.S)
            for piece in code.upper().split(";"):
                words = re.findall(r"\w+|\S", piece)[:3]
                if opened is None and (words[:1] == ["BEGIN"] or words[:2] == ["START", "TRANSACTION"]):
                    opened, number = n, number + 1
                elif opened is not None and words[:1] in (["COMMIT"], ["END"]):
                    close(n, "commit")
                    opened = None
                elif opened is not None and (words[:1] == ["ABORT"] or words[:1] == ["ROLLBACK"] and "TO" not in words[1:3]):
                    close(n, "rollback")
                    opened = None
        if opened is not None:
            close(max(commands), None)
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transactions_of_the_log(spark, scale):
    log = spark.read.parquet(f"{tables_dir(scale)}/query_log.parquet")
    expected = walk(log.select(*SESSION_KEY, "gp_command_count", "debug_query_string", "event_severity").collect())
    assert expected and sorted(map(tuple, transactions.logged_transactions(log).collect()), key=str) == expected


def test_control_words_of_made_up_sessions(spark, monkeypatch):
    monkeypatch.setattr(ordinal.running_totals, "__defaults__", (2,))
    monkeypatch.setattr(ordinal.latest_before, "__defaults__", (2,))
    texts = [
        "commit", "/* x */ Begin work; select ';commit;'", "START  TRANSACTION", "select 1 -- ; commit", None, "ROLLBACK TO a; rollback work to b",
        "beginning; endless", "x; ABORT; BEGIN; COMMIT; begin", "update t", "rollback;END", "select 1", "start /**/ transaction", "select 2",
    ]
    rows = [{"session_start_time": "s", "gp_session_id": "con1", "process_id": "p1", "gp_command_count": f"cmd{i}",
             "debug_query_string": t, "event_severity": "ERROR" if i % 3 == 2 else "LOG"} for i, t in enumerate(texts, 1)]
    rows += [rows[3], {**rows[0], "gp_command_count": None}, {**rows[0], "gp_session_id": None}]
    log = spark.createDataFrame([tuple(r.get(c) for c in LOG_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in LOG_COLUMNS))
    found = sorted(tuple(r)[3:] for r in transactions.logged_transactions(log).collect())
    assert found == [(1, 2, 8, 7, 3, "rollback"), (2, 8, 8, 1, 1, "commit"), (3, 8, 10, 3, 1, "rollback"), (4, 12, 13, 2, 0, None)]
    assert sorted(map(tuple, transactions.logged_transactions(log).collect()), key=str) == walk(rows)
