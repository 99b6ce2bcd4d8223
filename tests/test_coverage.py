"""Covering statements against plain greedy choice."""

import random
import re

import pytest

from conftest import tables_dir
from qreplay.operators import coverage
from qreplay.operators.workload import distinct_statements


def words_of(text):
    code = re.sub(r"(')[^']*'?|/\*.*?\*/|--[^\n]*", lambda m: (m[1] or "") + " ", text, flags=re.S)
    return {w.lower() for w in re.findall(r"\w+", code) if not w[0].isdigit()}


def greedy(texts):
    left, sets, chosen = set().union(*map(words_of, texts)), {t: words_of(t) for t in texts}, []
    while left:
        best = min(sets, key=lambda t: (-len(sets[t] & left), t.encode()))
        left -= sets[best]
        chosen.append(best)
    return sorted(chosen)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cover_of_the_logged_workload(spark, scale):
    log, patterns = (spark.read.parquet(f"{tables_dir(scale)}/{name}.parquet") for name in ("query_log", "exclusion_patterns"))
    statements = distinct_statements(log, patterns, "retail_dw").drop("records").checkpoint()
    found = coverage.covering_statements(statements).collect()
    texts = [r["debug_query_string"] for r in statements.collect()]
    assert sorted(r["debug_query_string"] for r in found) == greedy(texts)
    assert all(r["words"] == len(words_of(r["debug_query_string"])) for r in found)
    assert {(r[0], r[2], r[3]) for r in found} <= {(r["user_name"], r["debug_query_string"], r["event_detail"]) for r in statements.collect()}


def test_cover_of_made_up_texts(spark):
    pick = random.Random(6)
    texts = [" ".join(pick.choices([f"w{i}" for i in range(60)], [60 - i for i in range(60)], k=pick.randrange(1, 9))) for _ in range(150)]
    texts += ["SELECT 'word' /* word */ -- word", "select 1a, 2 + $3", "", "''"]
    rows = [(user, "db", text, None) for text in set(texts) for user in ("ana", None)]
    statements = spark.createDataFrame(rows, "user_name string, database_name string, debug_query_string string, event_detail string")
    assert sorted(r["debug_query_string"] for r in coverage.covering_statements(statements).collect()) == greedy(texts)
    assert coverage.covering_statements(statements.limit(0)).collect() == []
