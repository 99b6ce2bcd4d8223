"""Exclusion matching checked against an independent plain-Python
translation of SIMILAR TO, over every distinct text and pattern."""

import re

from pyspark.sql import functions as F

from conftest import tables_dir
from qreplay.operators import exclusion


def similar_to_python(pattern: str) -> "re.Pattern":
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            nxt = pattern[i + 1] if i + 1 < len(pattern) else None
            if nxt is None:
                out.append(re.escape("\\"))
            elif nxt in "dw":
                out.append("\\" + nxt)
            else:
                out.append(re.escape(nxt))
            i += 2
            continue
        if c == "[":
            j = pattern.find("]", i + 1)
            if j > i:
                out.append(pattern[i : j + 1])
                i = j + 1
                continue
        if c == "%":
            out.append(".*")
        elif c == "_":
            out.append(".")
        elif c in "|()*+?{}":
            out.append(c)
        else:
            out.append(re.escape(c))
        i += 1
    return re.compile("".join(out), re.DOTALL | re.ASCII)


def test_matches_python_translation(spark):
    d = tables_dir("odd")
    patterns = spark.read.parquet(f"{d}/exclusion_patterns.parquet")
    log = spark.read.parquet(f"{d}/query_log.parquet")
    compiled = exclusion.compile_patterns(patterns)
    texts = log.where(F.col("debug_query_string").isNotNull()).select("debug_query_string").distinct()
    got = {r.debug_query_string: list(r.m) for r in texts.select(
        "debug_query_string", compiled.matching_numbers("debug_query_string").alias("m")).collect()}
    pats = [(r.pattern_no, similar_to_python(r.query_pattern.lower()))
            for r in patterns.where(F.col("query_pattern").isNotNull()).collect()]
    hits = 0
    for text, numbers in got.items():
        expected = sorted({no for no, rx in pats if rx.fullmatch(text.lower())})
        assert numbers == expected, text
        hits += bool(expected)
    assert hits > 0


def test_semantic_edge_cases(spark):
    patterns = spark.createDataFrame(
        [(1, "VACUUM %"), (2, r"SELECT * FROM f\(%\)"), (3, "select a.b"), (4, r"x\D"), (5, None), (6, "a$")],
        "pattern_no long, query_pattern string",
    )
    texts = spark.createDataFrame(
        [("/* x */ VACUUM t",), ("VACUUM t",), ("SELECT * FROM f(1)",), ("select aXb",), ("select a.b",),
         ("x7",), ("a$",), ("a",), (None,), ("vacuum\nt",)],
        "debug_query_string string",
    )
    kept = {r.debug_query_string for r in exclusion.exclude_statements(texts, patterns).collect()}
    # A leading comment defeats the pattern; an unescaped * is an operator; '.'
    # is literal; lower-casing turns \D into \d; '$' is literal; NULL stays.
    # 'VACUUM %' needs a space, so a newline after the keyword is kept too.
    assert kept == {"/* x */ VACUUM t", "SELECT * FROM f(1)", "select aXb", "a", None, "vacuum\nt"}


def test_long_pattern_lists_work_like_short_ones(spark):
    patterns = spark.range(1, 2002).selectExpr("id AS pattern_no", "concat('drop t', id, ' %') AS query_pattern")
    log = spark.createDataFrame(
        [("DROP T1 now", "ana"), ("drop t2001 x", "ana"), ("drop t2001 x", "bob"), ("drop t2002 x", "ana"), (None, "ana")],
        "debug_query_string string, user_name string",
    )
    kept = [r.debug_query_string for r in exclusion.exclude_statements(log, patterns).collect()]
    assert sorted(kept, key=str) == [None, "drop t2002 x"]
    found = {tuple(r.patterns): r.records for r in exclusion.excluded_statements(log, patterns).collect()}
    assert found == {(1,): 1, (2001,): 2}
    hits = exclusion.pattern_hit_counts(log, patterns)
    assert hits.count() == 2001 and hits.where("records > 0").count() == 2
