"""Statement-text functions on hand-made rows, including odd ones, and the
compat rewrites against a plain-Python restatement over the whole log."""

import re

from pyspark.sql import functions as F

from conftest import tables_dir
from qreplay.functions import sqltext as S


def _one(spark, expr, rows, schema="t string, d string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_bind_parameters_examples(spark):
    rows = [
        ("f($1)", "parameters: $1 = 'O''Brien'"),
        ("f($1, $10)", "parameters: $1 = 'x'"),
        ("f('$1', $1)", "parameters: $1 = 'x'"),
        ("f($1, $2)", "parameters: $1 = NULL, $2 = 'y'"),
        ('SELECT "$1", $1 /* $1 */', "parameters: $1 = 'a'"),
        ("f($1)", "no bind list"),
        ("f($1)", None),
        ("f($2, $1)", "parameters: $1 = 'a, $2 = ''b''', $2 = 'line\none'"),
    ]
    got = _one(spark, S.bind_parameters("t", "d"), rows)
    assert got == [
        "f('O''Brien')",
        "f('x', $10)",
        "f('$1', 'x')",
        "f(NULL, 'y')",
        "SELECT \"$1\", 'a' /* $1 */",
        "f($1)",
        "f($1)",
        "f('line\none', 'a, $2 = ''b''')",
    ]


def test_bind_parameters_compat_examples(spark):
    rows = [
        ("f($1)", "parameters: $1 = 'O''Brien'"),
        ("f($1, $10)", "parameters: $1 = 'x'"),
        ("f('$1', $1)", "parameters: $1 = 'x'"),
        ("f($1, $2)", "parameters: $1 = NULL, $2 = 'y'"),
        ("f($1)", None),
    ]
    got = _one(spark, S.bind_parameters_compat("t", "d"), rows)
    assert got == ["f('O')", "f('x', 'x'0)", "f(''x'', 'x')", "f('y', $2)", "f($1)"]


def test_strip_comments_examples(spark):
    rows = [
        ("SELECT ab/* c */ FROM t", None),
        ("/* a */ SELECT 1 /* b */", None),
        ("SELECT 1 /* open", None),
        ("SELECT '/* x */'", None),
        ("SELECT 1 -- /* not closed", None),
        ("/* a */ /* b */x", None),
    ]
    assert _one(spark, S.strip_comments("t"), rows) == [
        "SELECT ab  FROM t", "  SELECT 1  ", "SELECT 1 /* open", "SELECT '/* x */'",
        "SELECT 1 -- /* not closed", "   x",
    ]
    assert _one(spark, S.strip_comments_compat("t"), rows)[:3] == [
        "SELECT a FROM t", " SELECT 1 /* b */", "SELECT 1 /* open",
    ]


def test_statement_type_and_signature(spark):
    rows = [(" \tSELECT 1", None), ("", None), ("\n\x0bWITH x", None), (None, None)]
    assert _one(spark, S.statement_type("t"), rows) == ["select", None, "with", None]
    outs = [
        ('ERROR:  relation "t1" does not exist\nLINE 1: x', None),
        ('ERROR:  column "a" of relation "t" does not exist', None),
        ("\nsecond line", None),
        (None, None),
        ("no quotes", None),
    ]
    assert _one(spark, S.error_signature("t"), outs) == [
        "ERROR:  relation  does not exist", "ERROR:  column  of relation ", None, None, "no quotes",
    ]


def _compat_bind(text, detail):
    if detail is None or not detail.startswith("parameters: $1 = "):
        return text
    values = re.findall(r"= '(.*?)'", detail)
    for i, v in enumerate(values, start=1):
        text = text.replace("$" + str(i), "'" + v + "'")
    return text


def _compat_strip(text):
    s, e = text.find("/*"), text.find("*/")
    if s < 0 or e < 0:
        return text
    return (text[: s - 1] if s >= 1 else "") + text[e + 2:]


def test_compat_rewrites_match_python_over_whole_log(spark):
    log = spark.read.parquet(f"{tables_dir('odd')}/query_log.parquet").where(F.col("debug_query_string").isNotNull())
    rows = log.select(
        "debug_query_string", "event_detail",
        S.bind_parameters_compat("debug_query_string", "event_detail").alias("b"),
        S.strip_comments_compat("debug_query_string").alias("s"),
    ).collect()
    assert rows
    for r in rows:
        assert r.b == _compat_bind(r.debug_query_string, r.event_detail)
        assert r.s == _compat_strip(r.debug_query_string)


def test_similar_to_and_run_stamps(spark):
    df = spark.createDataFrame(
        [("vacuum t", "vacuum %"), ("select 1", "select _"), ("select 12", "select _"), ("a.b", "a_b")],
        "t string, p string",
    )
    assert [r[0] for r in df.select(S.similar_to("t", F.col("p"))).collect()] == [True, True, False, True]
    stamps = spark.createDataFrame([("20260317  19:00:01", "20260317 19:25:30")], "run string, st string")
    row = stamps.select(
        S.format_run_time(S.parse_run_time("run", run_stamp=True), run_stamp=True).alias("a"),
        S.format_run_time(S.parse_run_time("st")).alias("b"),
    ).first()
    assert (row.a, row.b) == ("20260317  19:00:01", "20260317 19:25:30")
