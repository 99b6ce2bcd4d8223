"""The skew-safe ranking and running values against plain Python."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from qreplay.operators.ordinal import asc, desc, latest_before, rank_within, running_totals


def _python_rank(rows, method):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, members in groups.items():
        ordered = sorted(members, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, -r[2]))
        for i, r in enumerate(ordered):
            if method == "rank":
                first = next(j for j, o in enumerate(ordered) if (o[1], o[2]) == (r[1], r[2]))
                out[r[3]] = first + 1
            else:
                out[r[3]] = i + 1
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)),
                min_size=0, max_size=60))
def test_rank_within_matches_python(spark, rows):
    data = [(g, k, v, i) for i, (g, k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, k int, v int, id int")
    ranked = rank_within(df, ["g"], [asc("k", nulls_last=True), desc("v")], "r", method="rank", partitions=4)
    got = {r.id: r.r for r in ranked.collect()}
    assert got == _python_rank(data, "rank")


def test_row_number_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") % 17).alias("k"), "id")
    ranked = rank_within(df, ["g"], [asc("k"), asc("id")], "n", method="row_number", partitions=7)
    for g in range(3):
        ns = sorted(r.n for r in ranked.where(F.col("g") == g).collect())
        assert ns == list(range(1, len(ns) + 1))


def test_running_totals_and_latest_values_across_blocks(spark):
    rows = [("f1" if i % 4 else None, i + 1, (i * 7) % 5, None if i % 50 else i) for i in range(400)]
    df = spark.createDataFrame(rows, "f string, pos long, v long, mark long")
    out = running_totals(df, ["f"], "pos", {"total": F.col("v"), "rows": F.lit(1)}, block=16)
    out = latest_before(out, ["f"], "pos", "mark", "latest", block=16)
    got = {(r.f, r.pos): (r.total, r.rows, r.latest) for r in out.collect()}
    for f in ("f1", None):
        total, latest = 0, None
        for count, (_, pos, v, mark) in enumerate((r for r in rows if r[0] == f), 1):
            total += v
            assert got[(f, pos)] == (total, count, latest)
            latest = latest if mark is None else mark


def test_hot_group_spans_many_tasks(spark):
    # Lane 0 holds half of all rows; ranking must not put it in one task.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 7 + 1).alias("lane"),
        F.col("id").alias("k"),
    )
    ranked = rank_within(df, ["lane"], [asc("k")], "pos", method="row_number", partitions=8)
    hot = ranked.where(F.col("lane") == 0).select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot >= 3
    positions = [r.pos for r in ranked.where(F.col("lane") == 0).orderBy("k").collect()]
    assert positions == list(range(1, 10001))
