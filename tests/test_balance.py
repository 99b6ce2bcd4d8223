"""Largest-first lane balancing against a direct heap-based greedy."""

import heapq

from hypothesis import given, settings, strategies as st

from conftest import tables_dir
from qreplay.operators.balance import balanced_session_lanes
from qreplay.operators.workload import session_rows
from qreplay.tables import table


def greedy(sizes: dict, n: int):
    order = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
    heap = [(0, lane) for lane in range(n)]
    totals = [0] * n
    placed = {}
    for sid, s in order:
        total, lane = heapq.heappop(heap)
        placed[sid] = lane
        totals[lane] = total + s
        heapq.heappush(heap, (totals[lane], lane))
    return {sid: (sizes[sid], lane, totals[lane]) for sid, lane in placed.items()}


def _run(spark, sessions, n):
    rows = [(sid,) for sid, s in sessions.items() for _ in range(s)]
    wl = spark.createDataFrame(rows, "session_id string")
    out = balanced_session_lanes(wl, n)
    return {r.session_id: (r.statements, r.lane, r.lane_total) for r in out.collect()}


@settings(max_examples=12, deadline=None)
@given(st.dictionaries(st.one_of(st.none(), st.text("abc123", min_size=1, max_size=3)), st.integers(1, 12), max_size=25),
       st.integers(1, 5))
def test_matches_greedy_on_random_sessions(spark, sessions, n):
    assert _run(spark, sessions, n) == greedy(sessions, n)


def test_matches_greedy_on_log_workload(spark):
    d = tables_dir("sf0.01")
    wl = session_rows(table(spark, d, "query_log"), table(spark, d, "exclusion_patterns"), "retail_dw", 10)
    sizes = {r.session_id: r["count"] for r in wl.groupBy("session_id").count().collect()}
    got = {r.session_id: (r.statements, r.lane, r.lane_total) for r in balanced_session_lanes(wl, 10).collect()}
    assert got == greedy(sizes, 10)
