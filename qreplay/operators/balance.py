"""Largest-first greedy assignment of whole sessions to lanes.

Sessions are taken by size descending, then session id (NULL first); each
goes to the lane with the smallest total so far, the lowest lane on ties.

The greedy looks sequential, but sessions of equal size s placed on lanes
with totals T_i simply take the smallest "slots" (T_i + m*s, lane i),
m = 0, 1, ... in order.  Writing T_i = q_i*s + r_i, slot (i, m) sits at
level q_i + m and, within a level, lanes order by (r_i, i).  So the j-th
session of a size group lands on a lane given by a closed form with at most
n segments.  Only the table of distinct session sizes (far smaller than the
sessions) is walked in order, in one pandas task; the sessions themselves
are numbered within their size group by the skew-safe ranking and matched
to their segment with a range join, all distributed.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qreplay.operators.ordinal import asc, rank_within

# This module's functions run inside Python tasks; ship them with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PLAN_SCHEMA = "kind string, s long, seg_start long, seg_end long, lanes array<int>, lane int, total long"


def _lane_plan(n: int):
    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        totals = [0] * n
        out = []
        groups = sorted(zip(pdf["s"].tolist(), pdf["k"].tolist()), key=lambda x: -x[0])
        for s, k in groups:
            q = [t // s for t in totals]
            r = [t % s for t in totals]
            levels = sorted(set(q))

            def below(level: int) -> int:
                return sum(max(0, level - qi) for qi in q)

            last = None
            for idx, level in enumerate(levels):
                start = below(level)
                if start >= k:
                    break
                end = below(levels[idx + 1]) if idx + 1 < len(levels) else None
                order = sorted((i for i in range(n) if q[i] <= level), key=lambda i: (r[i], i))
                out.append(("seg", s, start, end, order, None, None))
                if end is None or k - 1 < end:
                    o = k - 1 - start
                    last = (level + o // len(order), o % len(order), order)
                    break
            top_level, top_pos, order = last
            rank_in_level = {lane: p for p, lane in enumerate(order)}
            for i in range(n):
                c = max(0, top_level - q[i])
                if q[i] <= top_level and rank_in_level.get(i, n) <= top_pos:
                    c += 1
                totals[i] += s * c
        for i in range(n):
            out.append(("total", None, None, None, None, i, totals[i]))
        return pd.DataFrame(out, columns=["kind", "s", "seg_start", "seg_end", "lanes", "lane", "total"])

    return plan


def balanced_session_lanes(workload: DataFrame, lanes: int) -> DataFrame:
    """One row per session: session_id, statements, lane, lane_total."""
    sessions = workload.groupBy("session_id").agg(F.count(F.lit(1)).alias("s"))
    sizes = sessions.groupBy("s").agg(F.count(F.lit(1)).alias("k"))
    # One ordered pass over the distinct sizes (a small summary table).
    plan = sizes.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(_lane_plan(lanes), _PLAN_SCHEMA)
    plan = plan.checkpoint(eager=True)
    segments = plan.where(F.col("kind") == "seg").select(
        F.col("s").alias("_seg_s"), "seg_start", "seg_end", "lanes"
    )
    totals = plan.where(F.col("kind") == "total").select(F.col("lane").alias("_t_lane"), F.col("total").alias("lane_total"))

    numbered = rank_within(sessions, by=["s"], order=[asc("session_id")], out="_j", method="row_number")
    j = F.col("_j") - 1
    in_segment = (F.col("s") == F.col("_seg_s")) & (j >= F.col("seg_start")) & (
        F.col("seg_end").isNull() | (j < F.col("seg_end"))
    )
    # Segments: at most lanes x distinct sizes rows.  Lane totals: n rows.
    placed = numbered.join(F.broadcast(segments), in_segment, "inner").select(
        "session_id",
        F.col("s").alias("statements"),
        F.element_at(F.col("lanes"), (F.pmod(j - F.col("seg_start"), F.size("lanes")) + 1).cast("int")).alias("lane"),
    )
    return placed.join(F.broadcast(totals), F.col("lane") == F.col("_t_lane"), "inner").select(
        "session_id", "statements", "lane", "lane_total"
    )
