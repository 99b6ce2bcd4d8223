"""Reports that SQL cannot state exactly: approximations within their
bounds, workload properties, and the failure model's held-out quality."""

import math

from pyspark.sql import functions as F

from conftest import tables_dir
from qreplay.operators import commands, loganalytics, prediction, workload
from qreplay.tables import table


def test_approx_distinct_within_five_percent(spark):
    log = table(spark, tables_dir("sf0.1"), "query_log")
    est = loganalytics.approx_distinct_statements(log)
    exact = (
        log.where(F.col("event_time").isNotNull() & F.col("debug_query_string").isNotNull())
        .groupBy(F.substring("event_time", 1, 10).alias("log_day"), "database_name")
        .agg(F.count_distinct("debug_query_string").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = est.join(exact, ["log_day", "database_name"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.records == r.n
        assert abs(r.distinct_statements - r.exact) <= 0.05 * r.exact


def test_duration_percentiles_rank_error(spark):
    log = table(spark, tables_dir("sf0.01"), "query_log")
    durations = commands.command_durations(log)
    pct = {(r.database_name, r.user_name): r for r in loganalytics.duration_percentiles(durations).collect()}
    groups = {}
    for r in durations.collect():
        groups.setdefault((r.database_name, r.user_name), []).append(r.duration_ms)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        got = pct[key]
        assert got.commands == n and math.isclose(got.total_ms, sum(values), rel_tol=1e-9)
        for q, v in ((0.5, got.p50), (0.95, got.p95), (0.99, got.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_workload_properties(spark):
    d = tables_dir("sf0.01")
    log, pats = table(spark, d, "query_log"), table(spark, d, "exclusion_patterns")
    sw = workload.session_workload(log, pats, "retail_dw", 10).cache()
    assert sw.groupBy("session_id").agg(F.count_distinct("lane").alias("k")).where("k > 1").count() == 0
    per_lane = sw.groupBy("lane", "lane_size").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("top"))
    for r in per_lane.collect():
        assert r.n == r.lane_size and r.top <= r.lane_size
    dw = workload.distinct_workload(log, pats, "retail_dw", 20)
    sizes = [r.lane_size for r in dw.select("lane", "lane_size").distinct().collect()]
    assert max(sizes) - min(sizes) <= 1
    pos = dw.groupBy("lane").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"), F.count_distinct("position").alias("k"))
    assert all(r.n == r.m == r.k for r in pos.collect())


def test_failure_model_beats_base_rate_on_later_runs(spark):
    res = table(spark, tables_dir("sf0.1"), "replay_results")
    runs = sorted(r.run_timestamp for r in res.select("run_timestamp").distinct().where("run_timestamp is not null").collect())
    split = runs[len(runs) * 2 // 3]
    m = prediction.holdout_accuracy(res, split)
    assert m["accuracy"] >= max(m["base_rate"], 1 - m["base_rate"]) - 1e-9
    assert m["top_fifth_failure_rate"] >= m["base_rate"]


def test_log_delivery_gaps_match_python(spark):
    import datetime as dt
    import re

    d = tables_dir("sf0.1")
    log, files = table(spark, d, "query_log"), table(spark, d, "log_files")
    last = {}
    for r in log.select("file_id", "event_time").collect():
        if r.event_time is not None:
            last[r.file_id] = max(last.get(r.file_id, ""), r.event_time[:19])
    paths = {}
    for r in files.collect():
        m = re.findall(r"srvlog-(\d{4}-\d{2}-\d{2})_(\d{2})(\d{2})(\d{2})", r.file_path)
        if not m:
            continue
        y, hh, mm, ss = m[-1]
        start = f"{y} {hh}:{mm}:{ss}"
        p = paths.setdefault((r.host, r.file_path), {"start": start, "last": None})
        seen = last.get(r.file_id)
        if seen is not None and (p["last"] is None or seen > p["last"]):
            p["last"] = seen
    expected = {}
    by_host = {}
    for (host, path), p in paths.items():
        by_host.setdefault(host, []).append((p["start"], path, max(p["start"], p["last"] or p["start"])))
    fmt = "%Y-%m-%d %H:%M:%S"
    for host, items in by_host.items():
        items.sort()
        for (start, path, covered), (nstart, npath, _) in zip(items, items[1:]):
            gap = int((dt.datetime.strptime(nstart, fmt) - dt.datetime.strptime(covered, fmt)).total_seconds())
            expected[(host, path)] = (covered, npath, nstart, gap)
    got = {(r.host, r.file_path): (r.covered_until, r.next_file_path, r.next_start, r.gap_seconds)
           for r in loganalytics.log_delivery_gaps(log, files).collect()}
    assert got == expected and got
