"""Percentiles of periods and shifts of durations, against plain Python."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from qreplay.functions.sqltext import code_template
from qreplay.operators import durations
from qreplay.operators.commands import command_durations
from qreplay.schemas import COMMAND_KEY


def _log(spark, scale):
    return spark.read.parquet(f"{tables_dir(scale)}/query_log.parquet")


def _with_first_time(log):
    """Each command's duration row with its smallest time, found in plain Python."""
    first = {}
    for r in log.select(*COMMAND_KEY, "event_time").where("event_time IS NOT NULL").collect():
        first[tuple(r)[:4]] = min(first.get(tuple(r)[:4], r[4]), r[4])
    return [(r, first[key]) for r in command_durations(log).collect() if (key := tuple(r[k] for k in COMMAND_KEY)) in first]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_percentiles_are_close(spark, scale, tmp_path):
    log = _log(spark, scale)
    durations.daily_duration_sketches(log).write.parquet(str(tmp_path / "daily"))
    found = durations.period_durations(spark.read.parquet(str(tmp_path / "daily"))).collect()
    days = defaultdict(list)
    for row, time in _with_first_time(log):
        days[row["database_name"], dt.date.fromisoformat(time[:10])].append(row["duration_ms"])
    assert {(r["database_name"], r["last_day"], r["days"]) for r in found} == {(*key, n) for key in days for n in (1, 7, 28)}
    for r in found:
        values = sorted(v for i in range(r["days"]) for v in days.get((r["database_name"], r["last_day"] - dt.timedelta(i)), []))
        assert r["commands"] == len(values)
        for q in (50, 95, 99):
            low, high = np.searchsorted(values, r[f"p{q}"], "left") + 1, np.searchsorted(values, r[f"p{q}"], "right")
            wanted, allowed = math.ceil(q * len(values) / 100), math.ceil(0.01 * len(values))
            assert low <= high and low - allowed <= wanted <= high + allowed


def every_way(series, penalty=3.0):
    """The best cuts of a series of days, each a list of values, by trying all."""
    values = np.concatenate(series)
    price = penalty * values.var() * math.log(len(values))
    ways = []
    for k in range(len(series)):
        for cuts in itertools.combinations(range(1, len(series)), k):
            parts = [np.concatenate(series[a:b]) for a, b in itertools.pairwise((0, *cuts, len(series)))]
            ways.append((round(sum(p.var() * len(p) for p in parts) + k * price, 9), k, [0, *cuts]))
    return min(ways)[2]


def test_periods_are_the_best_of_all():
    pick = random.Random(8)
    series = [[[pick.gauss(level, 0.3) for _ in range(pick.randrange(1, 6))] for level in pick.choices([1, 1, 1, 3], k=8)] for _ in range(40)]
    for days in [*series, [[1.0]] * 5, [[2.0]], [[0.0], [5.0], [0.0], [5.0]]]:
        facts = [np.array(f(days), float) for f in (lambda s: [len(d) for d in s], lambda s: [np.mean(d) for d in s], lambda s: [np.var(d) * len(d) for d in s])]
        assert durations.best_periods(*facts) == every_way(days)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shifts_of_the_log(spark, scale):
    log = _log(spark, scale)
    texts = {r[0]: r[1] for r in log.select("debug_query_string", code_template("debug_query_string")).distinct().collect()}
    groups = defaultdict(lambda: defaultdict(list))
    for row, time in _with_first_time(log):
        if row["debug_query_string"] is not None:
            groups[row["database_name"], texts[row["debug_query_string"]]][time[:10]].append(math.log1p(row["duration_ms"]))
    expected = {}
    for key, days in groups.items():
        names = sorted(days)
        if len(names) > 12:
            continue  # too many ways to try
        starts, before = every_way([days[n] for n in names]), None
        for a, b in itertools.pairwise((*starts, len(names))):
            values = [v for n in names[a:b] for v in days[n]]
            expected[(*key, names[a])] = (names[b - 1], len(values), before)
            before = pytest.approx(math.expm1(np.mean(values)))
    found = {(r[0], r[1], r[2]): (r["last_day"], r["commands"], r["previous_ms"]) for r in durations.duration_shifts(log).collect()}
    assert len(expected) > 20 and {k: found.get(k) for k in expected} == expected


def test_templates(spark):
    texts = {
        "SELECT  a1, 'it''s -- x', 2.5 FROM t2 -- '\n WHERE b IN (1, $2,\t'x') /* 1 */ ": "select a1, ? from t2 where b in (?)",
        "f(1) + x1y * 3e": "f(?) + x1y * 3e", "": "", None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", code_template("t")).collect()
    assert {r[0]: r[1] for r in rows} == texts
