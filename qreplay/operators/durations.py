"""Logged durations over time: any period's percentiles from daily summaries,
and the days on which a kind of statement became slower or faster."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import code_template
from qreplay.operators.commands import command_durations
from qreplay.operators.sessionload import event_micros
from qreplay.schemas import COMMAND_KEY

SKETCH_SIZE = 1024  # a rank error below 0.3 percent
PERIODS = (1, 7, 28)
PERCENTILES = (50, 95, 99)
_DAY = 86_400_000_000


def _dated_durations(log: DataFrame, day: Column) -> DataFrame:
    """Command durations with the ``day`` found over all of a command's records."""
    days = log.dropna(subset=COMMAND_KEY).groupBy(*COMMAND_KEY).agg(day.alias("day")).where("day IS NOT NULL")
    return command_durations(log).join(days, COMMAND_KEY)


def daily_duration_sketches(log: DataFrame) -> DataFrame:
    """One mergeable summary for each database and day: ``commands`` and a
    ``sketch`` of their durations, about 10 KB however busy the day."""
    days = F.floor(F.min(event_micros()) / _DAY).cast("int")
    dated = _dated_durations(log, F.date_add(F.lit("1970-01-01").cast("date"), days))
    return dated.groupBy("database_name", "day").agg(
        F.count("*").alias("commands"), F.kll_sketch_agg_double("duration_ms", SKETCH_SIZE).alias("sketch")
    )


def period_durations(daily: DataFrame, periods: Sequence[int] = PERIODS, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Percentiles of every period that ends on a day with commands, from the
    summaries of :func:`daily_duration_sketches` alone."""
    last = daily.select(F.col("database_name").alias("of"), F.col("day").alias("last_day"))
    offsets = F.sequence(F.lit(0), F.lit(max(periods) - 1))
    reached = daily.withColumn("offset", F.explode(offsets)).withColumn("last_day", F.date_add("day", F.col("offset")))
    lengths = F.filter(F.array(*map(F.lit, periods)), lambda days: days > F.col("offset"))
    within = reached.join(last, ["last_day"]).where(F.col("of").eqNullSafe(F.col("database_name")))
    merged = within.withColumn("days", F.explode(lengths)).groupBy("database_name", "last_day", "days").agg(
        F.sum("commands").alias("commands"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    return merged.select(
        "database_name", "last_day", "days", "commands",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in percentiles],
    )


def best_periods(n: np.ndarray, mean: np.ndarray, spread: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Where the periods of a series of days begin.

    Days have ``n`` values with a ``mean`` and a sum of squares around it
    (``spread``).  The cuts minimise the squares around the periods' means plus
    ``penalty`` * variance * ln(values) for each cut.  Of equal solutions the
    one with the fewest, then the earliest cuts is taken."""
    total = n.sum()
    mean = mean - (n * mean).sum() / total
    around = spread.sum() + (n * mean**2).sum()
    price = penalty * around / total * np.log(total)
    counts, sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (n, n * mean, spread + n * mean**2))
    best: list[tuple[float, list[int]]] = [(-price, [])]
    for end in range(1, len(n) + 1):
        start = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (counts[end] - counts[:end])
        costs = np.array([best[i][0] for i in start]) + within + price
        equal = np.flatnonzero(costs <= costs.min() + 1e-9 * around)
        best.append((costs.min(), min((best[i][1] + [int(i)] for i in equal), key=lambda cuts: (len(cuts), cuts))))
    return best[-1][1]


def duration_shifts(log: DataFrame) -> DataFrame:
    """Periods in which a statement template took about equally long.

    Durations are reduced to daily figures first, so each template brings one
    row a day to the search for the days on which it changed."""
    durations = _dated_durations(log, F.substring(F.min("event_time"), 1, 10))
    x = F.log1p("duration_ms")
    daily = (
        durations.where("debug_query_string IS NOT NULL AND duration_ms >= 0")
        .groupBy("database_name", code_template("debug_query_string").alias("template"), "day")
        .agg(F.count("*").alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count("*")).alias("spread"))
    )

    def search(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        n, mean, spread = (days[c].to_numpy() for c in ("n", "mean", "spread"))
        first = np.array(best_periods(n, mean, spread))
        commands = np.add.reduceat(n, first)
        typical = np.expm1(np.add.reduceat(n * mean, first) / commands)
        return pa.table(
            {
                "database_name": days["database_name"].take(first), "template": days["template"].take(first),
                "first_day": days["day"].take(first), "last_day": days["day"].take([*(first[1:] - 1), len(n) - 1]),
                "commands": commands, "typical_ms": typical, "previous_ms": pa.array([None, *typical[:-1]], pa.float64()),
            }
        )

    schema = (
        "database_name string, template string, first_day string, last_day string, commands long, typical_ms double, previous_ms double"
    )
    return daily.groupBy("database_name", "template").applyInArrow(search, schema)
