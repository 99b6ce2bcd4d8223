"""Skew-safe ordinals: ranks and running totals without a single hot task.

A window partitioned by a low-cardinality key (a lane, a file, or no key at
all) sends a whole group to one task.  These helpers spread the work instead:

* ``rank_within`` range-partitions by (group, order) so a hot group spans
  many tasks, numbers rows inside each sorted partition, checkpoints that
  numbering once, and adds per-group offsets taken from a small table of
  partition counts.
* ``running_totals`` and ``latest_before`` cut a numeric order into fixed
  blocks, run through each (group, block) with a window whose size is bounded
  by the block, and add what the earlier blocks amount to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class OrderKey:
    """One sort key: an expression, its direction and where NULLs go."""

    def __init__(self, expr, descending: bool = False, nulls_last: bool = False):
        self.expr = F.col(expr) if isinstance(expr, str) else expr
        self.descending = descending
        self.nulls_last = nulls_last

    def sort_column(self) -> Column:
        if self.descending:
            return self.expr.desc_nulls_last() if self.nulls_last else self.expr.desc_nulls_first()
        return self.expr.asc_nulls_last() if self.nulls_last else self.expr.asc_nulls_first()


def asc(expr, nulls_last: bool = False) -> OrderKey:
    return OrderKey(expr, False, nulls_last)


def desc(expr, nulls_last: bool = True) -> OrderKey:
    return OrderKey(expr, True, nulls_last)


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[OrderKey],
    out: str,
    method: str = "rank",
    partitions: int | None = None,
    broadcast_offsets: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based rank (or row number) of each row in its group.

    ``by`` names the group columns, ``order`` the sort keys (with their
    direction and NULL placement).  ``method='rank'`` gives tied rows the same
    value; ``'row_number'`` numbers them consecutively.
    ``broadcast_offsets`` may be set when the number of groups is known to be
    small (for example a fixed number of lanes).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_cols = [F.col(c) for c in by]
    order = list(order)
    sort_keys = [c.asc_nulls_first() for c in by_cols] + [k.sort_column() for k in order]

    staged = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_ord_pid", F.spark_partition_id())
        .withColumn(
            "_ord_idx",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_ord_pid").cast("long"), 33),
        )
    )
    if method == "rank":
        # Rows with equal (group, order) keys are contiguous in one partition;
        # the range partitioning already clusters them, so this window adds no
        # exchange.
        tie_keys = [F.col("_ord_pid")] + by_cols + [k.expr for k in order]
        staged = staged.withColumn("_ord_first", F.min("_ord_idx").over(Window.partitionBy(*tie_keys)))
        within = F.col("_ord_first")
    elif method == "row_number":
        within = F.col("_ord_idx")
    else:
        raise ValueError(f"unknown method {method!r}")

    # Range bounds come from a sample, so a second evaluation could place rows
    # differently; materialise the numbered partitions once (reliable
    # checkpoint) so counts and rows come from the same placement.
    staged = staged.checkpoint(eager=True)
    counts = staged.groupBy("_ord_pid", *by).agg(
        F.count(F.lit(1)).alias("_ord_cnt"), F.min("_ord_idx").alias("_ord_base")
    )
    before = Window.partitionBy(*by).orderBy("_ord_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_ord_pid").alias("_off_pid"),
        *[F.col(c).alias(f"_off_{i}") for i, c in enumerate(by)],
        F.col("_ord_base").alias("_off_base"),
        F.coalesce(F.sum("_ord_cnt").over(before), F.lit(0)).alias("_off_off"),
    )
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    cond = [F.col("_ord_pid") == F.col("_off_pid")] + [
        F.col(c).eqNullSafe(F.col(f"_off_{i}")) for i, c in enumerate(by)
    ]
    joined = staged.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off_off") + within - F.col("_off_base") + 1).alias(out),
    )


def _blocks(df: DataFrame, position: str, size: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(position) / F.lit(size)).cast("long"))


def _with_earlier_blocks(df: DataFrame, by: Sequence[str], sums: DataFrame, earlier: dict[str, Column]) -> DataFrame:
    """Join what the ``earlier`` blocks of a group amount to; ``sums`` has one
    row for each group and ``_block``."""
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("_block").alias("_of_block"), *[F.col(c).alias(f"_of_{i}") for i, c in enumerate(by)],
        *[column.over(before).alias(name) for name, column in earlier.items()],
    )
    same = [F.col("_block") == F.col("_of_block")] + [F.col(c).eqNullSafe(F.col(f"_of_{i}")) for i, c in enumerate(by)]
    return df.join(offsets, same, "inner")


def running_totals(df: DataFrame, by: Sequence[str], position: str, totals: dict[str, Column], block: int = 65536) -> DataFrame:
    """Add a running sum for each name in ``totals``: of its value over the rows
    of the group up to and including this one, in ascending ``position`` (a
    distinct integer for each row of the group).

    Work is split into (group, position div block) pieces, so many tasks sum a
    single huge group; only the totals of the blocks are combined.
    """
    names = {name: f"_sum_{i}" for i, name in enumerate(totals)}
    rows = _blocks(df, position, block).withColumns({names[n]: value for n, value in totals.items()})
    sums = rows.groupBy(*by, "_block").agg(*[F.sum(s).alias(s) for s in names.values()])
    inside = Window.partitionBy(*by, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({s: F.sum(s).over(inside) for s in names.values()})
    found = _with_earlier_blocks(rows, by, sums, {f"{s}_before": F.sum(s) for s in names.values()})
    return found.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(s) + F.coalesce(f"{s}_before", F.lit(0))).alias(n) for n, s in names.items()],
    )


def latest_before(df: DataFrame, by: Sequence[str], position: str, value: str, out: str, block: int = 65536) -> DataFrame:
    """Add ``out``: the group's last ``value`` that is not NULL at an earlier
    ``position``.  Split into blocks as in :func:`running_totals`."""
    rows = _blocks(df, position, block)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(position))).alias("_last")
    sums = rows.groupBy(*by, "_block").agg(last)
    inside = Window.partitionBy(*by, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_here", F.last(value, ignorenulls=True).over(inside))
    found = _with_earlier_blocks(rows, by, sums, {"_before": F.last("_last", ignorenulls=True)})
    return found.select(*[F.col(c) for c in df.columns], F.coalesce("_here", "_before").alias(out))
