"""Turning workload rows into the statements sent to the target database.

The rewrite is one projection of built-in expressions: bind logged values,
remove block comments, classify by first word, and wrap reads and simple
writes in ``EXPLAIN`` when explain mode is on.  Explain mode is not
read-only: ``DELETE``, DDL, ``WITH`` and anything after a ``;`` still run, so
a replay needs a disposable target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import (
    bind_parameters,
    bind_parameters_compat,
    statement_type,
    strip_comments,
    strip_comments_compat,
)

# Statement types that explain mode wraps.
EXPLAINED_TYPES = ("select", "update", "insert")


def _finish(workload: DataFrame, bound, strip, explain: bool) -> DataFrame:
    # Each step is its own column, so the rewrite is computed once per row.
    df = (
        workload.withColumn("_bound", bound)
        .withColumn("_rewritten", strip("_bound"))
        .withColumn("statement_type", statement_type("_rewritten"))
    )
    stmt = F.col("_rewritten")
    if explain:
        stmt = F.when(F.col("statement_type").isin(*EXPLAINED_TYPES), F.concat(F.lit("EXPLAIN "), stmt)).otherwise(
            stmt
        )
    return df.withColumn("statement", stmt).select(
        *workload.columns, "statement", "statement_type"
    )


def prepare_statements(workload: DataFrame, explain: bool = True) -> DataFrame:
    """Bind values outside literals, names and comments; replace every
    comment outside literals by a space; classify; wrap in EXPLAIN."""
    return _finish(workload, bind_parameters("debug_query_string", "event_detail"), strip_comments, explain)


def prepare_statements_compat(workload: DataFrame, explain: bool = True) -> DataFrame:
    """The legacy rewrite rules, with their textual shortcuts, for matching
    results recorded by older replays statement for statement."""
    return _finish(
        workload, bind_parameters_compat("debug_query_string", "event_detail"), strip_comments_compat, explain
    )
