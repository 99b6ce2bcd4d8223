"""Noise filters applied to the log before any per-command or grouping step.

Each filter is a predicate over raw text; a NULL operand drops the record,
as SQL three-valued logic does.  Catalyst pushes what it can into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_duration(message: str = "event_message") -> Column:
    """The record is not a ``duration:`` record (case-sensitive, raw text)."""
    return ~F.col(message).startswith("duration:")


def not_prepared_insert(message: str = "event_message") -> Column:
    """The record is not an execution of a prepared ``INSERT ... VALUES``."""
    return ~F.col(message).ilike("execute %: insert%values%(%)%")


def not_transaction_control(text: str = "debug_query_string", whole_statement: bool = False) -> Column:
    """The statement mentions neither ``begin`` nor ``commit``.

    The default test is a coarse substring test in any letter case, so a
    ``begin_date`` column is dropped while ``ROLLBACK`` stays.  With
    ``whole_statement=True`` only statements that are exactly BEGIN/COMMIT
    (optionally with a trailing semicolon) are dropped.
    """
    t = F.lower(F.col(text))
    if whole_statement:
        return ~F.trim(t).rlike(r"^(begin|commit)( (work|transaction))?;?$")
    return ~t.contains("begin") & ~t.contains("commit")


def noise_free() -> Column:
    """All three noise rules of the replay, combined."""
    return not_duration() & not_prepared_insert() & not_transaction_control()


def drop_duration_records(log: DataFrame) -> DataFrame:
    return log.where(not_duration())


def drop_prepared_inserts(log: DataFrame) -> DataFrame:
    return log.where(not_prepared_insert())


def drop_transaction_control(log: DataFrame, whole_statement: bool = False) -> DataFrame:
    return log.where(not_transaction_control(whole_statement=whole_statement))


def for_database(log: DataFrame, name: str) -> DataFrame:
    """Keep one database; names compare exactly."""
    return log.where(F.col("database_name") == F.lit(name))


def replayable_records(log: DataFrame, database: str) -> DataFrame:
    """Records of one database that a replay considers."""
    return log.where(noise_free() & (F.col("database_name") == F.lit(database)))
