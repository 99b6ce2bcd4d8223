"""A small part of a workload that still uses everything in it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import code_words
from qreplay.operators.ordinal import asc, rank_within


def greedy_cover(sets: DataFrame) -> DataFrame:
    """The ``n`` of a small choice of sets that together hold every word.

    ``sets`` has a distinct number ``n`` for each set, and its ``words``.  The
    choice is that of taking, again and again, the set with the most words not
    yet held, the smallest ``n`` in a tie.  A set that comes before all others
    with which it shares an open word is taken before them in any case.  So each
    round takes all such sets at once, and few rounds are needed.
    """
    open_words = sets.select("n", F.explode("words").alias("word")).checkpoint()
    chosen = []
    while True:
        gains = open_words.groupBy("n").agg(F.count("*").alias("gain"))
        first = F.max(F.struct("gain", (-F.col("n")).alias("order"))).alias("first")
        leaders = open_words.join(gains, "n").groupBy("word").agg(first)
        taken = leaders.groupBy("first").agg(F.count("*").alias("led"), F.collect_list("word").alias("words"))
        taken = taken.where(F.col("led") == F.col("first.gain")).select((-F.col("first.order")).alias("n"), "words").checkpoint()
        if taken.isEmpty():
            break
        chosen.append(taken.select("n"))
        open_words = open_words.join(taken.select(F.explode("words").alias("word")), "word", "left_anti").checkpoint()
    return reduce(DataFrame.unionAll, chosen) if chosen else sets.select("n").limit(0)


def covering_statements(statements: DataFrame) -> DataFrame:
    """Few of the ``statements`` that use every name and keyword found in them.

    ``words`` tells how many a statement uses.  Of statements with the same
    words only the first text can be needed, so the search runs on these."""
    worded = statements.withColumn("found", code_words("debug_query_string"))
    columns = ["debug_query_string", "user_name", "database_name", "event_detail"]
    kinds = worded.where(F.size("found") > 0).groupBy("found").agg(F.min(F.struct(*columns)).alias("row"))
    sets = rank_within(
        kinds.select("row.*", F.col("found").alias("words")), [], [asc("debug_query_string")], "n", "row_number", broadcast_offsets=True
    ).checkpoint()
    return sets.join(greedy_cover(sets), "n", "left_semi").select(
        "user_name", "database_name", "debug_query_string", "event_detail", F.size("words").cast("long").alias("words")
    )
