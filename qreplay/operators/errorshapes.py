"""Failures grouped by the shape of their message.

Words that vary between otherwise equal messages become ``*``.  All messages are
judged at once, so neither their order nor repetitions change a template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK_LINES = r"\A(?:[ \t\x0B\f\r]*+\n)*+"
_FIRST_LINE = rf"{_BLANK_LINES}([^\n]*+)"


def _varying(shapes: DataFrame, words: int) -> DataFrame:
    """Distinct shapes (``shape``, words joined by blanks) that have a varying
    word, with ``*`` in its place (``next``).

    Every place is filed under the shape without its word, so that shapes meet
    only where they differ in one word."""
    split = F.split("shape", " ")
    others = F.transform(split, lambda word, i: F.when(i == F.col("place"), "").otherwise(word))
    places = shapes.select("shape", F.posexplode(split).alias("place", "word")).withColumn("others", F.sha2(F.array_join(others, " "), 256))
    many = places.groupBy("others").agg(F.count_distinct("word").alias("words")).where(F.col("words") > words).select("others")
    stars = places.where("word != '*'").join(many, "others", "left_semi").groupBy("shape").agg(F.collect_set("place").alias("stars"))
    starred = F.transform(split, lambda word, i: F.when(F.array_contains("stars", i), "*").otherwise(word))
    return stars.select("shape", F.array_join(starred, " ").alias("next"))


def message_templates(messages: DataFrame, words: int = 10) -> DataFrame:
    """The template of each distinct ``message``.

    Double-quoted parts become ``*``, and so does a word if messages that are
    equal but for this word have more than ``words`` different ones.  This is
    repeated on the outcome until nothing changes, at most once for each word
    of the longest message."""
    plain = F.regexp_replace(F.regexp_replace("message", '"[^"]*+"', "*"), r"\s+", " ")
    found = messages.select("message").distinct().withColumn("shape", F.trim(plain)).checkpoint()
    while True:
        changes = _varying(found.select("shape").distinct(), words).checkpoint()
        if changes.isEmpty():
            return found.withColumnRenamed("shape", "template")
        found = found.join(changes, "shape", "left").select("message", F.coalesce("next", "shape").alias("shape")).checkpoint()


def error_templates(results: DataFrame, words: int = 10) -> DataFrame:
    """Failures and failed statements of each run by message template, with the
    smallest message as an example.  Outputs without any text have no template.

    Equal failures of a statement are counted before they meet their template,
    so a frequent error is not a hot key."""
    line = F.regexp_extract("output", _FIRST_LINE, 1)
    failed = (
        results.where(F.col("success") == F.lit(False))
        .groupBy("run_timestamp", "statement", F.when(F.trim(F.regexp_replace(line, r"\s", " ")) != "", line).alias("message"))
        .agg(F.count("*").alias("failures"))
    )
    templates = message_templates(failed.where("message IS NOT NULL"), words)
    return failed.join(templates, "message", "left").groupBy("run_timestamp", "template").agg(
        F.sum("failures").alias("failures"), F.count_distinct("statement").alias("statements"), F.min("message").alias("example")
    )
