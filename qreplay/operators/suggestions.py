"""Names in the log that resemble objects missing on the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import code_only

DISTANCE = 2


def used_names(log: DataFrame) -> DataFrame:
    """Every name in the logged code, with and without its schema, and the
    number of different ``texts`` that have it."""
    runs = F.regexp_extract_all(code_only("text"), F.lit(r"(?<![\p{L}\p{N}_.])[\p{L}_][\p{L}\p{N}_.]*+"), 0)
    lower = F.transform(runs, F.lower)
    both = F.array_union(lower, F.transform(lower, lambda name: F.substring_index(name, ".", -1)))
    texts = log.select(F.col("debug_query_string").alias("text")).where("text IS NOT NULL").distinct()
    return texts.select(F.explode(both).alias("name")).where("name != ''").groupBy("name").agg(F.count("*").alias("texts"))


def _part(name: str, shift: Column) -> Column:
    """Part ``i`` of ``DISTANCE`` + 1 about equal parts of a name with ``size``
    characters, read from ``name`` ``shift`` characters further on."""
    start, end = (F.floor((F.col("i") + k) * F.col("size") / (DISTANCE + 1)).cast("int") for k in (0, 1))
    return F.substring(name, start + shift + 1, end - start)


def similar_names(objects: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of an ``object`` and a ``name`` at most two edits apart.

    Two edits leave one of an object's three parts whole and move it by two
    characters at most.  So names only meet objects that share such a part."""
    parts = F.explode(F.array(*map(F.lit, range(DISTANCE + 1))))
    filed = objects.select("object", F.length("object").alias("size")).distinct().withColumn("i", parts)
    moved = F.sequence(F.lit(-DISTANCE), F.lit(DISTANCE))
    looked = (
        names.withColumn("size", F.explode(F.sequence(F.greatest(F.length("name") - DISTANCE, F.lit(0)), F.length("name") + DISTANCE)))
        .withColumn("i", parts)
        .withColumn("shift", F.explode(moved))
        .where((F.floor(F.col("i") * F.col("size") / (DISTANCE + 1)) + F.col("shift")) >= 0)
        .withColumn("part", _part("name", F.col("shift")))
        .drop("shift").distinct()
    )
    met = looked.join(filed.withColumn("part", _part("object", F.lit(0))), ["size", "i", "part"])
    return met.withColumn("distance", F.levenshtein("object", "name", DISTANCE)).where("distance >= 0").drop("size", "i", "part")


def object_suggestions(missing: DataFrame, log: DataFrame) -> DataFrame:
    """For each missing ``kind`` and ``name``, the most similar name of the log.

    The nearest name counts, then the one in more texts, then the first.  Names
    that are missing themselves are not suggested."""
    quoted = F.regexp_extract("name", '"([^"]*)"', 1)
    object = F.when(F.col("name").rlike('"[^"]*"'), quoted).otherwise(F.substring_index("name", "(", 1))
    objects = missing.select("kind", F.lower(object).alias("object")).distinct()
    names = used_names(log).join(objects.select(F.col("object").alias("name")), "name", "left_anti")
    best = similar_names(objects, names).groupBy("object").agg(
        F.min(F.struct("distance", (-F.col("texts")).alias("rarity"), "name")).alias("best")
    )
    return objects.join(best, "object", "left").select("kind", "object", F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))
