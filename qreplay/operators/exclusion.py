"""Exclusion of statements by ``SIMILAR TO`` patterns.

A statement is excluded when its lower-cased text matches, as a whole, any
lower-cased pattern.  The pattern list is configuration, written by hand.
It is translated to Java regexes by Spark itself (``similar_to_regex``) and
compiled into the plan as literal ``rlike`` alternations of a fixed number of
patterns each.  Executors compile them once and the filter runs map-side, with
no shuffle and no nested-loop join, whatever the length of the list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import similar_to_regex

# Every translated pattern is wrapped as _PREFIX + body + _SUFFIX.
_PREFIX = "(?s)\\A(?:"
_SUFFIX = ")\\z"

# Patterns in one alternation.
GROUP = 200


@dataclass(frozen=True)
class CompiledPatterns:
    """Patterns with their regexes, in pattern_no order (NULL patterns removed)."""

    entries: tuple[tuple[int, str], ...]

    def groups(self) -> list[tuple[str, tuple[tuple[int, str], ...]]]:
        """Anchored alternations with the patterns in each.  One regex scans
        each text once, instead of once per pattern."""
        parts = [self.entries[i : i + GROUP] for i in range(0, len(self.entries), GROUP)]
        bodies = [[rx[len(_PREFIX):-len(_SUFFIX)] for _, rx in part] for part in parts]
        return [(_PREFIX + "|".join(f"(?:{b})" for b in body) + _SUFFIX, part) for body, part in zip(bodies, parts)]

    def match_any(self, text) -> Column:
        """TRUE if the text matches any pattern, FALSE otherwise (NULL text: FALSE)."""
        t = F.lower(F.col(text) if isinstance(text, str) else text)
        found = F.lit(False)
        for combined, _ in self.groups():
            found = found | t.rlike(combined)
        return F.coalesce(found, F.lit(False))

    def matching_numbers(self, text) -> Column:
        """Sorted, distinct pattern numbers whose pattern matches the text.

        Patterns are tried one by one only for texts that match their group's
        alternation; all others get an empty array at the cost of one scan."""
        t = F.lower(F.col(text) if isinstance(text, str) else text)
        empty = F.array().cast("array<bigint>")
        found = [empty]
        for combined, part in self.groups():
            numbers = F.array(*[F.when(t.rlike(rx), F.lit(no).cast("long")) for no, rx in part])
            found.append(F.when(t.rlike(combined), F.array_compact(numbers)).otherwise(empty))
        return F.array_sort(F.array_distinct(F.concat(*found)))


def pattern_regexes(patterns: DataFrame) -> DataFrame:
    """(pattern_no, query_pattern, regex) with the regex built by Spark."""
    return patterns.select(
        "pattern_no", "query_pattern", similar_to_regex(F.lower("query_pattern")).alias("regex")
    )


def compile_patterns(patterns: DataFrame) -> CompiledPatterns:
    """Translate and fetch the pattern list."""
    rx = pattern_regexes(patterns).where(F.col("regex").isNotNull())
    # Sorted here: a sort in Spark would translate every pattern twice.
    return CompiledPatterns(tuple(sorted(((int(r.pattern_no), r.regex) for r in rx.collect()), key=lambda e: e[0])))


def exclude_statements(df: DataFrame, patterns: DataFrame, text: str = "debug_query_string") -> DataFrame:
    """Drop rows whose text matches any exclusion pattern; NULL text stays."""
    return df.where(~compile_patterns(patterns).match_any(text))


def excluded_statements(log: DataFrame, patterns: DataFrame) -> DataFrame:
    """Distinct logged texts that the patterns remove, with counts and the
    numbers of the patterns that catch them.  Texts are grouped first, so each
    distinct text is matched once."""
    compiled = compile_patterns(patterns)
    per_text = (
        log.where(F.col("debug_query_string").isNotNull())
        .groupBy("debug_query_string")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("user_name").alias("users"))
    )
    return (
        per_text.withColumn("patterns", compiled.matching_numbers("debug_query_string"))
        .where(F.size("patterns") > 0)
        .select("debug_query_string", "records", "users", "patterns")
    )


def pattern_hit_counts(log: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per pattern, the distinct texts and the records it matches (0 for none)."""
    compiled = compile_patterns(patterns)
    per_text = (
        log.where(F.col("debug_query_string").isNotNull())
        .groupBy("debug_query_string")
        .agg(F.count(F.lit(1)).alias("_records"))
    )
    hits = (
        per_text.select(F.explode(compiled.matching_numbers("debug_query_string")).alias("_no"), "_records")
        .groupBy("_no")
        .agg(F.count(F.lit(1)).alias("_statements"), F.sum("_records").alias("_hit_records"))
    )
    # Both sides are bounded by the (small, fixed) pattern list.
    return patterns.join(F.broadcast(hits), patterns["pattern_no"] == hits["_no"], "left").select(
        "pattern_no",
        "query_pattern",
        F.coalesce("_statements", F.lit(0)).cast("long").alias("statements"),
        F.coalesce("_hit_records", F.lit(0)).cast("long").alias("records"),
    )
