"""Allow or block URLs by an index of pattern rules.

Each rule is a regular expression filed under its rarest literal token, as
counted over the URLs themselves.  A URL looks up its own tokens, and only the
rules it finds that way are run on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.llm.common import fresh_name, read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_TOKEN = ""


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host and path; ``tokens`` must all stand in what it
    matches, between characters that are no letters or digits.  Site rules
    decide before other patterns, and the longest ``name`` first."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host, its subdomains and paths that start alike, written
    like ``example.org/en/``."""
    host, slash, path = site.partition("/")
    literal = f"{host.lower()}{slash}{path}"
    # The last token may go on in the URL, unless a separator ends it.
    tokens = _tokens(literal if literal[-1:] == "/" else literal[: literal.rfind("/") + 1])
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?\Q{literal}\E", tokens, True)


def word_rule(word: str) -> UrlRule:
    """Blocks hosts with ``word`` as a part of their name."""
    return UrlRule(word, "block", rf"^(?:[^/]*[.-])?{word}(?:[.:-]|/|$)", (word,))


def _tokens(literal: str) -> tuple[str, ...]:
    return tuple("".join(c if c.isascii() and c.isalnum() else " " for c in literal.lower()).split())


# Words in the names of hosts that mostly serve spam, gambling or adult pages.
SPAM_WORDS = (
    "spam", "pills", "viagra", "cialis", "pharmacy", "casino", "betting", "poker", "slots",
    "porn", "xxx", "escort", "warez", "torrent", "replica", "payday",
)
SPAM_RULES = tuple(word_rule(w) for w in SPAM_WORDS)


def host_of(url: Column) -> Column:
    """Lower-cased host with port, or "" where the URL has none."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path with its leading slash, or ""."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with a last column, a struct of ``host``, ``path``, ``rule``
    (name of the rule that decides, or null), ``site`` (whether it is a site
    rule) and ``verdict``.

    URLs that no rule fits, among them null ones and those without ``://``,
    get ``otherwise``.  Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    name, address = fresh_name(pages.columns, "judgement"), fresh_name(pages.columns, "address")
    placed = pages.withColumn(address, F.concat(host_of(F.col(url)), path_of(F.col(url))))
    tokens = F.array_distinct(F.concat(F.split(F.lower("address"), "[^a-z0-9]+"), F.array(F.lit(NO_TOKEN))))
    used = placed.select(F.col(address).alias("address")).distinct().select("address", F.explode(tokens).alias("token"))

    filed = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, r.site, t) for r in rules for t in r.tokens or (NO_TOKEN,)],
        "rule string, verdict string, pattern string, site boolean, token string",
    )
    frequency = used.join(filed.select("token").distinct(), "token").groupBy("token").count()
    # A token that no URL has makes the rarest of all: its rule cannot fit.
    index = (
        filed.join(frequency, "token", "left")
        .groupBy("rule", "verdict", "pattern", "site")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )
    rank = F.struct(F.col("site"), F.length("rule"), F.col("rule"))
    fitting = (
        used.join(index, "token")
        .where(F.expr("address rlike pattern"))
        .groupBy("address")
        .agg(F.max_by(F.struct("rule", "site", "verdict"), rank).alias(name))
        .withColumnRenamed("address", address)
    )
    found = F.col(name)
    return placed.join(fitting, address, "left").select(
        *[F.col(f"`{c}`") for c in pages.columns],
        F.struct(
            host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), found["rule"].alias("rule"),
            F.coalesce(found["site"], F.lit(False)).alias("site"),
            F.coalesce(found["verdict"], F.lit(otherwise)).alias("verdict"),
        ).alias(name),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every URL in ``pages`` by five site rules and, where none
    fits, by the words that mark spam hosts."""
    rules = [
        site_rule("allow", "org/"),
        site_rule("block", "example.org/es/"),
        site_rule("block", "example.org/en/1"),
        site_rule("allow", "com/fr/"),
        site_rule("block", "com/de/"),
        *SPAM_RULES,
    ]
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    found = F.col("judgement")
    return judged.select(
        "page_id", found["host"].alias("host"), found["path"].alias("path"),
        F.when(found["site"], found["rule"]).alias("rule"), found["verdict"].alias("verdict"),
        F.when(~found["site"], found["rule"]).alias("spam_word"),
    )
