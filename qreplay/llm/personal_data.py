"""Find personal data in texts.

Regular expressions propose spans, validators such as the Luhn and mod-97
checksums confirm them, and words nearby raise the score.  Everything is
ordinary column expressions, so Spark runs it where the text is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.llm.common import fresh_name, read_table

NEAR = 40  # characters searched for context words on either side


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_holds(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""

    def part(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), part)
    return F.aggregate(each, F.lit(0), lambda total, value: total + value) % 10 == 0


def mod97_holds(account: Column) -> Column:
    """Whether an international bank account number passes its checksum."""
    compact = F.regexp_replace(account, "[^A-Z0-9]", "")
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


@dataclass(frozen=True)
class Detector:
    """``pattern`` proposes spans, ``valid`` confirms them, and one of the
    ``context`` words nearby adds 0.4 to ``score``.  ``hint`` is a cheap test
    that texts with a match pass.  A ``certain`` detector's spans always stay;
    others must not overlap those, and need a score of 0.5."""

    kind: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = True


# A local part is taken from its start, or from the end of the match before;
# possessive quantifiers keep long runs of such characters linear.
DETECTORS = (
    Detector(
        "email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@", lambda value: F.lit(True), 0.8, "mail|contact|write",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255), 0.6, "ip|address|host|server",
    ),
    Detector(
        "card", r"[0-9](?:[ -]?+[0-9])++", r"[0-9](?:[ -]?+[0-9]){13}",
        lambda value: _digit_count(14, 19)(value) & luhn_holds(_digits(value)), 0.7, "card|credit|visa|pay",
    ),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _digit_count(10, 15), 0.7, "phone|call|tel|fax|mobile"),
    Detector(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}",
        mod97_holds, 0.9, "iban|account|bank", False,
    ),
    Detector(
        "local_phone", r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", r"[0-9]{3}[ .-][0-9]{4}",
        lambda value: F.lit(True), 0.2, "phone|call|tel|fax|mobile", False,
    ),
    Detector(
        "social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"), 0.2, "ssn|social security", False,
    ),
)
SPAN = "struct<start:int,place:int,end:int,kind:string,score:double>"


def _spans(text: Column, place: int, detector: Detector) -> Column:
    """Confirmed spans of one detector, in order."""
    matches = F.regexp_extract_all(text, F.lit(detector.pattern), F.lit(0))
    between = F.split(text, detector.pattern, -1)
    pieces = F.zip_with(
        matches,
        F.zip_with(between, F.slice(between, 2, F.size(between)), lambda before, after: F.struct(before.alias("before"), after.alias("after"))),
        lambda match, around: F.struct(match.alias("match"), around["before"].alias("before"), around["after"].alias("after")),
    )
    pieces = F.slice(pieces, 1, F.size(matches))

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        near = F.lower(F.concat_ws(" ", F.right(piece["before"], F.lit(NEAR)), F.left(piece["after"], F.lit(NEAR))))
        score = detector.score + F.when(near.rlike(rf"\b(?:{detector.context})"), 0.4).otherwise(0.0)
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(detector.kind).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        stays = F.coalesce(detector.valid(piece["match"]), F.lit(False)) & (F.lit(detector.certain) | (score >= 0.5))
        return F.struct(end.alias("end"), F.when(stays, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    found = F.aggregate(pieces, start, add, lambda done: done["spans"])
    return F.when(text.rlike(detector.hint), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a last column: an array of (``start``, ``place``, ``end``,
    ``kind``, ``score``) spans.

    Offsets count characters from 0, end exclusive.  Spans are in order of
    start, then of ``place``, the kind's place in ``DETECTORS``.  A null or
    empty text has none.
    """
    name = fresh_name(docs.columns, "personal_data")
    body = F.coalesce(F.col(text), F.lit(""))
    parts = {fresh_name(docs.columns, f"found_{d.kind}"): (i, d) for i, d in enumerate(DETECTORS)}
    found = docs.withColumns({column: _spans(body, i, d) for column, (i, d) in parts.items()})
    certain = F.concat(*[F.col(c) for c, (_, d) in parts.items() if d.certain])
    others = F.concat(*[F.col(c) for c, (_, d) in parts.items() if not d.certain])

    def apart(span: Column) -> Column:
        return ~F.exists(certain, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    spans = F.array_sort(F.concat(certain, F.filter(others, apart)))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], spans.alias(name))


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The spans of these ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(kinds))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts of e-mail and IP
    addresses, card and phone numbers, a checksum of these spans, and all spans
    with those that context or checksums add."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = [d.kind for d in DETECTORS if d.certain]
    return found.select(
        "doc_id",
        *[F.size(of_kinds(spans, [k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(of_kinds(spans, base)).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
