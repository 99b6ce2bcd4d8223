"""Weakly supervised document quality and toxicity.

Overlapping heuristics and, where they exist, reviewers' labels vote on each
document.  Expectation-maximisation over the counts of vote patterns of the
whole corpus estimates how reliable each voter is (Dawid and Skene, 1979), and
gives every pattern a posterior.  The posteriors of a bounded sample then train
a linear scorer over hashed features, which judges all documents by their text
alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.llm.common import appended_schema, fresh_name, read_table, stage

# Common English insults, by what they deride.
INSULTS = {
    b"idiot", b"moron", b"stupid", b"clown", b"fool", b"dumb", b"imbecile",
    b"loser", b"pathetic", b"worthless", b"trash", b"garbage",
    b"scum", b"disgusting", b"filth", b"vermin",
}
UPPER = bytes(range(65, 91))
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
FEATURE_BITS = 18

QUALITY_VOTERS = ("symbols", "shouting", "repetition", "fragments", "reviewed_quality")
TOXICITY_VOTERS = ("insult", "insults", "reviewed_toxic")


@dataclass
class TextFacts:
    """What the heuristics and features read from one text."""

    words: list[bytes]
    distinct: set[bytes]
    symbols: float
    upper: float
    repeated: float
    separators: float

    @classmethod
    def of(cls, text: bytes) -> TextFacts:
        words = text.translate(_WORDS).split()
        distinct = set(words)
        size = max(1, len(text))
        letters = max(1, size - len(text.translate(None, LETTERS)))
        return cls(
            words, distinct,
            (len(text) - len(text.translate(None, SYMBOLS))) / size,
            (len(text) - len(text.translate(None, UPPER))) / letters,
            1 - len(distinct) / max(1, len(words)),
            text.count(b"|") / max(1, len(words)),
        )

    def votes(self) -> tuple[int, ...]:
        """A 1 for each heuristic that speaks against the text, else 0."""
        insults = len(self.distinct & INSULTS)
        return (
            int(self.symbols > 0.05),
            int(self.upper > 0.5),
            int(len(self.words) >= 20 and self.repeated > 0.8),
            int(self.separators > 0.3),
            int(insults > 0),
            int(insults > 1),
        )

    def features(self) -> np.ndarray:
        """Distinct buckets of word beginnings and of the text's proportions."""
        stems = {w[:n] for w in self.distinct for n in (4, 6)}
        found = set(map(_bucket, stems))
        sizes = (self.symbols, self.upper, self.separators)
        for name, value in zip((b"symbols", b"upper", b"separators"), sizes, strict=True):
            found.update(_bucket(b"%s>%d" % (name, n)) for n in range(1, 11) if value * 20 > n)
        if len(self.words) >= 20:
            found.update(_bucket(b"repeated>%d" % n) for n in range(1, 11) if self.repeated * 10 > n)
        return np.fromiter(found, np.int32, len(found))


@lru_cache(maxsize=1 << 18)
def _bucket(feature: bytes) -> int:
    return crc32(feature) & ((1 << FEATURE_BITS) - 1)


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is bad.

    ``votes`` has a pattern in each row: 1 against the document, 0 for it, -1
    for no opinion; ``counts`` says how many documents have it.  Starts from
    the share of votes against, so that "bad" keeps its meaning.
    """
    cast = votes >= 0
    bad = np.where(cast.any(1), (votes == 1).any(1) * 0.8 + 0.1, 0.1)
    for _ in range(rounds):
        score = np.zeros((len(votes), 2))
        for side, share in enumerate((1 - bad, bad)):
            weight = share * counts
            score[:, side] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            against = ((votes == 1) * weight[:, None]).sum(0)
            # Before any evidence, a voter speaks against half of the bad and a quarter of the good.
            rate = (against + (0.5, 1.0)[side]) / ((cast * weight[:, None]).sum(0) + 2)
            score[:, side] += np.where(cast, np.where(votes == 1, np.log(rate), np.log(1 - rate)), 0).sum(1)
        new = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
        if np.abs(new - bad).max(initial=0) < 1e-6:
            break
        bad = new
    return bad


def train_linear(features: list[np.ndarray], target: np.ndarray, epochs: int = 12, rate: float = 0.3) -> np.ndarray:
    """Logistic regression on binary features by AdaGrad; the last weight is
    the bias.  The rarer side counts as much as the other."""
    size = 1 << FEATURE_BITS
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-2)
    if not len(target):
        return weights.astype(np.float32)
    share = min(0.95, max(0.05, target.mean()))
    importance = np.where(target > 0.5, 0.5 / share, 0.5 / (1 - share))
    shuffled = np.random.default_rng(7)
    for _ in range(epochs):
        for batch in np.array_split(shuffled.permutation(len(target)), -(-len(target) // 64)):
            flat = np.concatenate([np.append(features[i], size) for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(features[i]) + 1 for i in batch])
            guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[flat], len(batch)), -30, 30)))
            error = (guess - target[batch]) * importance[batch] / len(batch)
            used, place = np.unique(flat, return_inverse=True)
            slope = np.bincount(place, error[row]) + 1e-6 * weights[used]
            squares[used] += slope**2
            weights[used] -= rate * slope / np.sqrt(squares[used])
    return weights.astype(np.float32)


@dataclass
class QualityModel:
    """Weights of the two scorers: low quality and toxicity."""

    low_quality: np.ndarray
    toxic: np.ndarray

    def judge(self, text: bytes) -> tuple[float, float]:
        found = TextFacts.of(text).features()
        return tuple(
            float(1 / (1 + np.exp(-np.clip(w[found].sum() + w[-1], -30, 30)))) for w in (self.low_quality, self.toxic)
        )


def _votes(docs: DataFrame, text: str, id: str) -> DataFrame:
    names = [*QUALITY_VOTERS[:4], *TOXICITY_VOTERS[:2]]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            votes = np.array([TextFacts.of(t or b"").votes() for t in texts], np.int32).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, votes.T)], names=["id", *names])

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(vote, appended_schema(source.select("id").schema, [(n, "int") for n in names]))


def fit(
    docs: DataFrame,
    labels: DataFrame | None = None,
    text: str = "text",
    id: str = "doc_id",
    sample_documents: int = 20_000,
) -> QualityModel:
    """Learn from the votes on ``docs`` and from reviewers' ``labels``
    (``id``, ``quality`` and ``toxic`` as 0 or 1; nulls have no opinion; of
    repeated ids the worst label counts).

    Voters' reliabilities come from all documents.  The scorers train on about
    ``sample_documents`` of those that a reviewer labelled, or of all documents
    where there are no labels; a hash of the id chooses them.
    """
    votes = _votes(docs, text, id)
    if labels is None:
        votes = votes.withColumns({v: F.lit(-1) for v in ("reviewed_quality", "reviewed_toxic")})
    else:
        reviewed = labels.groupBy(F.col(id).alias("id")).agg(
            (1 - F.min("quality")).cast("int").alias("reviewed_quality"),
            F.max("toxic").cast("int").alias("reviewed_toxic"),
        )
        votes = votes.join(reviewed, "id", "left").fillna(-1, ["reviewed_quality", "reviewed_toxic"])
    votes = stage(votes, "quality-votes")
    voters = [*QUALITY_VOTERS, *TOXICITY_VOTERS]
    patterns = votes.groupBy(*voters).count().toPandas()  # at most 2^6 * 3^2 rows
    counts = patterns["count"].to_numpy(float)
    low = estimate_posteriors(patterns[list(QUALITY_VOTERS)].to_numpy(), counts)
    toxic = estimate_posteriors(patterns[list(TOXICITY_VOTERS)].to_numpy(), counts)
    posterior = {tuple(p): pair for p, pair in zip(patterns[voters].to_numpy().tolist(), zip(low, toxic), strict=True)}

    has_label = (F.col("reviewed_quality") >= 0) | (F.col("reviewed_toxic") >= 0)
    labelled = int(counts[(patterns[["reviewed_quality", "reviewed_toxic"]] >= 0).any(axis=1)].sum())
    pool, available = (votes.where(has_label), labelled) if labelled else (votes, int(counts.sum()))
    share = min(1.0, sample_documents / max(1, available))
    in_sample = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)
    chosen = pool.where(in_sample & F.col("id").isNotNull()).dropDuplicates(["id"])
    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = source.join(F.broadcast(chosen), "id").select("text", *voters)  # bounded by sample_documents

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [TextFacts.of(t or b"").features().tobytes() for t in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *batch.columns[1:]], names=["f", *voters])

    schema = rows.withColumnRenamed("text", "f").withColumn("f", F.lit(b"")).schema
    sample = rows.mapInArrow(describe, schema).collect()
    features = [np.frombuffer(r["f"], np.int32) for r in sample]
    target = np.array([posterior[tuple(r)[1:]] for r in sample]).reshape(-1, 2)
    return QualityModel(train_linear(features, target[:, 0]), train_linear(features, target[:, 1]))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with a last column, a struct of ``low_quality`` and ``toxic``
    (0 to 1).  A null text is judged as the empty one."""
    name = fresh_name(docs.columns, "judgement")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            judged = np.array([shared.value.judge(t or b"") for t in texts]).reshape(-1, 2)
            column = pa.StructArray.from_arrays([pa.array(judged[:, 0]), pa.array(judged[:, 1])], ["low_quality", "toxic"])
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return docs.mapInArrow(judge, appended_schema(docs.schema, [(name, "struct<low_quality:double,toxic:double>")]))


def keep_good(docs: DataFrame, labels: DataFrame | None = None, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` without those judged more likely bad than good or toxic than
    not.  Columns and the remaining rows stay as they are."""
    judged = score(docs, fit(docs, labels, text, id), text)
    verdict = F.col(judged.columns[-1])
    return judged.where((verdict["low_quality"] < 0.5) & (verdict["toxic"] < 0.5)).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity of every document in ``documents``, learnt from
    heuristics and the reviewers' ``labels``; ``kept`` says whether a training
    corpus should have it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = score(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return judged.select("doc_id", "judgement.*").withColumn(
        "kept", (F.col("low_quality") < 0.5) & (F.col("toxic") < 0.5)
    )
