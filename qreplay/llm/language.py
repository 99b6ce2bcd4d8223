"""Language identification by compression.

A text compresses best with a dictionary in its own language.  For every
language, ordinary sample text forms a raw-content zstandard dictionary; a text
is encoded block by block with each of them, and the smallest total wins.  A
narrow win over the second language is marked as not confident.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qreplay.llm.common import appended_schema, fresh_name, id_hash_mod, read_table

UNDETERMINED = "und"
BLOCK_BYTES = 4096


@dataclass
class LanguageModel:
    """Sample text of each language, which serves as its dictionary."""

    samples: dict[str, bytes]
    _compressors: list[zstandard.ZstdCompressor] = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {"samples": self.samples, "_compressors": []}

    @property
    def languages(self) -> list[str]:
        return sorted(self.samples)

    def sizes(self, text: str) -> np.ndarray:
        """Encoded bytes of the whole ``text`` for each language."""
        if not self._compressors:
            self._compressors = [_compressor(self.samples[name]) for name in self.languages]
        data = text.lower().encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self._compressors], float)

    def judge(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """Language, score (0 to 1) and whether the win is clear.

        The score is the winner's share when each saved 1% of the size makes a
        language e times as likely."""
        if not text or not self.samples or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        sizes = self.sizes(text)
        order = np.argsort(sizes, kind="stable")
        behind = (sizes - sizes[order[0]]) / sizes[order[0]]
        clear = len(order) == 1 or behind[order[1]] >= margin
        return self.languages[order[0]], float(1 / np.exp(-100 * behind).sum()), bool(clear)


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    # Matches of four bytes suit syllables and short words; no frame overhead.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=4,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


def fit(
    docs: DataFrame, text: str = "text", lang: str = "lang", documents: int = 128, characters: int = 512
) -> LanguageModel:
    """Dictionaries from a bounded sample of labelled rows.

    Each language gives ``characters`` of ``documents`` of its texts, those with
    the smallest hashes, of at least that length where it has enough.  They
    begin anywhere in the text, at a place chosen by its hash, since texts often
    open with the same lines.  Null texts and languages are left out, and copies count once.
    """
    start = F.pmod(F.xxhash64(F.col(text)), F.greatest(F.length(F.col(text)) - characters, F.lit(0)) + 1) + 1
    snippet = F.substring(F.col(text), start.cast("int"), characters)
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), snippet.alias("snippet"),
        (F.length(snippet) < characters).alias("short"), F.xxhash64(snippet).alias("order"),
    )
    # One hash is one snippet, so ranks pass over copies; ranking first keeps
    # only a few rows of each task for the exchange.
    by_hash = Window.partitionBy("lang").orderBy("short", "order")
    chosen = rows.withColumn("place", F.dense_rank().over(by_hash)).where(F.col("place") <= documents)
    samples: dict[str, list[str]] = {}
    for row in chosen.select("lang", "place", "snippet").distinct().orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(row["snippet"].lower())
    return LanguageModel({name: "\n".join(texts).encode() for name, texts in samples.items()})


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", margin: float = 0.01) -> DataFrame:
    """``docs`` with a last column, a struct of ``lang``, ``score`` (0 to 1) and
    ``confident``.

    A text that is null, or has no letter, is "und" with score 0.  Equal sizes
    go to the language that sorts first, and are not confident.  ``confident``
    is false where the runner-up's size is within ``margin`` of the best.
    """
    name = fresh_name(docs.columns, "language")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("confident", pa.bool_())])
        for batch in batches:
            judged = [shared.value.judge(t.as_py(), margin) for t in batch.column(at)]
            column = pa.array([dict(zip(("lang", "score", "confident"), j, strict=True)) for j in judged], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return docs.mapInArrow(judge, appended_schema(docs.schema, [(name, "struct<lang:string,score:double,confident:boolean>")]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text in ``documents``.

    Learns from the labelled documents outside a held-out third, chosen by a
    hash of the id; ``held_out`` marks that third.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_hash_mod(F.col("doc_id"), 3) == 1
    model = fit(docs.where(~held_out))
    judged = identify(docs.select("doc_id", "text"), model)
    return judged.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.confident"
    )
