"""Pack tokenised documents into fixed-length training sequences.

Concatenate and cut: the token streams of all documents are laid end to end
and cut every ``length`` tokens, so only the very last sequence is short.  Two
passes do this without ordering anything globally.  The first tokenises, and
gives each document its offset within its partition.  The partition totals, one
row each, are then summed to global offsets, from which the second pass cuts
every document on its own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qreplay.llm.common import appended_schema, read_table, stage

# The byte-level BPE split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 500_000
END_ID = 0
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
LONG_RUN = 50_000
_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_LONG_BLANK = re.compile(rf"\s{{{LONG_RUN}}}")


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    ``vocabulary`` is a path without its ending: ``.tiktoken`` has the ranks, and
    ``.json`` the same vocabulary for the slower library that also takes white
    space of any length.  A space after a visible character always starts a new token, so such a
    text's ids are those of its words joined, and frequent words are looked up
    instead of encoded again.  The memory is emptied at ``CACHED_WORDS`` words.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        self.vocabulary = vocabulary
        with open(f"{vocabulary}.tiktoken", "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    @cached_property
    def patient(self):
        """The slower library, loaded only where it is needed."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(f"{self.vocabulary}.json")

    def ids(self, text: str) -> bytes:
        if len(text) >= LONG_RUN and _LONG_BLANK.search(text):
            return np.asarray(self.patient.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return np.asarray(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if SPECIAL in text:
            return np.asarray([SPECIAL_ID], dtype="<u4").tobytes().join(map(self.encode, text.split(SPECIAL)))
        if text[:1] == " " or _BLANK_BEFORE_SPACE.search(text):
            return self.ids(text)
        first, *words = text.split(" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for i, part in enumerate(parts):
                if part is None:
                    word = words[i]
                    parts[i] = self.known[word] = self.known.get(word) or self.ids(f" {word}")
        return self.ids(first) + b"".join(parts)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(vocabulary)


def tokenize(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with its tokens, staged.

    Adds ``ids`` (token ids and a closing 0, little-endian unsigned 32-bit),
    ``tokens`` (how many), ``part`` (partition) and ``before`` (tokens of the
    partition's earlier rows).  A null text counts as empty: one closing token.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.col(text).alias("ids"))
    end = np.asarray([END_ID], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [(encoder.encode(t.as_py()) if t.is_valid else b"") + end for t in batch.column(batch.num_columns - 1)]
            tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ends = before + np.cumsum(tokens)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array(ids, pa.binary()),
                    pa.array(tokens),
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(ends - tokens),
                ],
                names=[*batch.schema.names[:-1], "ids", "tokens", "part", "before"],
            )
            before = int(ends[-1]) if len(ids) else before
        encoder.known.clear()  # the worker lives on for other tasks

    without = kept.drop("ids").schema
    added = [("ids", "binary"), ("tokens", "bigint"), ("part", "int"), ("before", "bigint")]
    return stage(kept.mapInArrow(encode, appended_schema(without, added)), "document-tokens")


def pack(docs: DataFrame, vocabulary: str, length: int = 1024, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Cut the documents' tokens into sequences of ``length``.

    Returns one row for each piece of a document: ``id``, ``start`` (its
    document's tokens before it), ``length``, ``ids`` (binary, as in
    :func:`tokenize`), ``doc_tokens``, ``sequence_id``, ``offset`` (place in
    the sequence) and ``cut`` (the document goes on in the next sequence).  The
    pieces of a sequence fill it without gaps; only the last sequence can be
    short, and :func:`sequences` pads it.  A null or empty text yields its
    closing token, and white space may be of any length.  Rows may share an id or
    lack one: each is packed for itself.  An empty table gives an empty result.
    """
    tokens = tokenize(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), vocabulary)
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One small row for each partition; the ids themselves stay where they are.
    placed = tokens.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))

    def piece(sequence: Column) -> Column:
        start = F.greatest(sequence * length - F.col("first"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("first"), F.col("tokens"))
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"), ids.alias("ids"), F.col("tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"), ((F.col("first") + start) % length).alias("offset"),
            (end < F.col("tokens")).alias("cut"),
        )

    touched = F.sequence(
        F.floor(F.col("first") / length).cast("long"),
        F.floor((F.col("first") + F.col("tokens") - 1) / length).cast("long"),
    )
    return placed.select("id", F.explode(F.transform(touched, piece)).alias("piece")).select("id", "piece.*")


def sequences(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Whole sequences from :func:`pack`'s pieces: ``sequence_id``, ``ids``
    padded with 0 to ``length`` tokens (but for a number of tokens that is a
    power of two), ``tokens`` before padding, and the ``doc_ids`` in order."""
    joined = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids", "id"))).alias("p"))
    hexed = F.array_join(F.transform("p", lambda x: F.hex(x["ids"])), "")
    tokens = (F.length(hexed) / 8).cast("int")
    width = F.when(F.bit_count(tokens) == 1, tokens).otherwise(length) * 8
    return joined.select(
        "sequence_id",
        F.unhex(F.rpad(hexed, width, F.lit("0"))).alias("ids"),
        tokens.alias("tokens"),
        F.col("p.id").alias("doc_ids"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1024 tokens: one row for each
    piece with a checksum of its ids.  The vocabulary comes from the folder that
    the TOKENIZER_DIR environment variable names."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "cut",
    )
