"""Phrases whose words belong together, by best-first growth.

Phrases grow word by word, and each length is one pass over the texts.  How
often a phrase occurs limits the score of all that it can grow into.  So only the
most promising pairs are extended: the frontier.  Once a language has enough
surviving phrases above every score that is still possible elsewhere, its result
is settled; for the other languages the frontier widens.

Tasks learn which phrases to extend from bit tables of a fixed size.  A wrongly
marked phrase only costs time, since all counts are exact.  A word of a language is
known by a 64-bit hash of both until the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qreplay.llm.bag_minhash import mix
from qreplay.llm.common import read_table, stage

CHUNK_BYTES = 16 << 20
TABLE_BITS = 27
STOPS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(STOPS + b"\t", b"." * len(STOPS) + b" ")
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of many texts of one language, in lower case, with ``.``
    wherever a phrase must end.  Very long texts are cut at such a place."""
    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            data = text.encode().translate(_FOLD).lower()
            while data:
                end = len(data)
                if end > CHUNK_BYTES:
                    end = data.rfind(b".", 0, CHUNK_BYTES) + 1 or data.find(b".", CHUNK_BYTES) + 1 or end
                waiting[lang].append(data[:end])
                data, size = data[end:], size + end
                if size >= CHUNK_BYTES:
                    yield from ((lang, b".".join(texts).replace(b".", b" . ").split()) for lang, texts in waiting.items())
                    waiting.clear()
                    size = 0
    yield from ((lang, b".".join(texts).replace(b".", b" . ").split()) for lang, texts in waiting.items())


def _slots(words: list[np.ndarray]) -> np.ndarray:
    """Each phrase's place in a bit table."""
    joined = reduce(lambda left, right: mix(left * _STEP + right), words)
    return (joined >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _marked(table: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    slots = _slots(words)
    return (table[slots >> 6] >> (slots & 63) & 1).astype(bool)


def bit_table(phrases: DataFrame) -> Broadcast:
    """Marks for phrases, given by the hashes of their words: 16 MB in all."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots([column.to_numpy().view(np.uint64) for column in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array(slots >> 6), pa.array(np.int64(1) << (slots & 63))], names=["block", "bits"])

    blocks = phrases.mapInArrow(mark, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(2 ** (TABLE_BITS - 6), np.int64)
    table[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(table)


def count_phrases(
    docs: DataFrame, length: int, frequent: Broadcast | None = None, frontier: Broadcast | None = None
) -> DataFrame:
    """How often phrases of ``length`` words occur in ``docs`` (``lang``, ``text``).

    Returns the hashes of the words, ``w1``, ``w2`` and so on, and ``n``; single
    words come with ``lang`` and ``word``.  Of the two parts of a phrase that are
    one word shorter, ``frequent`` must mark both and ``frontier`` at least one.
    """
    names = [f"w{i + 1}" for i in range(length)]
    labels = ["lang", "word"] if length == 1 else []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in _chunks(batches):
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            stop = numbers[b"."]
            at = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
            words, seed = list(numbers), xxhash.xxh3_64_intdigest(lang.encode())
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
            starts = np.arange(max(len(at) - length + 1, 0))
            for i in range(length):
                starts = starts[at[starts + i] != stop]
            if frequent:
                for i in (0, 1):
                    starts = starts[_marked(frequent.value, [hashes[at[starts + i + j]] for j in range(length - 1)])]
            if frontier:
                head, tail = (_marked(frontier.value, [hashes[at[starts + i + j]] for j in range(length - 1)]) for i in (0, 1))
                starts = starts[head | tail]
            phrase, kinds = at[starts], len(words)
            for i in range(1, length):
                if kinds * len(words) >= 2**63:
                    seen, phrase = np.unique(phrase, return_inverse=True)
                    kinds = len(seen)
                phrase, kinds = phrase * len(words) + at[starts + i], kinds * len(words)
            _, first, n = np.unique(phrase, return_index=True, return_counts=True)
            first = starts[first]
            columns = [pa.array(hashes[at[first + i]].view(np.int64)) for i in range(length)]
            if labels:
                columns += [pa.array([lang] * len(first), pa.string()), pa.array([words[i] for i in at[first]], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], names=[*names, *labels, "n"])

    schema = [*(f"{name} long" for name in names), *(f"{label} string" for label in labels), "n long"]
    counted = docs.select("lang", "text").mapInArrow(count, ", ".join(schema))
    return counted.groupBy(*names, *labels).agg(F.sum("n").alias("n"))


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a^2 / (left right)) without rounding."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    pair = F.struct((F.lit(1_000_000).cast("decimal(7,0)") * a * a).alias("x"), (left * right).alias("y"))
    return F.call_function("div", pair["x"], pair["y"])


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    left = words.select("w1", "lang", F.col("n").alias("l"))
    right = words.select(F.col("w1").alias("w2"), F.col("n").alias("r"))
    joined = pairs.withColumnRenamed("n", "a").join(left, "w1").join(right, "w2")
    # All that starts with a pair occurs at most as often, and its other parts at least so.
    limit = cut_score(F.col("a"), F.col("a"), F.col("l"))
    return joined.select("lang", "w1", "w2", "a", "l", "r", cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), limit.alias("limit"))


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Three words with their lowest-scoring cut, the earlier one in a tie."""
    head = pairs.select("lang", "w1", "w2", F.col("a").alias("a12"), F.col("l").alias("n1"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a23"), F.col("r").alias("n3"))
    joined = triples.withColumnRenamed("n", "a").join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])
    cuts = [(1, "n1", "a23"), (2, "a12", "n3")]
    lowest = F.least(*[
        F.struct(cut_score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
        for k, l, r in cuts
    ])
    return joined.withColumn("cut", lowest).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")


def _survivors(pairs: DataFrame, triples: DataFrame, least: DataFrame, share: int) -> DataFrame:
    """Phrases that reach their language's ``least`` score, without pairs that
    mostly occur within one longer phrase."""
    longest = (
        triples.select(F.explode(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))).alias("p"))
        .groupBy("p.w1", "p.w2").agg(F.max("p.a").alias("within"))
    )
    alone = (
        pairs.join(least, "lang").where("score >= least").join(longest, ["w1", "w2"], "left")
        .where(F.col("within").isNull() | (F.col("within") * 100 < F.col("a") * share))
    )
    columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
    return (
        alone.withColumn("w3", F.lit(None).cast("long")).select(columns)
        .unionAll(triples.join(least, "lang").where("score >= least").select(columns))
    )


def collocations(
    docs: DataFrame, top: int = 2000, min_count: int = 10, share: int = 50, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases of two or three words.

    The score of a phrase with count a is floor(1000000 a^2 / (l r)) for the cut
    into two parts, with counts l and r, that makes it lowest.  Phrases occur at
    least ``min_count`` times, within text between any of ``.,;:!?`` and line
    ends.  A pair is left out if a phrase of three words contains it and occurs
    at least ``share`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``, by falling score and count, then in byte
    order.  A null language is ``und``, and a null text is empty.  Languages
    without such phrases, and empty tables, give no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = stage(count_phrases(rows, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.where(F.col("n") >= min_count)
    frequent = bit_table(known.select("w1"))
    pairs = stage(_scored_pairs(count_phrases(rows, 2, frequent).where(F.col("n") >= min_count), known), "pairs")
    frequent.destroy()
    frequent = bit_table(pairs.select("w1", "w2"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found, open_pairs, width = None, pairs, 2 * top
    while True:
        edge = open_pairs.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= width)
        least = stage(
            edge.groupBy("lang").agg(F.when(F.count("*") == width, F.min("score")).otherwise(0).alias("least")), "least-scores"
        )
        grow = open_pairs.join(least, "lang").where("score >= least or limit >= least")
        frontier = bit_table(grow.select("w1", "w2"))
        triples = count_phrases(rows, 3, frequent, frontier).where(F.col("n") >= min_count)
        triples = stage(_scored_triples(triples, pairs), "triples")
        # Equal scores and counts at the end all stay until their phrases are compared.
        best = _survivors(open_pairs, triples, least, share).withColumn("place", F.rank().over(best_first))
        best = stage(best.where(F.col("place") <= top), "best-phrases")
        settled = (
            least.join(best.groupBy("lang").agg(F.count("*").alias("count")), "lang", "left")
            .where((F.col("least") == 0) | (F.col("count") >= top)).select("lang")
        )
        done = best.join(settled, "lang", "left_semi")
        found = done if found is None else found.unionAll(done)
        frontier.destroy()
        open_pairs = open_pairs.join(settled, "lang", "left_anti")
        if open_pairs.isEmpty():
            break
        width *= 8
    frequent.destroy()
    for i in (1, 2, 3):
        found = found.join(known.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    phrase = F.concat_ws(" ", "word1", "word2", "word3")
    last = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        found.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(last).cast("long")).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language in ``documents`` whose words belong
    together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
