"""Score texts with a language model learnt from the corpus.

The texts are laid into chunks, one row each.  Every chunk lists its distinct
words, pairs and triples of words once.  Their counts over the whole corpus are
added up in parts and handed back to the chunks that need them, so no task holds
them all.  The predictors that weigh this evidence learn in every chunk, and what
they learnt is summed before any text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.llm.common import id_hash_mod, read_table, stage
from qreplay.llm.token_model import LEVELS, WORD, Sequences, TokenModel, numbered

CHUNK_BYTES = 8 << 20
END = b"\n"  # closes a text; no word contains it
LEARNT = "mixer int, number long, first double, second double"


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words of a text, in lower case and with the space that ends them, then
    the end mark."""
    return [*(text or b"").lower().split(), END]


def adapted_score(tokens: np.ndarray, cost: np.ndarray) -> float:
    """log10 of a text's probability when the model adapts to it.

    ``cost`` holds the model's log10 probability of each token.  Variants blend
    in, by 0, 10, 50 and 90 %, how often the token stood earlier in the text.
    Starting from equal trust and updating it token by token amounts to the
    mean of the variants' probabilities of the whole text.
    """
    order = np.argsort(tokens, kind="stable")
    place = np.arange(len(tokens))
    first = np.concatenate(([True], np.diff(tokens[order]) != 0))
    seen = np.empty(len(tokens))
    seen[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    recent, model = seen / np.maximum(place, 1), 10.0**cost
    recent[0] = model[0]
    totals = np.array([cost.sum(), *(np.log10((1 - b) * model + b * recent).sum() for b in (0.1, 0.5, 0.9))])
    return float(totals.max() + np.log10(np.mean(10.0 ** (totals - totals.max()))))


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their value, after the number
    of bytes that the largest needs."""
    width = max(int(values.max(initial=0)).bit_length() + 7 >> 3, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _whole(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : packed[0]] = planes.T
    return values.view("<u8").ravel()


def _chunks(docs: DataFrame, id: str, text: str, train: Column) -> DataFrame:
    """About ``CHUNK_BYTES`` of texts in each row: ``chunk`` (a number), ``ids``,
    ``trains``, the ``sizes`` of the texts in tokens, and the compressed ``tokens``
    with the number of the one ``at`` each place.  A row is never split, so all
    that belongs to a chunk stays together."""
    source = docs.select(F.col(id).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).cast("binary").alias("text"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, waiting = TaskContext.get().partitionId() << 32, 0, []

        def row() -> pa.RecordBatch:
            part = pa.Table.from_batches(waiting).combine_chunks()
            tokens, at, sizes = numbered(map(tokens_of, part["text"].to_pylist()))
            columns = {
                "chunk": pa.array([number], pa.int64()), "tokens": pa.array([zstandard.compress(b" ".join(tokens))], pa.binary()),
                "at": pa.array([_pack(at)], pa.binary()), "sizes": pa.array([sizes], pa.list_(pa.int64())),
            }
            for name in ("id", "train"):
                values = part[name].combine_chunks()
                columns[f"{name}s"] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, before + CHUNK_BYTES - size)) + 1, batch.num_rows)
                waiting.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - before)
                start = stop
                if size >= CHUNK_BYTES:
                    yield row()
                    number, size, waiting = number + 1, 0, []
        if waiting:
            yield row()

    kind = dict(source.dtypes)["id"]
    return stage(source.mapInArrow(fill, f"chunk long, tokens binary, at binary, sizes array<long>, ids array<{kind}>, trains array<boolean>"), "text-chunks")


def _sequences(row: dict, bits: int) -> tuple[Sequences, np.ndarray]:
    """The sequences of a chunk's texts, and which places are for training."""
    tokens = zstandard.decompress(row["tokens"]).split(b" ")
    found = Sequences.numbered(tokens, _whole(row["at"]).astype(np.int32), np.asarray(row["sizes"]), bits)
    return found, np.repeat(np.asarray(row["trains"], bool), row["sizes"])


def hash_bits(chunks: int) -> int:
    """Bits for the hashes of pairs and triples.  They grow with the corpus, so
    that at any size about one unseen sequence in 4,000 is taken for a seen one."""
    return min(33 + chunks.bit_length(), 56)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def _counted(chunks: DataFrame, number: int) -> DataFrame:
    """For each chunk, how often training texts have each of its sequences.

    A chunk lists its distinct sequences, split by ``level`` and by ranges of
    their hashes (``part``).  Each part is added up over all chunks, and every
    chunk gets the sums of what it listed, in the order of its list.  ``n`` and
    ``distinct`` add up to the totals of a level.
    """
    parts, bits = number + 1, hash_bits(number)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found, trained = _sequences(row, bits)
            for level, (keys, counts) in enumerate(zip(found.keys, found.counts(trained), strict=True)):
                part = ((keys >> np.uint64(found.bits[level] - 32)) * np.uint64(parts)) >> np.uint64(32)
                ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                spans = [(p, slice(*ends[p : p + 2])) for p in range(parts) if ends[p] < ends[p + 1]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "chunk": pa.array([row["chunk"]] * len(spans), pa.int64()),
                        "level": pa.array([level] * len(spans), pa.int32()),
                        "part": pa.array([p for p, _ in spans], pa.int32()),
                        "keys": pa.array([_pack(np.diff(keys[s], prepend=np.uint64(0))) for _, s in spans], pa.binary()),
                        "counts": pa.array([_pack(counts[s]) for _, s in spans], pa.binary()),
                    }
                )

    def add(lists: pa.Table) -> pa.Table:
        keys = [np.cumsum(_whole(k), dtype=np.uint64) for k in lists["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, np.concatenate([_whole(c) for c in lists["counts"].to_pylist()])).astype(np.int64)
        once = np.zeros((2, lists.num_rows), np.int64)
        once[:, 0] = sums.sum(), np.count_nonzero(sums)
        return pa.table(
            {
                **{name: lists[name] for name in ("chunk", "level", "part")},
                "counts": pa.array([_pack(c) for c in np.split(sums[place], ends)], pa.binary()),
                "n": once[0], "distinct": once[1],
            }
        )

    lists = chunks.drop("ids").mapInArrow(
        listed, "chunk long, level int, part int, keys binary, counts binary"
    )
    schema = "chunk long, level int, part int, counts binary, n long, distinct long"
    return stage(lists.groupBy("level", "part").applyInArrow(add, schema), "sequence-counts")


def _counts_of(row: dict) -> list[np.ndarray]:
    """A chunk's counts for each level, in the order of its sequences."""
    levels: list[list[np.ndarray]] = [[] for _ in range(LEVELS)]
    for found in sorted(row["counted"], key=lambda c: (c["level"], c["part"])):
        levels[found["level"]].append(_whole(found["counts"]).astype(np.int64))
    return [np.concatenate(level) for level in levels]


def _learnt(counted: DataFrame, bits: int, total: int, documents: int) -> TokenModel:
    """The predictors after all training texts.  What they learn has a fixed
    size, about 20 MB; only the counts of words grow with the corpus."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TokenModel()
        for row in _rows(batches):
            texts, trained = _sequences(row, bits)
            model.learn(texts, _counts_of(row), total, documents, trained)
        for mixer, part in enumerate((model.found, model.letters)):
            numbers, pairs = part.parts()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(numbers), mixer, np.int32)), pa.array(numbers), *map(pa.array, pairs.T.copy())],
                names=["mixer", "number", "first", "second"],
            )

    sums = counted.drop("ids").mapInArrow(learn, LEARNT).groupBy("mixer", "number").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    found, model = sums.toArrow(), TokenModel()
    for mixer, part in enumerate((model.found, model.letters)):
        rows = found.filter(pc.equal(found["mixer"], mixer))
        part.load(rows["number"].to_numpy(), np.stack((rows["first"].to_numpy(), rows["second"].to_numpy()), 1))
    return model


def score_texts(docs: DataFrame, train: Column, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Log-probabilities of all texts under models of the rows where ``train``
    holds.

    Returns for each row: ``id``; ``train``; ``n_tokens`` (words and one end
    mark); ``n_known`` (tokens that training texts have); ``train_tokens``;
    ``base_score``, log10 of the text's probability from token counts with 0.1
    added; ``score``, the same from the mixing model, which predicts each token
    from those before it and adapts to the text; and ``bits_per_byte`` of
    ``score``.  Null texts count as empty: one end mark.  Without training rows
    nothing is known and the mixing model gives every byte the same chance.  An
    empty table gives an empty result.
    """
    chunks = _chunks(docs, id, text, train)
    number = chunks.count()
    counts, bits = _counted(chunks, number), hash_bits(number)
    totals = counts.where(F.col("level") == WORD).agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).first()
    total, distinct = totals["n"] or 0, totals["distinct"] or 0
    documents = chunks.agg(F.sum(F.size(F.filter("trains", lambda t: t)))).first()[0] or 0
    by_chunk = counts.groupBy("chunk").agg(F.collect_list(F.struct("level", "part", "counts")).alias("counted"))
    counted = stage(chunks.join(by_chunk, "chunk"), "counted-chunks")
    model = docs.sparkSession.sparkContext.broadcast(_learnt(counted, bits, total, documents))
    kind = docs.select(F.col(id).alias("id")).dtypes[0][1]
    schema = f"id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(_rows([batch.drop_columns(["ids"])])):
                texts, _ = _sequences(row, bits)
                sums = _counts_of(row)
                known = sums[WORD][texts.place[WORD]]
                base = np.log10((known + 0.1) / (total + 0.1 * (distinct + 1)))
                cost = model.value.costs(texts, sums, total, documents)
                sizes = np.fromiter(map(len, texts.tokens), np.int64, len(texts.tokens))
                starts = np.flatnonzero(texts.first)
                scores = [adapted_score(*pair) for pair in zip(np.split(texts.at, starts[1:]), np.split(cost, starts[1:]))]
                tokens = np.diff(starts, append=len(cost))
                letters = np.add.reduceat(sizes[texts.at], starts) + tokens - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["ids"][i].values, "train": batch["trains"][i].values, "n_tokens": tokens,
                        "n_known": np.add.reduceat(known > 0, starts, dtype=np.int64), "train_tokens": np.full(len(tokens), total, np.int64),
                        "base_score": np.add.reduceat(base, starts), "score": np.array(scores),
                        "bits_per_byte": -np.array(scores) / np.log10(2) / letters,
                    }
                )

    return counted.mapInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every text in ``documents``, learnt from nine tenths
    of them; ``held_out`` marks the rest, chosen by a hash of the id."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, id_hash_mod(F.col("doc_id"), 10) != 0)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score", "bits_per_byte",
    )
