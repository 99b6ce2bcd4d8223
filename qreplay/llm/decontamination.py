"""Find and remove benchmark passages in training documents.

Each shard of documents gets an FM-index over its words, and every window of
the benchmark texts is looked up in it by backward search.  Occurrences are
located, widened to their words and merged into spans that can be cut out.

Only words that some benchmark window has can be part of an occurrence.  Other
words, and stretches of known words shorter than the shortest window, are
therefore left out of the index; this loses no occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.llm.common import appended_schema, fresh_name, read_table, stage
from qreplay.llm.fm_index import FMIndex

# A word: letters and digits; every character beyond ASCII counts as a letter.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The same on UTF-8 bytes: A-Z become lower case, what separates words a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_FOLD).split()


@dataclass
class PhraseSet:
    """The distinct windows of some benchmark texts, over numbered words."""

    numbers: dict[bytes, int]
    windows: np.ndarray  # a window in each row, padded with 0 on the left
    lengths: np.ndarray
    owners: list[tuple[int, ...]]  # for each window, indexes into items
    items: list[str]

    @classmethod
    def of(cls, texts: list[tuple[str, str]], window: int) -> PhraseSet:
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        items = sorted({item for item, _ in texts})
        place = {item: i for i, item in enumerate(items)}
        for item, text in texts:
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text.encode())]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(place[item])
        padded = np.zeros((len(owners), window), np.int64)
        for row, ids in enumerate(owners):
            padded[row, window - len(ids) :] = ids
        lengths = np.fromiter(map(len, owners), np.int64, len(owners))
        return cls(numbers, padded, lengths, [tuple(sorted(o)) for o in owners.values()], items)


def _occurrences(words: np.ndarray, places: np.ndarray, phrases: PhraseSet) -> tuple[np.ndarray, np.ndarray]:
    """(window, index into ``words``) of every occurrence.  ``places`` are the
    words' places in the shard; a gap between them breaks a phrase."""
    gaps = np.flatnonzero(np.diff(places) != 1) + 1
    slots = np.arange(len(words)) + 1 + np.searchsorted(gaps, np.arange(len(words)), side="right")
    symbols = np.zeros(slots[-1] + 2, np.int64)
    symbols[slots] = words
    index = FMIndex(symbols, len(phrases.numbers) + 1)
    low, high = index.search(phrases.windows)
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    return window, np.searchsorted(slots, index.locate(rows))


def _search_shard(texts: list[bytes | None], phrases: PhraseSet, shard_words: int):
    """For each text its word count, hit words (sorted) and items."""
    per_text = [words_of(t) if t else [] for t in texts]
    sizes = np.fromiter(map(len, per_text), np.int64, len(per_text))
    starts = np.cumsum(sizes) - sizes + np.arange(len(sizes))  # one free place between texts
    kept_words, kept_places = [], []
    shortest = int(phrases.lengths.min()) if len(phrases.lengths) else 0
    for words, start in zip(per_text, starts, strict=True):
        if not shortest or len(words) < shortest:
            continue
        ids = np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids > 0, [False])).view(np.int8)))
        begin, end = edges[::2], edges[1::2]
        for b, e in zip(begin[end - begin >= shortest], end[end - begin >= shortest], strict=True):
            kept_words.append(ids[b:e])
            kept_places.append(np.arange(start + b, start + e))
    hits: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)
    items: list[set[int]] = [set() for _ in texts]
    if not kept_words:
        return sizes, hits, items
    words, places = np.concatenate(kept_words), np.concatenate(kept_places)
    covered = np.zeros(len(words) + 1, np.int64)
    longest = phrases.windows.shape[1]
    for cut in range(0, len(words), shard_words):
        piece = slice(cut, cut + shard_words + longest - 1)  # the overlap holds windows across the cut
        window, at = _occurrences(words[piece], places[piece], phrases)
        at += cut
        np.add.at(covered, at, 1)
        np.add.at(covered, at + phrases.lengths[window], -1)
        text = np.searchsorted(starts, places[at], side="right") - 1
        for t, w in np.unique(np.stack((text, window), axis=1), axis=0).tolist():
            items[t].update(phrases.owners[w])
    hit = places[np.cumsum(covered[:-1]) > 0]
    text = np.searchsorted(starts, hit, side="right") - 1
    for t in np.unique(text):
        hits[t] = hit[text == t] - starts[t]
    return sizes, hits, items


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Merged character spans of runs of hit words."""
    at = [m.span() for m in WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) != 1) + 1)
    return [{"start": at[r[0]][0], "end": at[r[-1]][1]} for r in runs]


def _phrase_blocks(benchmark: DataFrame, text: str, id: str, window: int, block_chars: int) -> Iterator[PhraseSet]:
    """The benchmark in blocks whose texts stay below ``block_chars``, or of
    one text."""
    rows = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(id).cast("string"), F.lit("")), F.col(text).cast("string")
    )
    block, size = [], 0
    for item, body in rows.toLocalIterator():
        if block and size + len(body) > block_chars:
            yield PhraseSet.of(block, window)
            block, size = [], 0
        block.append((item, body))
        size += len(body)
    yield PhraseSet.of(block, window)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    benchmark_id: str = "item_id",
    benchmark_text: str = "text",
    shard_words: int = 1 << 20,
    block_chars: int = 1 << 25,
) -> DataFrame:
    """``docs`` with a struct column ``contamination``.

    Its fields: ``words`` (in the document), ``hit`` (words inside an
    occurrence of a window of ``window`` consecutive benchmark words),
    ``items`` (ids, as text, of the benchmark rows with occurring windows) and
    ``spans`` (merged character spans, end exclusive, of the hit words).  A
    benchmark text with fewer words is one window; one without words, or a null
    one, is none.  Repeated benchmark ids count once, and null ids as "".  A
    null or empty document has no words.  If ``docs`` already has a column
    of that name, the new one gets leading underscores and is the last column.

    The benchmark is broadcast in blocks of ``block_chars`` characters, each
    block with a pass of its own, so its size does not bound memory.
    """
    name = fresh_name(docs.columns, "contamination")
    added = "struct<words:bigint,hit:array<bigint>,items:array<string>,spans:array<struct<start:int,end:int>>>"
    found: DataFrame | None = None
    passes: list[str] = []
    for phrases in _phrase_blocks(benchmark, benchmark_text, benchmark_id, window, block_chars):
        source = docs if found is None else stage(found, "searched-documents")
        passes.append(fresh_name(source.columns, name))
        found = _search(source, phrases, text, passes[-1], added, shard_words)
    merged = _merge_passes([F.col(p) for p in passes])
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], merged.alias(name))


def _search(docs: DataFrame, phrases: PhraseSet, text: str, name: str, added: str, shard_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    at = docs.columns.index(text)
    schema = appended_schema(docs.schema, [(name, added)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        column_type = pa.struct(
            [
                ("words", pa.int64()), ("hit", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ]
        )
        for batch in batches:
            texts = batch.column(at)
            sizes, hits, items = _search_shard(texts.cast(pa.binary()).to_pylist(), known, shard_words)
            rows = [
                {
                    "words": n, "hit": hit, "items": sorted(known.items[i] for i in found),
                    "spans": _spans(texts[k].as_py(), hit) if len(hit) else [],
                }
                for k, (n, hit, found) in enumerate(zip(sizes.tolist(), hits, items, strict=True))
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, column_type)], names=[*batch.schema.names, name]
            )

    return docs.mapInArrow(search, schema)


def _merge_passes(passes: list[Column]) -> Column:
    """One struct from those of the passes over the benchmark's blocks."""

    def all_of(field: str) -> Column:
        return F.flatten(F.array(*[p[field] for p in passes])) if len(passes) > 1 else passes[0][field]

    hit, spans, items = all_of("hit"), all_of("spans"), all_of("items")
    if len(passes) > 1:
        hit, items, spans = F.array_distinct(hit), F.array_sort(F.array_distinct(items)), merge_spans(spans)
    return F.struct(
        passes[0]["words"].alias("words"), F.size(hit).cast("long").alias("hit"),
        items.alias("items"), spans.alias("spans"),
    )


def merge_spans(spans: Column) -> Column:
    """Overlapping or touching (start, end) spans joined, in order."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with the characters of the sorted, disjoint ``spans`` cut out."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda start, end: F.substring(text, start + 1, end - start))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    Other columns and clean texts stay as they are.  Options are those of
    :func:`find_contamination`.
    """
    found = find_contamination(docs, benchmark, text=text, **options)
    spans = F.col(found.columns[-1])["spans"]
    return found.select(
        *[without_spans(F.col(text), spans).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in ``documents``: for each document how many of its
    words lie in windows of 10 ``benchmark`` words, and which items they are
    from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id",
        F.col("words").alias("n_words"),
        F.col("hit").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hit") > 0).alias("contaminated"),
        "spans",
    )
