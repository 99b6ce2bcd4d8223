"""Near-duplicate documents by weighted MinHash, banding and verification.

A document is the multiset of its five-word shingles.  Documents whose
signatures agree in a band share a bucket.  Verified links merge classes, which are
the connected components.  Three steps find the links:

1. In the buckets of a few bands, one member leads and is compared exactly with all
   others.  This already brings most copies together.
2. Buckets of all bands are filled, as far as they hold several classes, and the
   leading class is compared with each other class.
3. Rows of buckets that still hold several classes are joined exactly by their
   rarest shingles, so no two rows that share a bucket stay unlinked if they are similar.

The member that shares most buckets with others leads.  In a group of
edited copies that is the original or a close copy of it: the edits differ more
from each other than from their source.

So the first steps cost one comparison for each member of a bucket, never all
pairs, and no member is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qreplay.llm.bag_minhash import bands, mix, signatures
from qreplay.llm.common import appended_schema, fresh_name, read_table, stage
from qreplay.llm.decontamination import words_of

BANDS, ROWS = 36, 7  # finds 99.98 % of pairs with similarity 0.8
FIRST_BANDS = 6  # finds 98 % of pairs with similarity 0.9
CACHED_WORDS = 500_000
BATCH_SHINGLES = 1 << 19


class WordHashes(dict):
    """64-bit hashes of words, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of every ``size`` consecutive words; of all words where
    there are fewer."""
    words = words_of(text) if text else []
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if not len(ids):
        return ids
    size = min(size, len(ids))
    joined = ids[: len(ids) - size + 1]
    for i in range(1, size):
        joined = mix(joined) + ids[i : len(ids) - size + 1 + i]
    return np.sort(mix(joined))


def _describe(texts: list[bytes | None], size: int) -> tuple[list[bytes], list[np.ndarray], np.ndarray]:
    """For each text a digest of its shingles, numbered shingles and band keys.

    The k-th copy of a shingle gets a hash of its own, so that the overlap of
    two multisets is that of two sets."""
    found = [shingles(t, size) for t in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    flat, owner = np.concatenate(found), np.repeat(np.arange(len(found)), lengths)
    new = np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    weights = np.diff(np.append(starts, len(flat)))
    copy = np.arange(len(flat)) - np.repeat(starts, weights)
    numbered = (mix(flat + copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    times = signatures(flat[starts], weights, owner[starts], len(found), BANDS * ROWS)
    digests = [xxhash.xxh3_128_digest(f.tobytes()) for f in found]
    return digests, np.split(numbered, np.cumsum(lengths)[:-1]), bands(times, ROWS)


def describe(docs: DataFrame, text: str = "text", size: int = 5, keep: Sequence[str] = ()) -> DataFrame:
    """The row numbers ``row_id`` of ``docs`` with shingle features and the columns ``keep``.

    Adds ``digest`` (of the shingles), ``grams`` (32-bit hashes of the numbered
    shingles; by chance, one in a million meets another in a long text) and
    ``bands``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            ends = np.cumsum([len(t or b"") // 4 + 1 for t in texts])
            cuts = np.flatnonzero(np.diff(ends // BATCH_SHINGLES)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                if start == end:
                    continue
                digests, grams, keys = _describe(texts[start:end], size)
                offsets = np.concatenate(([0], np.cumsum([len(g) for g in grams]))).astype(np.int32)
                places = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start), pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(grams)),
                        pa.ListArray.from_arrays(places, keys.reshape(-1)),
                        *[column.slice(start, end - start) for column in batch.columns[2:]],
                    ],
                    names=["row_id", "digest", "grams", "bands", *keep],
                )
        _hashes.clear()  # the worker lives on for other tasks

    source = docs.select("row_id", F.col(text).alias("text"), *keep)
    found = T._parse_datatype_string("row_id long, digest binary, grams array<int>, bands array<long>")
    return source.mapInArrow(run, T.StructType([*found.fields, *[docs.schema[c] for c in keep]]))


def _verified(pairs: DataFrame, features: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose multisets of shingles are similar."""
    grams = features.select("row_id", "grams")
    both = pairs.join(grams.toDF("a", "x"), "a").join(grams.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def _links_by_rare_shingles(members: DataFrame, features: DataFrame, similarity: float) -> DataFrame:
    """All similar pairs of different classes among the rows of ``members``.

    Similar multisets share so many shingles that, in any common order, one is
    among the first ``n - similarity * n + 1`` of each.  Rare shingles come first
    here: a passage that many texts quote makes no pairs of texts that differ
    elsewhere.  The first shingle that a pair shares also bounds, by its places,
    how many can follow.
    """
    rare = stage(_rare_shingles(members, features, similarity), "rare-shingles")
    met = _meetings(rare, similarity)
    possible = F.least(F.col("n") - F.col("place"), F.col("other.n") - F.col("other.place")) + 1
    enough = possible >= similarity / (1 + similarity) * (F.col("n") + F.col("other.n")) - 1e-6
    pairs = met.where((F.col("class_id") != F.col("other.class_id")) & enough)
    ends = F.least("row_id", "other.row_id").alias("a"), F.greatest("row_id", "other.row_id").alias("b")
    return _verified(pairs.select(*ends).distinct(), features, similarity)


def _rare_shingles(members: DataFrame, features: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each row, one of which any similar row has too."""
    rows = members.select("row_id", "class_id", "n").distinct()
    grams = stage(features.join(rows, "row_id", "left_semi").select("row_id", F.explode("grams").alias("gram")), "open-shingles")
    rarity = Window.partitionBy("row_id").orderBy("count", "gram")
    first = grams.join(grams.groupBy("gram").count(), "gram").withColumn("place", F.row_number().over(rarity))
    needed = F.ceil(similarity * F.col("n") - 1e-6)
    return first.drop("count").join(rows, "row_id").where(F.col("place") <= F.col("n") - needed + 1)


def _meetings(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs of rows with a rare shingle in common, the shorter one as ``other``.

    Similar texts share ``2 * similarity / (1 + similarity)`` of the shorter one's
    shingles or more, so fewer of its shingles need to be compared.
    """
    mixed = rare.groupBy("gram").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).where("x < y").select("gram")
    left = rare.join(mixed, "gram")
    shared = F.ceil(2 * similarity / (1 + similarity) * F.col("n") - 1e-6)
    right = left.where(F.col("place") <= F.col("n") - shared + 1).select("gram", F.struct("n", "row_id", "class_id", "place").alias("other"))
    return left.join(right, "gram").where(F.struct("other.n", "other.row_id") < F.struct("n", "row_id"))


def _bucket_members(rows: DataFrame, bands: int) -> DataFrame:
    """The ``rows`` (``row_id``, ``class_id``, ``n``, ``bands``) in each bucket of the
    first ``bands`` bands that holds several classes.  Rows that share most buckets
    with others have the lowest ``order``."""
    keyed = rows.select("row_id", "class_id", "n", F.explode(F.slice("bands", 1, bands)).alias("key"))
    classes = keyed.groupBy("key").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y"), F.count("*").alias("count"))
    met = stage(keyed.join(classes.where("x < y").select("key", "count"), "key"), "bucket-members")
    central = met.groupBy("row_id").agg((-F.sum("count")).alias("order"))
    return stage(met.drop("count").join(central, "row_id"), "bucket-members")


def _led_links(members: DataFrame, features: DataFrame, similarity: float) -> DataFrame:
    """Links between the classes that meet in a bucket.

    The most central row of a bucket leads.  It is compared with the most central
    row of each other class, which is every other row while each is its own class."""
    found = members.groupBy("key", "class_id").agg(F.min(F.struct("order", "row_id", "n")).alias("best"))
    speakers = found.select("key", "class_id", "best.*")
    leaders = speakers.groupBy("key").agg(F.min(F.struct("order", "row_id", "n", "class_id")).alias("leader"))
    others = speakers.join(leaders, "key").where(F.col("class_id") != F.col("leader.class_id"))
    # No overlap makes up for too great a difference in length.
    near = F.least("n", "leader.n") >= similarity * F.greatest("n", "leader.n")
    pairs = others.where(near).select(F.col("row_id").alias("a"), F.col("leader.row_id").alias("b")).distinct()
    return stage(_verified(pairs, features, similarity), "near-links")


def _with_classes(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with a ``class_id``: most linked rows share one, unlinked rows never do."""
    lowest = _star_step(links).groupBy(F.col("a").alias("row_id")).agg(F.min("b").alias("low"))
    return rows.join(lowest, "row_id", "left").withColumn("class_id", F.coalesce("low", "row_id")).drop("low")


def similarity_classes(features: DataFrame, similarity: float) -> DataFrame:
    """``row_id`` and ``class_id`` (its class's first row) of the rows that
    another row of their class comes before."""
    keyed = features.select("row_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    met = keyed.join(shared, "key", "left_semi").select("row_id").distinct()
    # Shingles are bulky.  They are moved once, and then only those of rows that share a bucket.
    features = stage(features.select("row_id", "grams", "bands").join(met, "row_id", "left_semi"), "bucket-features")
    rows = features.select("row_id", F.size("grams").alias("n"), "bands")
    members = _bucket_members(rows.withColumn("class_id", F.col("row_id")), FIRST_BANDS)
    links = _led_links(members, features, similarity)
    members = _bucket_members(_with_classes(rows, links), BANDS)
    links = links.unionByName(_led_links(members, features, similarity))
    current = stage(_with_classes(rows.select("row_id", "n"), links), "row-classes")
    placed = members.select("key", "row_id").join(current, "row_id")
    several = placed.groupBy("key").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).where("x < y").select("key")
    left = stage(placed.join(several, "key").select("row_id", "class_id", "n").distinct(), "open-rows")
    return components(links.unionByName(_links_by_rare_shingles(left, features, similarity)))


def _star_step(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: edges from ``a`` to a lower row ``b``."""

    def both(x: tuple[str, str], y: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (x, y)]))

    def star(edges: DataFrame) -> DataFrame:
        lowest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        return edges.join(lowest, "a")

    around = links.select(both(("a", "b"), ("b", "a")))
    large = star(around).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    small = star(large.where("a > b"))
    return small.select(both(("b", "low"), ("a", "low"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``row_id`` and the first row, ``class_id``, of its component, for all
    rows but the first ones.  Alternates large-star and small-star steps
    (Kiveris et al., 2014), each an aggregate and a join, until only stars are left.
    """
    edges = links.select("a", "b")
    while True:
        edges = stage(_star_step(edges), "component-edges")
        # Done when every row has one edge, to a row that has none itself.
        ends = edges.selectExpr("inline(array(struct(a AS row, 1 AS up, 0 AS down), struct(b AS row, 0 AS up, 1 AS down)))")
        degrees = ends.groupBy("row").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if degrees.where("up > 1 OR (up = 1 AND down = 1)").isEmpty():
            return edges.select(F.col("a").alias("row_id"), F.col("b").alias("class_id"))


def near_duplicate_rows(docs: DataFrame, text: str = "text", similarity: float = 0.8, size: int = 5) -> DataFrame:
    """``row_id`` and ``class_id`` (a smaller row number) of each row of
    ``docs`` that a near duplicate comes before.

    ``docs`` has distinct numbers in ``row_id`` and must be stored, so that
    they stay the same.  Texts with equal shingles are one text from the start.
    Texts without words resemble nothing.
    """
    return duplicates_by_features(stage(describe(docs, text, size), "shingle-features"), similarity)


def duplicates_by_features(features: DataFrame, similarity: float = 0.8) -> DataFrame:
    """:func:`near_duplicate_rows` for the stored result of :func:`describe`."""
    full = features.where(F.size("grams") > 0)
    firsts = full.groupBy("digest").agg(F.min("row_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stage(
        full.select("row_id", "digest").join(firsts, "digest").where("row_id > first").select("row_id", "first"), "shingle-copies"
    )
    distinct = full.join(copies, "row_id", "left_anti")
    classes = similarity_classes(distinct, similarity)
    # A copy follows its first row into that row's class.
    followed = copies.join(classes.withColumnRenamed("row_id", "first"), "first", "left").select(
        "row_id", F.coalesce("class_id", "first").alias("class_id")
    )
    return classes.unionByName(followed)


def drop_near_duplicates(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The first row of each class of near duplicates, and all other rows.

    Columns stay as they are.  Options are those of
    :func:`near_duplicate_rows`.  An empty table gives an empty result.
    """
    row = fresh_name(docs.columns, "row_id")
    staged = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    numbered = staged.select(F.col(row).alias("row_id"), F.col(text).alias("text"))
    dropped = near_duplicate_rows(numbered, **options).select(F.col("row_id").alias(row))
    return staged.join(dropped, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: for each row the id of the
    document that stays, and whether it is that one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # Row numbers are stored with the features, so the texts need no second copy.
    numbered = docs.withColumn("row_id", F.monotonically_increasing_id())
    features = stage(describe(numbered, keep=["doc_id"]), "shingle-features")
    ids = features.select("row_id", "doc_id")
    followers = duplicates_by_features(features)
    named = followers.join(ids.select(F.col("row_id").alias("class_id"), F.col("doc_id").alias("keep_id")), "class_id")
    return ids.join(named, "row_id", "left").select(
        "doc_id",
        F.when(F.col("class_id").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("class_id"),
        F.col("class_id").isNull().alias("kept"),
    )
