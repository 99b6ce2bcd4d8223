"""Exact search for the largest inner products, shard by shard.

The vectors are dealt evenly over shards, and each shard builds a
:mod:`ball_tree`.  All queries go to a few shards first.  The kth best scores
found there go with them to the other shards, which only look for better ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qreplay.llm.ball_tree import BallTree, Matches, exact_type
from qreplay.llm.common import read_table, stage

SHARD_BYTES = 128 << 20
QUERIES_AT_ONCE = 512
NO_SCORE = -(2**63)
FOUND = "query long, score long, id long"


def _scaled(vectors: DataFrame, id: str, vector: str, scale: int, asks: Column) -> DataFrame:
    """Rows that take part, with components as whole numbers."""
    components = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), components.alias("v"), asks.alias("asks")
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.withColumn("square", square).where(F.col("square") < 2.0**62)


def _searched(rows: DataFrame, shards: int, k: int, number: type) -> DataFrame:
    """The matches in each ``shard``: its vectors come first, then queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in _runs(batch))
        for _, run in groupby(parts, lambda part: part[0]):
            stored, tree = [], None
            for _, asks, part in run:
                ids = part["id"].to_numpy()
                vectors = part["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(number)
                if not asks:
                    stored.append((ids, vectors))
                    continue
                if stored:
                    tree, stored = BallTree(*map(np.concatenate, zip(*stored))), []
                if tree is None:
                    break
                least = part["least_score"].to_numpy(), part["least_id"].to_numpy()
                for start in range(0, len(ids), QUERIES_AT_ONCE):
                    at = slice(start, start + QUERIES_AT_ONCE)
                    best = Matches(k, *(values[at].copy() for values in least))
                    tree.search(vectors[at], ids[at], best)
                    query, score, id = best.found
                    yield pa.RecordBatch.from_arrays([ids[at][query], score, id], names=["query", "score", "id"])

    near = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
    return near.mapInArrow(search, FOUND)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.Table]]:
    """The batch cut where its shard or the kind of its rows changes."""
    shard, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(shard) != 0) | (np.diff(asks.astype(int)) != 0))))
    for start, end in zip(starts, [*starts[1:], len(shard)]):
        yield int(shard[start]), bool(asks[start]), pa.Table.from_batches([batch.slice(start, end - start)])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def largest_products(
    vectors: DataFrame, asks: Column, k: int = 5, scale: int = 256, id: str = "vec_id", vector: str = "embedding",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``asks``.

    Components x count as the whole number floor(``scale`` * x), so that scores
    are exact.  Returns ``query``, ``rank`` (from 1), ``id`` and ``score``; a
    query finds fewer than ``k`` rows only if there are fewer.  Ties go to the
    smaller id, and no row matches its own id.

    Rows take no part if their id or vector is null, if a component is null or
    not finite, or if the scaled vector is longer than 2^31, as scores must fit a
    long.  Shorter vectors count as filled up with zeros.  An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    rows = _scaled(vectors, id, vector, scale, F.coalesce(asks, F.lit(False)))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.max("square").alias("square")).first()
    width, longest = max(size["width"] or 0, 1), (size["square"] or 0) ** 0.5
    shards = max(spark.sparkContext.defaultParallelism, -(-size["n"] * width * 4 // shard_bytes))
    stored_as = "smallint" if longest < 2**15 else "int"
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), width - F.size("v"))).cast(f"array<{stored_as}>")
    rows = rows.select("id", filled.alias("v"), "asks", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    queries = rows.where("asks").select("id", "v")
    first = max(shards // 8, 1)  # shards that are searched first

    def search(low: int, high: int, queries: DataFrame) -> DataFrame:
        stored = rows.where(F.col("shard").between(low, high - 1)).select(
            "shard", F.lit(False).alias("asks"), "id", "v",
            F.lit(NO_SCORE).alias("least_score"), F.lit(0).cast("long").alias("least_id"),
        )
        asked = queries.select(
            F.explode(F.sequence(F.lit(low), F.lit(high - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "v",
            F.coalesce("least_score", F.lit(NO_SCORE)).alias("least_score"),
            F.coalesce("least_id", F.lit(0)).cast("long").alias("least_id"),
        )
        return _searched(stored.unionAll(asked), high - low, k, exact_type(longest))

    unknown = F.lit(None).cast("long")
    found = stage(_ranked(search(0, first, queries.withColumns({"least_score": unknown, "least_id": unknown})), k), "first-matches")
    if first < shards:
        least = found.where(F.col("rank") == k).select(
            F.col("query").alias("id"), F.col("score").alias("least_score"), F.col("id").alias("least_id")
        )
        found = found.drop("rank").unionAll(search(first, shards, queries.join(least, "id", "left")))
    return _ranked(found, k).select("query", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth row of ``embeddings``, the five other rows with the
    largest inner product."""
    found = largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
