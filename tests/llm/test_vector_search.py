"""Largest inner products against plain multiplication, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from qreplay.llm.ball_tree import BallTree, Matches, exact_type
from qreplay.llm.vector_search import largest_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(ids, vectors, asked, k):
    found = []
    for i in asked:
        scores = [int(s) for s in vectors @ vectors[i]]
        order = [j for j in sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j])) if ids[j] != ids[i]]
        found += [(int(ids[i]), rank, int(ids[j]), scores[j]) for rank, j in enumerate(order[:k], 1)]
    return sorted(found)


def test_tree_finds_the_best_of_tied_vectors():
    random = np.random.default_rng(1)
    vectors = random.integers(-300, 300, (4000, 8))
    vectors[random.random(4000) < 0.4] = vectors[0]
    ids = random.permutation(4000)
    asked = np.arange(0, 4000, 40)
    for number in (exact_type(1000), np.int64):
        best = Matches(5, np.full(len(asked), -(2**62)), np.zeros(len(asked), np.int64))
        for part in np.array_split(random.permutation(4000), 3):
            BallTree(ids[part], vectors[part].astype(number)).search(vectors[asked].astype(number), ids[asked], best)
        query, score, id = best.found
        ranks = np.tile(np.arange(1, 6), len(asked))
        assert sorted(zip(ids[asked][query].tolist(), ranks.tolist(), id.tolist(), score.tolist())) == expected(ids, vectors, asked, 5)


def test_search_over_many_shards(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(900, 6)) / 2
    vectors[::3] = vectors[0]
    vectors[7] *= 1e6  # scores beyond the exact range of floating-point numbers
    odd = [(None, [1.0], None), (2000, None, None), (2001, [1.0, None], None), (2002, [float("nan")], None), (2003, [float("inf")], None)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd + [(2010, [0.5], None), (2011, [], None)]
    found = largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=7, shard_bytes=500)
    ids = np.array([*range(900), 2010, 2011])
    whole = np.zeros((902, 6))
    whole[:900], whole[900, 0] = vectors, 0.5
    whole = np.floor(whole * 256).astype(np.int64)
    assert sorted(map(tuple, found.collect())) == expected(ids, whole, np.flatnonzero(ids % 10 == 0), 7)


def test_few_or_no_vectors(spark):
    pair = spark.createDataFrame([(0, [1.0], None), (1, [-1.0], None)], SCHEMA)
    assert [tuple(r) for r in largest_products(pair, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -65536)]
    assert largest_products(pair.limit(0), F.lit(True)).collect() == []
