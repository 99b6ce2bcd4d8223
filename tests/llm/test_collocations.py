"""Collocations against plain counting, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from qreplay.llm import collocations as mining

SCHEMA = "lang string, text string, n string"


def plain(rows, top, min_count, share):
    counts, words = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= share * phrases[q]}
        ranked = []
        for p in phrases.keys() - covered:
            a = phrases[p]
            score, cut = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    syllables = ["be", "Ka", "lo", "mi", "nu", "Öl", "pa", "ri", "so", "tu"]

    def text(size):
        words = ["".join(syllables[i] for i in pair) for pair in random.integers(0, 10, (size, 2)) ** 2 // 10]
        return "".join(w + str(random.choice([" ", " ", " ", " ", "\t ", ", ", ".\n"])) for w in words)

    made = [(lang, text(400), "x") for lang in ("en", "de", None) for _ in range(20)]
    return made + [("en", "a A a a a a a a a a a a a. one two three", None)] * 12 + [("fr", None, None), (None, "", None), ("es", "x", None)]


@pytest.mark.parametrize("top,chunk_bytes", [(2000, 16 << 20), (5, 300)])
def test_phrases_match_plain_counting(spark, rows, top, chunk_bytes, monkeypatch):
    monkeypatch.setattr(mining, "CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert sorted(map(tuple, mining.collocations(docs, top, 10, 50).collect())) == plain(rows, top, 10, 50)


def test_scores_are_exact_beyond_64_bits(spark):
    values = [(10**15, 10**15, 10**15 + 1), (999_999_999_999, 10**12, 10**12), (3, 7, 5)]
    found = spark.createDataFrame(values, "a long, l long, r long").select(mining.cut_score(*map(F.col, "alr"))).collect()
    assert [r[0] for r in found] == [10**6 * a * a // (l * r) for a, l, r in values]


def test_no_texts(spark):
    assert mining.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
