"""The corpus pipeline, stage by stage, on made-up documents."""

import os
from collections import Counter

import numpy as np

import corpus_pipeline
from qreplay.llm.common import read_table


SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on ul".split()


def text(seed, count=80):
    """Made-up sentences of eight words, some of them common ones."""
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(SYLLABLES, random.integers(2, 4))) for _ in range(count)]
    words[::4] = random.choice(["the", "and", "of", "to", "is", "with"], len(words[::4]))
    return " ".join(" ".join(words[i : i + 8]).capitalize() + "." for i in range(0, count, 8))


def test_stages_drop_what_they_should(spark, tmp_path):
    clean = {i: text(i) for i in range(60)}
    passage = " ".join(text(500, 30).split()[:25])
    rows = [(i, t, "en", "a", len(t)) for i, t in clean.items()]
    rows += [(i + 100, clean[i], "en", "a", 0) for i in range(5)]  # exact copies, which stay for their greater ids
    rows += [(200, clean[10] + " more", "en", None, 0), (201, f"{text(700)} {passage} {text(701)}", "en", "b", 0), (202, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    folder = str(tmp_path)
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality", "exact_duplicates", "near_duplicates", "benchmark_passages", "packing"]

    docs = read_table(spark, folder, "documents")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    kept = stages["quality"](spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) >= set(clean)
    exact = stages["exact_duplicates"](spark, docs, folder)
    assert ids(docs) - ids(exact) == set(range(5))
    near = stages["near_duplicates"](spark, exact, folder)
    assert len(ids(exact) - ids(near)) == 1 and ids(exact) - ids(near) <= {10, 200}
    cut = stages["benchmark_passages"](spark, near, folder)
    assert cut.columns == docs.columns and ids(cut) == ids(near)
    assert passage not in cut.where("doc_id = 201").first()["text"]

    pieces = corpus_pipeline.run(spark, folder).collect()
    places = Counter((r["sequence_id"], r["offset"]) for r in pieces)
    assert max(places.values()) == 1 and {r["doc_id"] for r in pieces} <= ids(docs)
    assert all(r["offset"] + r["length"] <= 1024 for r in pieces)
