"""Training-data operators against brute force, on small made-up rows.

The rows hold nulls, empty and long texts, repeated rows and clashing names.
"""

import hashlib
import os
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qreplay.llm import (
    context_mixing, decontamination, exact_dedup, language, lm_scoring, near_dedup,
    packing, personal_data, quality, token_model, url_filter, web_archive, zip_directory,
)
from qreplay.llm.bag_minhash import signatures
from qreplay.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, row_id string, judgement string"
RANDOM = np.random.default_rng(5)


def words(count, seed, vocabulary=500):
    picked = np.random.default_rng(seed).integers(0, vocabulary, count)
    return " ".join(f"w{n}" for n in picked)


LONG = words(30_000, 1)
ROWS = [
    (1, words(60, 2), "en", "x", None),
    (2, words(60, 2), "en", None, "y"),
    (2, words(60, 2), "en", None, "y"),
    (3, words(60, 2) + " more", None, None, None),
    (4, None, "en", None, None),
    (5, "", None, None, None),
    (None, "Grüße, 世界. a  b\n c", "de", None, None),
    (6, LONG, "en", None, None),
    (7, "one", "en", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fm_index_finds_every_occurrence():
    symbols = RANDOM.integers(0, 4, 400)
    symbols[-1] = 0
    index = FMIndex(symbols, 4)
    phrases = RANDOM.integers(1, 4, (50, 3))
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        expected = [i for i in range(len(symbols) - 2) if (symbols[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("shard_words,block_chars", [(1 << 20, 1 << 25), (16, 1 << 25), (16, 40)])
def test_contamination_matches_a_plain_search(spark, docs, shard_words, block_chars):
    items = [("a", " ".join(LONG.split()[500:530])), ("b", words(60, 2)[30:120]), ("c", "One!"), ("c", None), (None, "GRÜßE")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_contamination(docs, benchmark, shard_words=shard_words, block_chars=block_chars)
    fold = lambda text: decontamination.words_of((text or "").encode())
    windows = {}
    for item, text in items:
        ids = fold(text)
        for i in range(max(1, len(ids) - 9) if ids else 0):
            windows.setdefault(tuple(ids[i : i + 10]), set()).add(item or "")
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids, hit, owners = fold(text), set(), set()
        for window, items_of in windows.items():
            for i in range(len(ids) - len(window) + 1):
                if tuple(ids[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    owners |= items_of
        expected[doc_id, len(ids), len(hit), tuple(sorted(owners))] += 1
    rows = found.select("doc_id", "contamination.*").collect()
    assert Counter((r["doc_id"], r["words"], r["hit"], tuple(r["items"])) for r in rows) == expected


def test_contamination_is_cut_out(spark, docs, nothing):
    benchmark = spark.createDataFrame([(1, "two three")], "item_id int, text string")
    rows = spark.createDataFrame([(1, "One, (two  THREE) four two"), (2, None), (3, "clean")], "doc_id int, text string")
    cleaned = decontamination.remove_contamination(rows, benchmark)
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {1: "One, () four two", 2: None, 3: "clean"}
    assert decontamination.remove_contamination(nothing, benchmark).collect() == []
    assert decontamination.remove_contamination(docs, benchmark.limit(0)).columns == docs.columns


def test_exact_duplicates(docs, nothing):
    found = exact_dedup.exact_duplicates(docs, fan_in=2).collect()
    groups = Counter(text or "" for _, text, *_ in ROWS)
    assert len(found) == len(ROWS) and sum(r["kept"] for r in found) == len(groups)
    assert Counter(r["group_size"] for r in found) == Counter(groups[t or ""] for _, t, *_ in ROWS)
    assert {r["keep_id"] for r in found if r["id"] == 1} == {2}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(groups)
    assert exact_dedup.drop_exact_duplicates(nothing).collect() == []


def test_signatures_estimate_weighted_similarity():
    elements = RANDOM.integers(0, 1 << 62, 400).astype(np.uint64)
    first, second = RANDOM.integers(1, 9, 400), RANDOM.integers(1, 9, 400)
    owner = np.repeat([0, 1], 400)
    times = signatures(np.tile(elements, 2), np.concatenate((first, second)), owner, 2, 8192)
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert abs((times[0] == times[1]).mean() - expected) < 0.03


def test_near_duplicates(spark, docs, nothing):
    source = words(200, 9).split()
    edited = [source[:i] + ["edit"] + source[i + 1 :] for i in range(10, 190, 20)]
    others = [words(200, seed).split() for seed in range(20, 40)]
    rows = [(i, " ".join(w)) for i, w in enumerate([source, *edited, *others, []])]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(kept) == 1 + len(others) + 1
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["text"] or "")[:30] for r in left.collect()) == sorted(
        [words(60, 2)[:30], LONG[:30], "Grüße, 世界. a  b\n c", "", "", "one"]
    )
    assert near_dedup.drop_near_duplicates(nothing).collect() == []


def test_near_copies_fill_few_buckets(spark, monkeypatch):
    # Invented words; each copy has one word of its own.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join([*words[: i * 9], f"own{i}", *words[i * 9 + 1 :]])) for i in range(40)]
    stored, stage = {}, near_dedup.stage

    def counted(df, name):
        result = stage(df, name)
        stored[name] = stored.get(name, 0) + result.count()
        return result

    monkeypatch.setattr(near_dedup, "stage", counted)
    found = near_dedup.near_duplicate_rows(spark.createDataFrame(rows, "row_id long, text string")).collect()
    assert sorted(found) == [(i, 0) for i in range(1, 40)]
    assert stored["bucket-members"] <= 40 * 2 * near_dedup.FIRST_BANDS


def test_every_similar_pair_that_leaders_missed_is_linked(spark):
    passage = words(100, 50).split()
    texts = [passage + words(100, 60 + i).split() for i in range(12)]  # half alike: no near duplicates
    texts += [[*t[:150], "edit", *t[151:]] for t in texts[:5]] + [passage]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    features = near_dedup.describe(spark.createDataFrame(rows, "row_id long, text string"))
    members = features.select("row_id", F.col("row_id").alias("class_id"), F.size("grams").alias("n"))
    found = near_dedup._links_by_rare_shingles(members, features, 0.8).collect()
    grams = {r["row_id"]: set(r["grams"]) for r in features.collect()}
    expected = {
        (a, b) for a in grams for b in grams
        if a < b and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    }
    assert {tuple(r) for r in found} == expected == {(i, 12 + i) for i in range(5)}


def test_texts_of_one_template_do_not_all_meet(spark):
    template = words(44, 70, 100_000).split()
    rows = [(i, " ".join([*template[:22], f"own{i}", *template[23:]])) for i in range(30)]
    features = near_dedup.describe(spark.createDataFrame(rows, "row_id long, text string"))
    members = features.select("row_id", F.col("row_id").alias("class_id"), F.size("grams").alias("n"))
    rare = near_dedup._rare_shingles(members, features, 0.8)
    assert near_dedup._meetings(rare, 0.8).count() == 0


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = os.path.join(folder, "byte_bpe_50k")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, vocabulary, length=64)
    expected = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t, *_ in ROWS)
    whole = packing.sequences(pieces, 64).orderBy("sequence_id").collect()
    assert all(r["tokens"] == 64 for r in whole[:-1])
    assert all(len(r["ids"]) == 4 * (r["tokens"] if r["tokens"].bit_count() == 1 else 64) for r in whole)
    stream = np.concatenate([np.frombuffer(r["ids"], "<u4")[: r["tokens"]] for r in whole])
    ends = np.flatnonzero(stream == 0)
    texts = [tuple(stream[a + 1 : b]) for a, b in zip([-1, *ends], ends)]
    assert Counter(texts) == expected
    assert packing.pack(nothing, vocabulary).collect() == []


@pytest.mark.parametrize("text", ["", " a", "a  b", "a \n b c", "x\ty z ", "don't 1234 !!", "a  b", "a\x1c b", "é ü",
                                  "a <|endoftext|> b<|endoftext|>", "<|endoftext| >", "a" + " " * 2_000_000 + "b\n"])
def test_words_have_the_ids_of_the_whole_text(text):
    encoder = packing._encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
    expected = encoder.patient.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_languages_are_learnt_from_anywhere_in_a_text(spark):
    opening = "All rights reserved by the made-up licence of this test. " * 12
    sample = {"aa": "the thing with that other", "bb": "der die und das nicht ein"}
    rows = [(i, opening + " ".join(RANDOM.permutation(sample[lang].split() * 300)), lang) for i in range(30) for lang in sample]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    texts = spark.createDataFrame([(text, lang) for lang, text in sample.items()], "text string, lang string")
    assert all(r["language"]["lang"] == r["lang"] for r in language.identify(texts, model).collect())


def test_languages(spark, docs, nothing):
    sample = {"aa": "the thing with that other", "bb": "der die und das nicht ein"}
    rows = [
        (i, " ".join(RANDOM.permutation(sample[lang].split() * 8)), lang) for i in range(40) for lang in sample
    ]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert model.judge("that thing with the other thing that the", 0.01)[0] == "aa"
    assert model.judge("nicht der ein und die das und nicht", 0.01)[0] == "bb"
    judged = language.identify(docs, model).collect()
    assert all((r["language"]["lang"] == "und") == (not r["text"]) for r in judged)
    assert all(0 <= r["language"]["score"] <= 1 for r in judged)
    assert language.identify(nothing, language.fit(nothing)).collect() == []


def trained(texts, others):
    """Probabilities of each token of ``others``, learnt from ``texts``."""
    found = token_model.Sequences.of([lm_scoring.tokens_of(t.encode()) for t in (*texts, *others)])
    train = np.cumsum(found.first) <= len(texts)
    facts = found.counts(train), int(train.sum()), len(texts)
    model = token_model.TokenModel()
    model.learn(found, *facts, train)
    return np.split(10 ** model.costs(found, *facts), np.flatnonzero(found.first)[1:])[len(texts) :]


def test_spelling_probabilities_sum_to_one():
    letters = context_mixing.BitMixer(1, 8)
    gate = np.tile(np.arange(8), 256)
    bits = (np.arange(256)[:, None] >> (7 - np.arange(8)) & 1).ravel() == 1
    node = (1 << np.arange(8) | np.arange(256)[:, None] >> (8 - np.arange(8))).reshape(-1, 1)
    letters.learn(np.repeat(node[:800], 3, 0), np.repeat(gate[:800], 3), np.repeat(bits[:800], 3))
    chance = letters.chances(node, gate)
    assert abs(np.where(bits, chance, 1 - chance).reshape(256, 8).prod(1).sum() - 1) < 1e-9


def test_token_probabilities_sum_to_one_at_most():
    # Of all texts "a b ?", what follows is one of these letters, the end mark, or another word.
    texts = ["a b c", "a b d", "b a c", "", "a b"] * 3
    letters = [chr(i) for i in range(33, 127) if not chr(i).isupper()]
    assert 0.3 < sum(c[2] for c in trained(texts, [*(f"a b {c}" for c in letters), "a b"])) <= 1 + 1e-9
    assert 0.3 < sum(c[0] for c in trained(texts, [*letters, ""])) <= 1 + 1e-9


def test_mixed_bits_beat_each_context():
    chosen = np.random.default_rng(7)
    slots = chosen.integers(0, 50, (200_000, 2)).astype(np.int32)
    odds = chosen.normal(0, 2, (2, 50))
    chance = context_mixing.squash(odds[0][slots[:, 0]] + odds[1][slots[:, 1]])
    bits = chosen.random(len(slots)) < chance
    loss = lambda p: -np.log(np.where(bits, p, 1 - p))[100_000:].mean()
    found = {}
    for columns in ([0], [1], [0, 1]):
        mixer = context_mixing.BitMixer(len(columns), 1)
        mixer.learn(slots[:100_000, columns], np.zeros(100_000, int), bits[:100_000])
        copy = context_mixing.BitMixer(len(columns), 1)
        copy.load(*mixer.parts())
        found[len(columns), columns[0]] = loss(copy.chances(slots[:, columns], np.zeros(len(slots), int)))
    assert found[2, 0] < min(found[1, 0], found[1, 1]) - 0.05


def test_fluent_text_scores_better_than_the_same_words_scrambled(spark):
    sentence = [f"w{i}" for i in range(30)]
    scrambled = list(np.random.default_rng(3).permutation(sentence))
    filler = [(i, " ".join(sentence[i % 20 : i % 20 + 10])) for i in range(60)]
    rows = [*filler, (100, " ".join(sentence)), (101, " ".join(scrambled))]
    scored = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") < 100)
    score = {r["id"]: r["score"] for r in scored.collect()}
    assert score[100] > score[101] + 10


def test_sequences_are_counted_exactly_over_all_chunks(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 50_000)
    rows = [(i, words(400, i, 100_000)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(5)
    chunks = lm_scoring._chunks(docs, "doc_id", "text", F.lit(True))
    assert chunks.count() > 20
    counted = lm_scoring._counted(chunks, chunks.count()).groupBy("level").agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct"))
    found = {r["level"]: (r["n"], r["distinct"]) for r in counted.collect()}
    texts = [[b"", b"", *lm_scoring.tokens_of(t.encode())] for _, t in rows]
    for level in range(3):
        expected = Counter(tuple(t[i - level : i + 1]) for t in texts for i in range(2, len(t)))
        assert found[level] == (expected.total(), len(expected))


def test_scores_do_not_depend_on_how_stored_chunks_are_split(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 5_000)
    docs = spark.createDataFrame([(i, words(200, i)) for i in range(60)], "doc_id int, text string").coalesce(1)
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    scores = []
    for split in (False, True):
        if split:
            settings.set("parquet.block.size", "1000")
            spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        try:
            rows = lm_scoring.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
        finally:
            settings.unset("parquet.block.size")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        scores.append({r["id"]: (r["base_score"], r["n_known"], r["score"]) for r in rows})
    assert scores[0].keys() == scores[1].keys() == set(range(60))
    for i, (base, known, score) in scores[0].items():
        assert scores[1][i] == (pytest.approx(base), known, pytest.approx(score, rel=0.02))


def test_scores(docs, nothing):
    scored = lm_scoring.score_texts(docs, F.col("doc_id").isNotNull()).collect()
    counts = Counter(w for i, t, *_ in ROWS if i is not None for w in lm_scoring.tokens_of((t or "").encode()))
    total = sum(counts.values())
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        tokens = lm_scoring.tokens_of((text or "").encode())
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        expected[doc_id, len(tokens), sum(counts[w] > 0 for w in tokens), round(base, 3)] += 1
    assert Counter((r["id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in scored) == expected
    assert all(r["score"] < 0 and r["bits_per_byte"] > 0 for r in scored)
    assert lm_scoring.score_texts(nothing, F.lit(True)).collect() == []


def test_url_rules(spark):
    rules = [url_filter.site_rule("allow", "org/"), url_filter.site_rule("block", "a.org/x1"), *url_filter.SPAM_RULES]
    cases = {
        "http://A.org/x12?q": ("a.org", "/x12", "a.org/x1", "block"),
        "http://b.a.org/y": ("b.a.org", "/y", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "https://best-casino.com/org/": ("best-casino.com", "/org/", "casino", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases] * 2, "url string")
    judged = url_filter.judge_urls(pages, rules).collect()
    assert len(judged) == 2 * len(cases)
    for row in judged:
        found = row["judgement"]
        assert (found["host"], found["path"], found["rule"], found["verdict"]) == cases[row["url"]]


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers are public test values.
    text = "Write a.b@c.org or a@b.c_d@e.fr; 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111 +1 (202) 555-0123"
    rows = [(1, text), (2, None), (3, "GB82 WEST 1234 5698 7654 32"), (4, "phone 202-555-0123"), (5, "part 202-555-0123")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    spans = {r["doc_id"]: [(s["kind"], (r["text"] or "")[s["start"] : s["end"]]) for s in r["personal_data"]] for r in found.collect()}
    assert spans[1] == [
        ("email", "a.b@c.org"), ("email", "a@b.c"), ("email", "_d@e.fr"), ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0123"),
    ]
    assert [[kind for kind, _ in spans[i]] for i in (2, 3, 4, 5)] == [[], ["iban"], ["local_phone"], []]


def test_web_archives_round_trip(spark, tmp_path):
    big = "ü" * 600
    rows = [(1, "http://a/", big), (3, None, big), (2, "http://b/\n", big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    packages = web_archive.write_archives(web_archive.with_revisits(pages, "page_id", "url", "html"), str(tmp_path / "w"))
    found = {r["id"]: r for r in web_archive.read_archives(packages, records_per_task=2).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        row, body = found[str(page_id or "")], (html or "").encode()
        revisits = "3" if page_id in (1, 2) else None
        assert (row["size"], row["digest"], row["refers_to"]) == (len(body), hashlib.sha1(body).hexdigest(), revisits)
        assert row["payload"] == (None if revisits else body)


def test_full_packages_are_followed_by_others(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", words(50, i)) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    rows_to_write = web_archive.with_revisits(pages, "page_id", "url", "html").coalesce(1)
    packages = web_archive.write_archives(rows_to_write, str(tmp_path / "w"), package_bytes=1000)
    assert packages.count() > 5
    found = {r["id"]: bytes(r["payload"]).decode() for r in web_archive.read_archives(packages).collect()}
    assert found == {str(i): html for i, _, html in rows}


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a.example/", "x") for i in range(6000)], "page_id long, url string, html string")
    packages = web_archive.write_archives(web_archive.with_revisits(pages, "page_id", "url", "html"), str(tmp_path / "w"))
    read = web_archive.read_archives(packages)
    assert read.count() == 6000 and read.select(F.spark_partition_id()).distinct().count() > 1


def test_zip_directory(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as package:
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"stored")
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
    data = path.read_bytes()
    found = {m.name: m for m in zip_directory.members(lambda start, n: data[start : start + n], len(data))}
    assert data[found["big"].start :][: found["big"].size] == b"stored"
    assert found["big"].stored and not found["packed"].stored
    with pytest.raises(ValueError):
        zip_directory.members(lambda start, n: b"", 0)


def test_posteriors_recover_reliable_voters():
    truth = RANDOM.random(5000) < 0.3
    votes = np.stack([np.where(RANDOM.random(5000) < right, truth, ~truth) for right in (0.95, 0.9, 0.6)], axis=1).astype(int)
    bad = quality.estimate_posteriors(votes, np.ones(len(votes)))
    assert ((bad > 0.5) == truth).mean() > 0.93


def test_quality(spark, docs, nothing):
    junk = [(100 + i, "### $$$ " * 20 + words(30, i), None) for i in range(60)]
    good = [(200 + i, words(60, 300 + i), None) for i in range(120)]
    rows = spark.createDataFrame([*junk, *good], "doc_id int, text string, lang string")
    labels = spark.createDataFrame(
        [(i, int(i >= 200), 0) for i, *_ in [*junk[:40], *good[:80]]], "doc_id int, quality int, toxic int"
    )
    kept = {r["doc_id"] for r in quality.keep_good(rows, labels).collect()}
    assert kept == {i for i, *_ in good}
    model = quality.fit(rows)
    judged = quality.score(docs, model)
    assert judged.columns == [*docs.columns, "_judgement"] and judged.count() == len(ROWS)
    assert quality.keep_good(nothing, labels.limit(0)).collect() == []
