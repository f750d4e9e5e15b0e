import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from murmur.llm import hamming, language, minhash, scoring, toxicity
from murmur.session import new_run_dir, stored_for_now, work_dir

# all texts, labels and insults here are made up for the tests
random.seed(9)
WORDS = {"aa": ["the", "and", "with", "this", "wood"], "bb": ["ñandu", "él", "según", "qué", "año"]}


def texts_of(lang, n, size=30):
    return [" ".join(random.choices(WORDS[lang], k=size)) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    rows = [(k, t, lang, 1.0) for lang in WORDS for k, t in enumerate(texts_of(lang, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.fit(docs)
    odd = [("aa", t) for t in texts_of("aa", 20)] + [("bb", t) for t in texts_of("bb", 20, 4000)]
    odd += [("und", None), ("und", ""), ("und", "12 !?")]
    found = language.add_language(spark.createDataFrame(odd, "lang string, text string"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= len(odd) - 1
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language.add_language(docs.limit(0), language.fit(docs.limit(0))).count() == 0


def test_every_language_is_learned(spark):
    # each made-up language has one letter of its own
    rows = [(100 * k + n, chr(0x4E00 + 67 * k) * 40, f"l{k}") for k in range(70) for n in range(2 + (k < 35))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert set(model.languages) == {f"l{k}" for k in range(70)}
    assert language.add_language(docs, model).where("lang = lang_pred").count() > 0.9 * len(rows)


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_a_known_language_stay(spark, lang):
    texts = [*texts_of("aa", 5), None, "", "12 !?"]
    docs = spark.createDataFrame([(k, t, lang) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in kept] == [0, 1, 2, 3, 4]


def test_toxic_words_are_learned_anywhere_in_a_text(spark):
    def text(toxic):
        words = random.choices(WORDS["aa"] + [f"w{random.randrange(999)}" for _ in range(30)], k=80)
        return " ".join(words[:40] + ["grubface"] * toxic + words[40:])

    rows = [(k, text(k % 2), "aa" if k % 10 else None, k % 2) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(docs, docs)
    unseen = [(k % 2, text(k % 2)) for k in range(100)] + [(0, None), (0, ""), (1, text(0) * 200 + " GRUBFACE!")]
    found = toxicity.add_toxicity(spark.createDataFrame(unseen, "toxic int, text string"), model).collect()
    assert sum(r["toxic"] == r["predicted"] for r in found) >= len(unseen) - 2
    assert all(0 <= r["score"] <= 1 for r in found)


def test_toxicity_is_learned_from_every_labelled_document(spark):
    # 225 made-up insults, each in so few documents that a part of them would not teach it
    insults = ["".join(random.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(225)]
    rows = [(k, f"{texts_of('aa', 1, 12)[0]} {insults[k // 2 % 225] if k % 2 else ''}", "aa", k % 2) for k in range(2 * 225 * 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    unseen = [(toxic, f"{texts_of('aa', 1, 12)[0]} {word if toxic else ''}") for word in insults for toxic in (0, 1)]
    found = toxicity.add_toxicity(spark.createDataFrame(unseen, "toxic int, text string"), model)
    assert found.where("toxic = predicted").count() > 0.95 * len(unseen)


def test_learning_toxicity_leaves_no_examples_on_disk(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "aa", k % 2) for k in range(20)], "doc_id long, text string, lang string, toxic int")
    folder = os.path.join(work_dir(spark), "toxicity-examples")
    with stored_for_now(docs, "toxicity-examples") as other:
        before = os.listdir(folder)
        toxicity.fit(docs, docs, rounds=1)
        assert os.listdir(folder) == before and other.count() == 20
    assert len(os.listdir(folder)) == len(before) - 1


def test_toxicity_is_learned_in_the_processes_that_score(spark):
    # a second set of Python processes beside them would double what an executor holds
    rows = spark.range(1).coalesce(1)
    parent = F.pandas_udf(lambda ids: pd.Series([os.getppid()] * len(ids)), "long")
    learning = toxicity.summed(rows, lambda number, rows: np.full(toxicity.STRETCHES, os.getppid()))
    assert set(learning) == {rows.select(parent("id")).first()[0]}


@pytest.mark.parametrize("toxic", [0, 1, None])
def test_labels_of_one_class_give_every_text_that_class(spark, tmp_path, toxic):
    docs = spark.createDataFrame(list(enumerate(texts_of("aa", 60) + [None, "other words"])), "doc_id long, text string")
    docs = docs.withColumn("lang", F.lit("aa"))
    docs.select("doc_id", F.lit(toxic).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == (0 if toxic else 62)


def test_scores_follow_the_counts_and_context_helps(spark):
    texts = [t for lang in WORDS for t in texts_of(lang, 60)] + [None, "", "unseen Words", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = docs.where("doc_id % 10 <> 0 AND doc_id < 120")
    counts = Counter(w for k, t in enumerate(texts[:120]) if k % 10 for w in scoring.words_of(t))
    total = sum(counts.values())
    found = scoring.score_texts(docs, training, new_run_dir(spark, "test-scores")).collect()
    for row in found:
        words = scoring.words_of(texts[row["doc_id"]])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    held_out = [r for r in found if r["doc_id"] < 120 and r["doc_id"] % 10 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


@pytest.mark.parametrize("units", [scoring.UNITS, scoring.UNITS + 100])
def test_model_probabilities_sum_to_one(units):
    pairs = np.random.default_rng(0).poisson(0.01, (units, units)).astype(np.float32)
    number = -(-units // scoring.BLOCK_UNITS)
    cells = [np.flatnonzero(pairs[k::number]).astype(np.int32) for k in range(number)]
    blocks = [(k, own.tobytes(), pairs[k::number].ravel()[own].tobytes()) for k, own in enumerate(cells)]
    stored = scoring.Pairs(units, blocks)
    assert all((stored.block(k) == pairs[k::number]).all() for k in range(number))
    model, every = scoring.train(stored, steps=3), np.arange(units)
    sums = [np.exp(model.log_chances(np.full(units, before), every)).sum() for before in every]
    assert np.allclose(sums, 1, atol=1e-3)


def test_larger_corpora_have_more_units(spark, monkeypatch):
    monkeypatch.setattr(scoring, "UNITS", 300)
    texts = [" ".join(f"w{random.randrange(900)}" for _ in range(5000)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    small, large = (scoring.count_words(part, new_run_dir(spark, "test-units")) for part in (docs.limit(2), docs))
    assert small.own_units + scoring.CLASSES == 300 and large.own_units + scoring.CLASSES == 632
    pairs = scoring.count_pairs(docs, large)
    assert sum(pairs.block(k).sum() for k in range(pairs.number)) == large.tokens == 80 * 5001


def test_components_equal_brute_force(spark):
    base = [f"w{k}" for k in range(60)]
    texts = [None, "", " ", "one", "ONE", "one two"]
    for _ in range(60):
        words = list(base)
        for _ in range(random.randrange(6)):
            words[random.randrange(60)] = f"x{random.randrange(99)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    sets = [set(minhash.shingle_set(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    root[a] = root[b] = min(root[a], root[b])
    found = minhash.near_duplicates(docs, new_run_dir(spark, "test-near")).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == root
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert [r["kept"] for r in found] == [k == r for k, r in enumerate(root)]


@pytest.mark.parametrize("block", [500, 1_000_000])
def test_large_families_are_joined_completely(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    random.seed(8)
    # copies of one text with several words changed: about half of the pairs are linked
    base = [f"w{k}" for k in range(80)]
    texts = [" ".join(random.choice("abcdefgh") if random.random() < rate else w for w in base) for rate in (0.04, 0.07) for _ in range(60)]
    sets = [set(minhash.shingle_set(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if 100 * len(one & two) >= 80 * len(one | two) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash.near_duplicates(docs, new_run_dir(spark, "test-family")).orderBy("doc_id").collect()
    assert len(set(root)) > 3
    assert [r["component_id"] for r in found] == root


def test_packed_signatures_estimate_similarity():
    left, right = (minhash.shingle_set(" ".join(f"w{k}" for k in range(a, a + 1000))) for a in (0, 100))
    packed = [np.frombuffer(minhash.pack_low_bits(minhash.minima(s)), np.uint8)[None] for s in (left, right)]
    true = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
    assert abs(minhash.estimate_similarity(*packed)[0] - true) < minhash.ESTIMATE_MARGIN


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 64))
    vectors[50:90] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(999, None), (None, vectors[1].tolist())]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    table = table.select("id", hamming.sign_code(F.col("v")).alias("code"))
    found = hamming.nearest_codes(table, table.where("id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    bits = vectors > 0
    expected = []
    for query in range(0, 300, 20):
        distances = (bits != bits[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(300), distances)) if k != query][:5]
        expected += [(query, rank + 1, k, distances[k]) for rank, k in enumerate(order)]
    assert [tuple(r) for r in found] == expected
    assert hamming.nearest_codes(table.limit(0), table).count() == 0


def test_vectors_longer_than_a_code_are_refused(spark):
    vectors = spark.createDataFrame([([1.0] * 65,)], "v array<double>")
    with pytest.raises(Exception, match="the vector has 65"):
        vectors.select(hamming.sign_code(F.col("v"))).collect()


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingles_are_the_distinct_runs_of_words(width):
    for text in [None, "", " \t", "one", "a b", "a b a b a b a", "b a b a", "A b\tC d e  f g a b c d e"]:
        words = (text or "").lower().split()
        runs = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} - {()}
        assert len(minhash.shingle_set(text, width)) == len(runs)
    assert minhash.shingle_set("a b c", width).tolist() != minhash.shingle_set("b a c", width).tolist() or width == 1


def test_toxicity_is_learned_from_long_texts_too(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SLAB_WORDS", 40)
    texts = [" ".join(f"w{random.randrange(99)}" if j % 9 or k % 2 == 0 else "grubface" for j in range(200)) for k in range(300)]
    docs = spark.createDataFrame([(k, t, "aa", k % 2) for k, t in enumerate(texts)], "doc_id long, text string, lang string, toxic int")
    found = toxicity.add_toxicity(docs, toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    assert found.where("toxic = predicted").count() > 290


def test_pipeline_stages_keep_columns_named_like_results(spark, tmp_path):
    shared = " ".join(f"shared{k}" for k in range(30))
    texts = [f"{t} {shared if k < 9 else ''}" for k, t in enumerate(texts_of("aa", 80))]
    own = "score string, n_words int, predicted string, toxic string, document int, lang_pred int, n_removed int"
    rows = [(k, t, "aa", "web", len(t), "mine", 7, "p", "t", k, 1, 2) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {own}")
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert {r["doc_id"]: r[5:] for r in kept.collect()}.items() <= {r[0]: r[5:] for r in rows}.items()
    assert kept.where("text LIKE '%shared%'").count() == 1
    ids = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).first()
    assert len(ids["ids"]) == 4 * ids["length"]
