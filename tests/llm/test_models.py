"""Trained operators: held-out accuracy on small corpora built here, and odd rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import language, language_model, quality, toxicity

SYLLABLES = {"aa": ["ka", "mo", "ti", "ru", "sel"], "bb": ["schn", "ung", "ver", "cht", "ein"], "cc": ["çoi", "eau", "été", "oux", "mi"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_languages_of_held_out_texts(spark, corpus):
    model = language.fit(corpus.where("doc_id % 3 > 0"))
    found = language.predict(corpus.where("doc_id % 3 = 0"), model).join(corpus, F.col("id") == F.col("doc_id")).collect()
    assert sum(r["language"] == r["lang"] for r in found) >= 0.98 * len(found)
    assert all(0 <= r["similarity"] <= 1 and not r["rejected"] for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "中文"), (None, "Kamo tiru")], "doc_id long, text string") \
        .withColumn("language", F.lit("x"))
    got = {r["id"]: r for r in language.predict(odd, model).collect()}
    assert [got[i]["language"] for i in (1, 2, 3)] == ["und"] * 3 and got[1]["similarity"] == 0 and got[4]["rejected"]
    assert got[None]["language"] == "aa"
    kept = language.keep_identified(odd.withColumn("lang", F.lit("?")), model)
    assert [(r["text"], r["lang"], r["language"]) for r in kept.collect()] == [("Kamo tiru", "aa", "x")]


def test_no_language_is_known_without_texts(spark, corpus):
    model = language.fit(corpus.limit(0))
    assert [tuple(r) for r in language.predict(corpus.limit(1), model).select("language", "similarity", "rejected").collect()] == [("und", 0.0, True)]
    assert language.keep_identified(corpus, model).count() == 0
    assert language.predict(corpus.limit(0), model).columns == ["id", "language", "similarity", "rejected"]


def test_long_texts_in_an_unlearned_language_are_rejected(spark, corpus):
    rng = random.Random(14)
    model = language.fit(corpus.where("lang != 'cc' AND doc_id % 3 > 0"))
    rows = [(i, prose(rng, lang, 300), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    rows += [(100 + i, "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(800)), "cc") for i in range(10)]  # made-up text
    found = language.predict(spark.createDataFrame(rows, corpus.schema), model).collect()
    assert {r["id"] for r in found if r["rejected"]} == {i for i, _, lang in rows if lang == "cc"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        text, good = prose(rng, "aa", rng.randint(20, 60)), i % 3 > 0
        rows.append((i, text if good else rng.choice([text.upper() + "!!", text.replace(" ", "### "), (text.split()[0] + " ") * 40]), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", F.when(F.col("doc_id") != 1, F.col("quality")).alias("quality"))
    model = quality.fit(docs.drop("quality"), labels.where("doc_id % 5 > 0"))
    found = quality.score(docs.where("doc_id % 5 = 0"), model).join(docs, F.col("id") == F.col("doc_id")).collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 10 ** 6)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, model).collect())
    alone = quality.fit(docs, labels.limit(0))
    assert {r["score"] for r in quality.score(odd, alone).collect()} == {0.5}


def test_flattened_trees_split_as_grown():
    rng = np.random.default_rng(10)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((quality.grow(x, y).probability(x) > 0.5) == y).mean() > 0.97


def test_severity_of_held_out_texts(spark):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        words = prose(rng, "aa", 40).split()
        rude = rng.choice([1, 5]) if i % 4 == 0 else 0
        for _ in range(rude):
            words.insert(rng.randrange(len(words)), rng.choice(["zounds", "Blast,", "drat!", "fie"]))  # made-up abuse
        rows.append((i, " ".join(words), int(rude > 0), rude))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, rude int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id % 5 > 0"))
    found = toxicity.score(docs.where("doc_id % 5 = 0"), model).withColumnRenamed("toxic", "found") \
        .join(docs, F.col("id") == F.col("doc_id")).collect()
    assert sum(r["found"] == bool(r["toxic"]) for r in found) >= 0.95 * len(found)
    mean = {k: np.mean([r["severity"] for r in found if r["rude"] == k]) for k in (0, 1, 5)}
    assert mean[0] < mean[1] < mean[5] <= 2 and (np.diff(model.thresholds) >= 0).all()
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert not any(r["toxic"] for r in toxicity.score(odd, model).collect())
    calm = toxicity.fit(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert not any(r["toxic"] for r in toxicity.score(docs, calm).collect())


def test_language_model_beats_word_frequencies(spark, corpus):
    train, test = corpus.where("doc_id % 7 != 2"), corpus.where("doc_id % 7 = 2")
    test = test.select("doc_id", "text").union(spark.createDataFrame([(900, None), (901, ""), (901, "")], "doc_id long, text string"))
    model = language_model.fit(train)
    found = language_model.score(test.withColumn("score", F.lit(1)), model).collect()
    tally = Counter()
    for r in train.collect():
        tally.update([*r["text"].encode().lower().split(), None])
    total, types = sum(tally.values()), len(tally)
    texts = {r["doc_id"]: r["text"] for r in test.collect()}
    for r in found:
        words = [*(texts[r["id"]] or "").encode().lower().split(), None]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(tally[w] > 0 for w in words))
        assert r["base_score"] == pytest.approx(sum(math.log10((tally[w] + 1) / (total + types + 1)) for w in words))
    assert len(found) == len(texts) + 1
    assert sum(r["score"] for r in found) > 0.95 * sum(r["base_score"] for r in found)


def test_every_text_trains_the_weights(spark):
    odd = [f"odd{i}" for i in range(100, 130)]
    text = F.when(F.col("id") % 2000 == 7, F.concat(F.lit("odd"), (F.col("id") / 2000).cast("int") + 100)).otherwise(F.lit("a b"))
    model = language_model.fit(spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    codes = model.codes()
    after = language_model.features(np.array([codes[w.encode()] for w in odd]), np.ones(len(odd), int))[0, 1::2]
    assert len(set(after.tolist())) > 25 and language_model.steps(model.weights)[0][0][after].any(axis=1).all()


def test_training_leaves_two_bytes_a_word_on_disk(spark):
    context, words = spark.sparkContext, 2_000_000

    def kept():
        folders = [context.getCheckpointDir().removeprefix("file:"), context._temp_dir]
        return sum(os.path.getsize(os.path.join(top, f)) for folder in folders for top, _, files in os.walk(folder) for f in files)

    before = kept()
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(words // 400)), lambda i: F.pmod(F.xxhash64(i, "id"), F.lit(1000))))
    language_model.fit(spark.range(1, 401).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert kept() - before < 2.2 * words


def test_contexts_spread_over_all_feature_rows():
    rows = language_model.features(np.random.default_rng(13).integers(0, 50_000, 100_000), np.array([100_000]))
    assert rows.min() >= 0 and rows.max() < language_model.ROWS
    assert all(len(np.unique(kind)) > 4000 for kind in rows)


def test_triggers_are_the_frequent_words_of_earlier_spans():
    lengths = np.array([0, 40, 16, 5, 0, 100])
    codes = np.random.default_rng(15).integers(0, 2 * language_model.TRIGGERS, lengths.sum())
    span, said = language_model.triggers(codes, lengths)
    expected = []
    for text in np.split(codes, np.cumsum(lengths)[:-1]):
        for at in range(len(text) + 1):
            earlier = text[:at - at % language_model.SPAN]
            expected.append(sorted({c for c in earlier.tolist() if c < language_model.TRIGGERS}))
    assert [np.flatnonzero(said[s]).tolist() for s in span] == expected


def test_a_word_said_long_before_changes_the_chances(spark):
    def text(first, last):
        return " ".join([first, *["so"] * 40, last])

    pairs = [("left", "home"), ("right", "away")]
    docs = spark.createDataFrame([(i, text(*pairs[i % 2])) for i in range(2000)], "doc_id long, text string")
    odd = spark.createDataFrame([(i, text(a, b)) for i, (a, b) in enumerate([*pairs, ("left", "away"), ("right", "home")])], docs.schema)
    got = {r["id"]: r["score"] for r in language_model.score(odd, language_model.fit(docs)).collect()}
    assert got[0] > got[2] + 0.03 and got[1] > got[3] + 0.03


def test_gradient_step_follows_its_definition():
    rng = np.random.default_rng(12)
    width, size = language_model.WIDTH, 4 * language_model.ROWS * language_model.WIDTH * (1 + language_model.WIDTH)
    weights, past = rng.normal(0, 0.1, size).astype(np.float32), np.ones(size, np.float32)
    rows, target = rng.integers(0, 5, (4, 200)), rng.integers(0, language_model.CLASSES, 200)
    expected = weights.astype(float)
    for step in range(2):
        slope, own = np.zeros(size), weights.astype(float)
        for token in range(200):
            group, member = divmod(int(target[token]), width)
            # Where the weights of each kind's row stand, and which of them was chosen.
            if step == 0:
                at, chosen = [(k * language_model.ROWS + int(rows[k, token])) * width for k in range(4)], group
            else:
                at = [(4 + k * width) * language_model.ROWS * width + (int(rows[k, token]) * width + group) * width for k in range(4)]
                chosen = member
            reach = np.exp(sum(own[i:i + width] for i in at))
            for i in at:
                slope[i:i + width] -= reach / reach.sum()
                slope[i + chosen] += 1
        expected += 0.5 * slope / np.sqrt(1 + slope ** 2)
    language_model.gradient_pass(weights, past, rows, target, 0.5)
    assert np.abs(weights - expected).max() < 1e-4


def test_changes_of_many_parts_are_summed_in_steps(spark):
    parts = [(part, block, np.full(3, part + block, np.float32).tobytes()) for part in range(150) for block in range(2)]
    changes = spark.createDataFrame(parts, "part int, block int, change binary")
    found = {r["block"]: np.frombuffer(r["change"], np.float32).tolist() for r in language_model._sum_changes(changes, 150).collect()}
    assert found == {0: [11175.0] * 3, 1: [11325.0] * 3}


def test_chances_of_all_words_sum_to_one(corpus):
    model = language_model.fit(corpus)
    rows = language_model.features(np.array([3, 1, 4]), np.array([1, 2]))
    total = np.zeros(5)
    for target in range(language_model.CLASSES):
        used = zip(language_model.steps(model.weights), language_model.choices(rows, np.full(5, target)))
        total += np.prod([language_model.chances(w, r)[np.arange(5), chosen] for w, (r, chosen) in used], axis=0)
    assert total == pytest.approx(1, abs=1e-4)
    counts = np.bincount(model.classes, model.counts)
    assert np.bincount(model.classes, model.counts / counts[model.classes])[2:].round(6).max() <= 1
    rare = sum(r["n"] for r in model.rare.collect())
    assert rare == model.rare_tokens


def test_language_model_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.fit(empty)
    assert language_model.score(empty, model).count() == 0
    one = language_model.score(spark.createDataFrame([(1, "new words")], empty.schema), model).first()
    assert (one["n_tokens"], one["n_known"]) == (3, 0) and math.isfinite(one["score"])
