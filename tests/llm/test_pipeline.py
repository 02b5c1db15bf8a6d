"""The whole pipeline on a small corpus."""

import random

import numpy as np

import corpus_pipeline


def write_corpus(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(f"answer{i}" for i in range(20)))], "item_id string, text string") \
         .write.parquet(f"{folder}/benchmark.parquet")


def test_sequences_can_be_built_from_the_result(spark, scratch_dir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(corpus_pipeline.vocabulary("word_bpe_49k.json"))
    rng = random.Random(3)
    texts = {i: " ".join("".join(rng.choices(["ka", "mo", "ti", "ru", "sel"], k=rng.randint(1, 3))) for _ in range(rng.choice([40, 300, 3000])))
             for i in range(60)}
    leaked = " ".join(f"answer{i}" for i in range(20))
    rows = [(i, t, "aa", "s", len(t)) for i, t in texts.items()] + [(100, texts[0], "aa", "s", 1), (101, texts[1] + " " + leaked, "aa", "s", 1)]
    write_corpus(spark, scratch_dir, rows)
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert 100 not in {r["doc_id"] for r in pieces} and {r["doc_id"] for r in pieces} <= {*texts, 101}
    sequences, documents = {}, {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert len(sequence) == r["offset"] and len(ids) == r["length"]
        sequence += ids
        documents.setdefault(r["doc_id"], {})[r["start"]] = ids
    assert max(map(len, sequences.values())) <= 2048
    assert len(documents) >= 55
    for i, parts in documents.items():
        if i in texts:
            whole = [t for start in sorted(parts) for t in parts[start]]
            assert whole == tokenizer.encode(texts[i], add_special_tokens=False).ids + [0]


def test_an_empty_corpus_gives_no_sequences(spark, scratch_dir):
    write_corpus(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
