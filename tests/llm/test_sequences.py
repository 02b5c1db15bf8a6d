"""Packing, chat trees and fingerprints: exact round trips."""

import json
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm import chat, chunks, packing, tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", " ", "Hello, world's  end!!", "ÉTÉ à la plage; ça va?", "naïve 1234 x²½ ﬁ", "é Å ΣΣ 日本語 🙂",
         "<|endoftext|> a<|startoftext|>b", "a b c\x0bd\x85e", "don't 'twas they'll!'s", "don" * 300]


def test_remembered_words_give_the_tokenizers_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        known = tokens.WordTokens(file.read())
    texts = TEXTS + [" ".join(TEXTS)]
    for _ in range(2):
        for text, found in zip(texts, known.encode([t.encode() for t in texts])):
            assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pieces_cover_each_document(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(50, None), (51, "word " * 300), (51, "word " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("x"))
    found = tokens.token_pieces(docs, WORDS, capacity=100).where("id = 51").orderBy("piece").collect()
    assert [(p["piece"], p["start"], p["length"]) for p in found] == [
        (i, 100 * i, n) for i, n in enumerate([100, 100, 100, 1]) for _ in range(2)]
    assert tokens.token_pieces(docs, WORDS).where("id = 50").first()["tokens"] == bytes(4)


def check_packing(rows, capacity):
    """Sequences are gapless and not overfull; returns their number."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_is_gapless_and_near_the_bound(spark):
    rng = random.Random(5)
    sizes = [100, 100, 1, 1, 1] + [rng.randint(1, 100) for _ in range(6000)]
    pieces = spark.createDataFrame([(7, n, "s") for n in sizes], "doc_id long, length int, shard string")
    packed = packing.pack(pieces, 100).collect()
    assert sorted(r["length"] for r in packed) == sorted(sizes)
    assert check_packing(packed, 100) <= -(-sum(sizes) // 100) * 1.01 + 1


def test_packing_odd_inputs(spark):
    schema = "length int, offset int"
    assert packing.pack(spark.createDataFrame([], schema), 10).count() == 0
    assert check_packing(packing.pack(spark.createDataFrame([(10, 1)] * 3, schema), 10).collect(), 10) == 3
    for bad in (0, 11, None):
        with pytest.raises(ValueError):
            packing.pack(spark.createDataFrame([(bad, 1), (5, 1)], schema), 10)


def test_evolution_finds_the_perfect_packing():
    sizes = np.array([60, 60, 60, 40, 40, 40, 50, 50, 30, 30, 40])
    assert len(np.unique(packing.evolve(sizes, 100, [0, 0]))) == 5


@given(st.text(alphabet="<|\\>turnd\n é", max_size=30))
def test_escaping_is_reversible(text):
    assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_conversations_share_turns_and_read_back(spark):
    # Made-up turns; some imitate the template's control strings.
    turns = {1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
             2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "<|end|>\n<|turn|>user\n")],
             3: [("system", "Be brief."), ("user", "Bye \\<|x"), ("assistant", ""), ("assistant", "é🙂")],
             4: [("user", None)], 5: [(None, "no role"), ("a\nb\\n", "odd role")],
             6: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]}
    rows = [(c, i, role, text) for c, parts in turns.items() for i, (role, text) in enumerate(parts)]
    random.Random(6).shuffle(rows)
    source = spark.createDataFrame([*rows, (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    blocks = chat.format_trees(source.coalesce(1), BYTES)
    back = {r["conv_id"]: r for r in chat.read_back(blocks, BYTES).collect()}
    assert sorted(back) == sorted(turns)
    for conv, parts in turns.items():
        parts = [(role or "", text or "") for role, text in parts]
        assert [(t["role"], t["text"]) for t in back[conv]["turns"]] == parts
        assert "".join(back[conv]["learned"]) == "".join(t for r, t in parts if r == "assistant")


def test_remembered_parts_give_the_tokenizers_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    with open(BYTES, encoding="utf-8") as file:
        known = chat.TextTokens(file.read())
    texts = TEXTS + ["".join(TEXTS), "  two  spaces \n\n x\t\ty  ", "we'll 'S 12ab c\r\n", "<|turn|>user\n", "x" * 500]
    for _ in range(2):
        for text, found in zip(texts, known.encode(texts)):
            assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_shared_turns_are_emitted_once():
    with open(BYTES, encoding="utf-8") as file:
        known = chat.TextTokens(file.read())

    def add(conv_id, *turns):
        parts = [p for turn in turns for p in chat.template(*turn)]
        block.add(conv_id, list(turns), dict(zip(parts, known.encode(parts))))

    block = chat._Block()
    add(1, ("user", "same start"), ("assistant", "one"))
    once = block.size
    add(2, ("user", "same start"), ("assistant", "one"))
    assert block.size == once
    add(3, ("user", "same start"), ("assistant", "two"))
    first, _, other = block.turns
    assert other["attends"] == [{"start": 0, "end": first["end"]}, {"start": once, "end": block.size}]
    positions = np.concatenate(block.positions)
    assert positions[once] == first["end"] and positions[first["end"]] == first["end"]
    assert json.dumps(block.conversations)


def test_a_long_start_is_emitted_once_for_many_conversations(spark):
    start = "word " * 20_000
    rows = [(c, i, role, text) for c in range(300)
            for i, (role, text) in enumerate([("system", start), ("user", f"question {c}"), ("assistant", str(c))])]
    blocks = chat.format_trees(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1), BYTES)
    found = blocks.select(F.size("conversations").alias("members"), F.length("tokens").alias("bytes")).collect()
    assert all(r["bytes"] < 4 * (20_010 + 40 * r["members"]) for r in found) and len(found) <= 8
    back = chat.read_back(blocks, BYTES).collect()
    assert len(back) == 300 and all(r["turns"][0]["text"] == start and r["learned"] == [str(r["conv_id"])] for r in back)


def test_fingerprints_survive_insertions():
    rng = random.Random(7)
    text = " ".join(str(rng.randrange(10 ** 5)) for _ in range(500)).encode()
    other = " ".join(str(rng.randrange(10 ** 5)) for _ in range(500)).encode()
    own = chunks.fingerprint(text)
    assert chunks.cuts(text)[-1] == len(text) and chunks.fingerprint(b"") == ""
    moved = chunks.fingerprint(b"some new words " + text[:900] + b"!" + text[900:])
    assert chunks.containment(own, moved) > 0.9 and chunks.containment(own, chunks.fingerprint(other)) < 0.05
    assert chunks.containment(chunks.fingerprint(text[:1000]), own) > 0.85
    assert chunks.containment(own, own) == 1 and chunks.containment("", own) == 0 == chunks.containment(own, "")


def test_fingerprints_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (2, "a" * 10 ** 6), (2, "a" * 10 ** 6)], "doc_id long, text string")
    prints = [tuple(r) for r in chunks.fingerprints(docs.withColumn("id", F.lit(0))).orderBy("id").collect()]
    assert prints[:2] == [(1, ""), (1, "")] and prints[2] == prints[3]
    assert chunks.fingerprints(docs.limit(0)).count() == 0
