"""Near-duplicate groups, benchmark passages and boilerplate lines against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, lines, simhash
from marketlens.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def slow_simhash(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """Smallest reachable id per id, over all pairs with up to three differing bits."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for (i, a), (j, b) in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {i: find(i) for i in root}


def test_simhash_follows_its_definition():
    rng = random.Random(1)
    texts = ["", " \t", "One", "two words", "É É É x y", "a b c d " * 50]
    texts += [" ".join(rng.choices("abcdefgh", k=n)) for n in range(1, 40)]
    assert [simhash.simhash(t.encode()) for t in texts] == [slow_simhash(t) for t in texts]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    base = [" ".join(str(rng.randrange(10 ** 6)) for _ in range(300)) for _ in range(6)]
    texts = [None, "", "short", "Short", "short"] + base + base[:2]
    for text in base:
        words = text.split()
        for _ in range(8):
            words[rng.randrange(len(words))] = str(rng.random())
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("fingerprint", F.lit("another column"))
    got = {r["id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, slow_simhash(t)) for i, t in rows]
    expected = groups_of(prints)
    assert got == {i: (p, expected[i]) for i, p in prints}
    assert len(set(expected.values())) < len(rows) - 10


def test_anchors_miss_no_pair_of_fingerprints(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(60):
        start = rng.getrandbits(64)
        for _ in range(5):
            values.add(start)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                start ^= 1 << bit
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    pairs = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) % 2 ** 64).bit_count() <= 3}
    assert {tuple(p) for p in pairs} == expected and len(expected) > 50


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "same text here"), (3, "Same text  here"), (3, "same text here"), (9, "another one"), (None, "same text here")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = [tuple(r) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(r[0] for r in kept if r[0] is not None) == [3, 9]


def test_near_duplicates_of_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 501), (501, 500)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {501: 500}
    assert {k: v for k, v in got.items() if k != v} == expected


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_hits(text, items, n=10):
    words, hits, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(n, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hits |= set(range(i, i + size))
                found.add(str(item))
    return len(words), sorted(hits), sorted(found)


def test_benchmark_hits_match_brute_force(spark):
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(["red", "Blue", "green", "ÉTÉ", "été", "x1"]) + rng.choice(["", ",", "!\n"]) for _ in range(n))
    items = [(i, prose(rng.randint(8, 40))) for i in range(12)]
    items += [(20, "only four odd words"), (21, "single"), (22, "..."), (23, None), (24, items[0][1]), (25, "a b c d e f g h i")]
    texts = [None, "", "...", "single", "SINGLE file", "only, four odd: words", "only four odd", "x a b c d e f g h i"]
    for _ in range(40):
        own = items[rng.randrange(12)][1].split(" ")
        cut = rng.randrange(len(own))
        texts.append(f"{prose(rng.randint(0, 30))} {' '.join(own[cut:cut + rng.randint(5, 25)])} {prose(rng.randint(0, 9))}")
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("items", F.lit(1)).withColumn("window", F.lit(2))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["id"]: (r["n_words"], r["hits"], r["items"]) for r in decontaminate.find_hits(docs, benchmark).collect()}
    expected = {i: slow_hits(t, items) for i, t in enumerate(texts)}
    assert got == expected
    clean = {i for i, (_, hits, _) in expected.items() if not hits}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == clean and kept.columns == docs.columns
    assert 5 < len(clean) < len(texts) - 5


def test_hit_words_are_cut_out(spark):
    text = "Keep this. (Cut, these words) here!"
    row = spark.createDataFrame([(text, [2, 3, 4]), (text, [])], "text string, hits array<int>")
    assert [r[0] for r in row.select(decontaminate.cut_hits(F.col("text"), F.col("hits"))).collect()] == ["Keep this) here!", text]


@pytest.mark.parametrize("docs,items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_hits_with_an_empty_table(spark, docs, items):
    found = decontaminate.find_hits(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r["id"], r["n_words"], r["hits"]) for r in found.collect()] == [(i, 2, []) for i, _ in docs]


def test_boilerplate_is_relative_to_the_host(spark):
    pages = [(i, "a", f"Menu \nstory {i}\n\nMenu") for i in range(8)] + [(i, "a", f"story {i}") for i in range(8, 12)]
    pages += [(20 + i, "b", f"b {i}\n" + ("Menu" if i == 0 else "x")) for i in range(3)]
    pages += [(30 + i, None, f"Legal\nn {i}") for i in range(6)] + [(40, "a", None), (41, "a", "")]
    docs = spark.createDataFrame(pages, "doc_id long, host string, text string").withColumn("lines", F.lit(0))
    cleaned = lines.drop_boilerplate(docs, "host", max_ratio=0.5, min_pages=3, dropped_col="dropped")
    got = {r["doc_id"]: (r["text"], r["dropped"]) for r in cleaned.collect()}
    assert cleaned.columns == ["doc_id", "host", "text", "lines", "dropped"] and len(got) == len(pages)
    assert got[0] == ("story 0\n", 2) and got[9] == ("story 9", 0)
    assert got[20] == ("b 0\nMenu", 0) and got[30] == ("n 0", 1)
    assert got[40] == (None, 0) and got[41] == ("", 0)
    assert lines.drop_boilerplate(docs.limit(0), "host").count() == 0


def test_copies_of_a_page_are_not_boilerplate(spark):
    pages = [(i, "a", f"Menu\nstory {i}") for i in range(10)]
    pages += [(20 + i, "a", "Menu\ncopied story\n" + "\n" * (i % 2) + "its end ") for i in range(30)]
    docs = spark.createDataFrame(pages, "doc_id long, host string, text string")
    got = {r["doc_id"]: r["text"].split() for r in lines.drop_boilerplate(docs, "host", max_ratio=0.1).collect()}
    assert got == {i: text.split()[1:] for i, _, text in pages}


def test_licence_notes_and_repeated_passages_go(spark):
    passage, notice = " ".join(f"word{i}" for i in range(60)), "All rights reserved."
    extra = {**{i: notice for i in range(10)}, **{i: passage for i in range(10, 20)}, **{i: "Yes." for i in range(20, 24)}}
    pages = [(i, "a", f"story {i}\n{extra.get(i, f'end {i}')}") for i in range(1000)]
    docs = spark.createDataFrame(pages, "doc_id long, host string, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_boilerplate(docs, "host").collect()}
    assert got == {i: f"story {i}" if i < 20 else text for i, _, text in pages}


def test_short_lines_need_a_larger_share(spark):
    # Made up: "And." ends one page in thirty by chance, "Next page" stands on half of them.
    pages = [(i, "small" if i % 5 else "large", "\n".join(
        [f"story number {i}", *["And."] * (i % 30 == 0 or i % 30 == 1), *["Next page"] * (i % 4 < 2), *["See our terms of use"] * (i % 40 < 6)]))
        for i in range(3000)]
    docs = spark.createDataFrame(pages, "doc_id long, host string, text string")
    left = {line for r in lines.drop_boilerplate(docs, "host").collect() for line in r["text"].split("\n")[1:]}
    assert left == {"And."}
