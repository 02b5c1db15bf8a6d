"""Quality rules: counts against plain Python, verdicts on made-up texts."""

import random
import re
import string

from marketlens.llm import compression

WORD = r"[^\x20\x09-\x0D]+"


def slow_counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def prose(rng, n):
    """Made up: words of a small vocabulary with natural frequencies."""
    letters = "etaoinshrdlucmfwypvbgk"
    words = ["".join(rng.choices(letters, weights=range(22, 0, -1), k=rng.randint(2, 9))) for _ in range(1500)]
    return " ".join(rng.choices(words, weights=[1 / (i + 5) for i in range(1500)], k=n))


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", "\n \n", "a b c a b c", "É #* <b>\nx\n x\nx\r\nx\n", "a b \x1c c d"]
    texts += ["".join(rng.choices("ab |\n\t#é", k=rng.randint(1, 120))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] * 2,
                                 "doc_id long, text string, id string, kept int")
    found = compression.judge(docs).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        expected = slow_counts(texts[r["id"]])
        assert tuple(r[1:6]) == expected, texts[r["id"]]
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_repetitive_and_random_texts_go_and_prose_stays(spark):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=n))  # made up
    spaced = lambda text: " ".join(text[i:i + 40] for i in range(0, len(text), 40))
    cases = {
        "prose": [prose(rng, n) for n in (60, 200, 1000, 8000, 150_000)],
        "random": [spaced(noise(n)) for n in (3000, 20_000)],
        "half random": [prose(rng, 2000) + " " + spaced(noise(14_000))],
        # Every 3-word window is new here, but the words are all alike.
        "alike": [" ".join(f"item{i:05d}" for i in range(n)) for n in (300, 5000)],
    }
    rows = [(i, text, kind) for i, (kind, text) in enumerate((k, t) for k, v in cases.items() for t in v)]
    found = {r["id"]: r for r in compression.judge(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()}
    for i, text, kind in rows:
        assert found[i]["kept"] == (kind == "prose"), (kind, len(text), found[i])
        assert not found[i]["base_failed"]


def test_no_documents_no_rows(spark):
    assert compression.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
