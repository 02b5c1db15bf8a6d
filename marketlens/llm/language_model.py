"""Log-probability of texts under a hashed maximum-entropy language model.

A word's chance is that of its class given the words before it, times its share of the class. The
class is found in two steps, its group and then its place there, each a softmax over hashed features: the previous word, the
previous two together, and, skipping words, the second and third before. Triggers add what was said long before: each
of the most frequent words has weights of its own that count once it has occurred earlier in the text. All weights are
trained by gradient steps on all training texts, in parts side by side whose changes are
averaged after each round.

Word counts come from all training documents. Only frequent words, of which a corpus of any
size has a bounded number, are known to every task. All others form one class; their counts
are joined to the documents' rare words by hash. Words never seen share one unseen type, with the
mass that words seen once suggest (Good-Turing).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.common import checkpoint, map_rows, text_bytes

# A frequent word makes up at least this share of all tokens: at most 2^19 words, usually a tenth of that.
FREQUENT = 2.0 ** -19
MIN_COUNT = 5
END, RARE = 0, 1
OWN_CLASS = 46          # so many of the most frequent words are classes of their own
SPELLING_CLASSES = 52   # all other frequent words, grouped by spelling
CLASSES = 2 + OWN_CLASS + SPELLING_CLASSES
WIDTH = 10              # groups of classes, and classes of a group
ROWS = 4096             # hashed features of each kind
ENDINGS = 4096
TRIGGERS = 128          # so many of the most frequent words tell, once said, about the rest of the text
TRIGGER_VALUE = 1 / 12  # many triggers are active at once, so each takes smaller steps
SPAN = 16               # words after which the triggers among them start to count
ROUNDS = 4
SMALL_PARTS, SMALL_PART_TOKENS = 8, 1 << 20
PART_TOKENS = 1 << 23   # in parts of this size, once they are more than SMALL_PARTS
TOKENS_AT_ONCE = 65536
TOKENS_HELD = 1 << 18   # encoded texts that a training task gathers before it takes steps on them
BLOCK = 1 << 14         # weights that are summed as one
PARTS_SUMMED = 64       # parts whose changes one task sums
TALLY = 300_000


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts: words between ASCII white space, A-Z lower-cased."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                tally.update(text.as_py().lower().split())
                if len(tally) > TALLY:
                    yield pa.RecordBatch.from_arrays([pa.array(tally, pa.binary()), pa.array(tally.values(), pa.int64())], schema=schema)
                    tally.clear()
        yield pa.RecordBatch.from_arrays([pa.array(tally, pa.binary()), pa.array(tally.values(), pa.int64())], schema=schema)

    return docs.select(text_bytes(text_col)).mapInArrow(run, from_arrow_schema(schema)) \
               .groupBy("word").agg(F.sum("n").alias("n"))


def spelling_classes(words: list[bytes], classes: int, sample: int = 10_000, size: int = 256) -> np.ndarray:
    """Group words by their hashed letter pairs and triples (cosine k-means on the first ``sample``)."""
    def vectors(part: list[bytes]) -> np.ndarray:
        out = np.zeros((len(part), size), np.float32)
        for row, word in zip(out, part):
            framed = b"^" + word[:40] + b"$"
            for i in range(len(framed) - 1):
                row[crc32(framed[i:i + 2]) % size] += 1
                row[crc32(framed[i:i + 3]) % size] += 1
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    first = vectors(words[:sample])
    centres = first[np.random.default_rng(0).permutation(len(first))[:classes]]
    for _ in range(10):
        own = (first @ centres.T).argmax(axis=1)
        sums = np.array([first[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return np.concatenate([(vectors(words[i:i + sample]) @ centres.T).argmax(axis=1)
                           for i in range(0, len(words), sample)])


class Codes(dict):
    """Frequent words by rank; other words get a number for their last three bytes."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + crc32(word[-3:]) % ENDINGS


def features(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Four feature rows for each word and each text's end, from the words before them.

    ``codes`` are the words of several texts in a row, ``lengths`` their word counts.
    """
    starts = np.cumsum(lengths) - lengths
    padded = np.zeros(len(codes) + 4 * len(lengths), np.uint64)  # three blanks before and the end after each text
    owner = np.repeat(np.arange(len(lengths)), lengths)
    padded[np.arange(len(codes)) + 4 * owner + 3] = codes + 1
    tokens = np.repeat(np.arange(len(lengths)), lengths + 1)
    at = np.arange(len(tokens)) + 3 * tokens + 3
    one, two, three = padded[at - 1], padded[at - 2], padded[at - 3]
    mix = np.uint64(0x9E3779B97F4A7C15)
    hashed = [one * mix, (one * np.uint64(1_000_003) + two + np.uint64(7)) * mix, two * mix, three * mix]
    return np.stack([(h >> np.uint64(65 - ROWS.bit_length())).astype(np.int64) for h in hashed])


def triggers(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The span of each word and each text's end, and for each span the triggers said before it in its text."""
    spans = lengths // SPAN + 1
    first = np.cumsum(spans) - spans
    ends = np.cumsum(lengths + 1)
    span = np.repeat(first, lengths + 1) + (np.arange(len(codes) + len(lengths)) - np.repeat(ends - lengths - 1, lengths + 1)) // SPAN
    said = np.zeros((spans.sum() + 1, TRIGGERS), np.int32)
    known = codes < TRIGGERS
    said[np.delete(span, ends - 1)[known] + 1, codes[known]] = 1
    np.cumsum(said, axis=0, out=said)
    return span, (said[:-1] > np.repeat(said[first], spans, axis=0)) * np.float32(TRIGGER_VALUE)


FEATURE_WEIGHTS = 4 * ROWS * WIDTH * (1 + WIDTH)
TRIGGER_WEIGHTS = TRIGGERS * WIDTH * (1 + WIDTH)


def steps(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Views of the features' weights: by kind, row and group; and by kind, row in that group, and class."""
    top = 4 * ROWS * WIDTH
    return weights[:top].reshape(4, ROWS, WIDTH), weights[top:FEATURE_WEIGHTS].reshape(4, ROWS * WIDTH, WIDTH)


def trigger_steps(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Views of the triggers' weights: by trigger and group; and by trigger, and group and class."""
    own = weights[FEATURE_WEIGHTS:]
    return own[:TRIGGERS * WIDTH].reshape(TRIGGERS, WIDTH), own[TRIGGERS * WIDTH:].reshape(TRIGGERS, WIDTH * WIDTH)


def choices(rows: np.ndarray, target: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """For each of the two steps, the weight rows in use and what was chosen."""
    group, member = np.divmod(target, WIDTH)
    return (rows, group), (rows * WIDTH + group, member)


def chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Chance of each choice, one row per token."""
    reach = weights[0].take(rows[0], axis=0)
    for kind, r in zip(weights[1:], rows[1:]):
        reach += kind.take(r, axis=0)
    np.exp(np.clip(reach, -40, 40, out=reach), out=reach)
    reach /= (reach @ np.ones(WIDTH, np.float32))[:, None]
    return reach


def slopes(rows: np.ndarray, miss: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``miss``, one column per choice, over the tokens of each row."""
    sums = np.zeros((size, WIDTH // 2), complex)  # two choices are added at once, as the parts of a complex number
    for total, pair in zip(sums.T, miss.view(complex).T):
        np.add.at(total, rows, pair)
    return sums.view(float).astype(np.float32)


def climb(weights: np.ndarray, squares: np.ndarray, slope: np.ndarray, rate: float) -> None:
    """One adaptive gradient step."""
    squares += slope * slope
    slope *= rate
    slope /= np.sqrt(squares)
    weights += slope


def used(weights: np.ndarray, rows: np.ndarray, target: np.ndarray, said: tuple[np.ndarray, np.ndarray] | None):
    """For each of the two steps: tables of weights, the row of each in use, and what was chosen.

    With triggers, a last table holds their sums for each span.
    """
    for step, (own, (part, chosen)) in enumerate(zip(steps(weights), choices(rows, target))):
        tables, at = list(own), list(part)
        if said:
            tables.append((said[1] @ trigger_steps(weights)[step]).reshape(-1, WIDTH))
            at.append(choices(said[0], target)[step][0])
        yield tables, at, chosen


def some(said: tuple[np.ndarray, np.ndarray] | None, now: slice) -> tuple[np.ndarray, np.ndarray] | None:
    """The triggers of some of the tokens."""
    if said is None:
        return None
    span = said[0][now]
    return span - span[0], said[1][span[0]:span[-1] + 1]


def gradient_pass(weights: np.ndarray, past: np.ndarray, rows: np.ndarray, target: np.ndarray, rate: float,
                  said: tuple[np.ndarray, np.ndarray] | None = None) -> None:
    """Adaptive gradient steps over the tokens; changes ``weights`` and the squared slopes in ``past``.

    ``said`` are the tokens' triggers; without them, only the features' weights are used and trained.
    """
    for start in range(0, len(target), TOKENS_AT_ONCE):
        now = slice(start, start + TOKENS_AT_ONCE)
        active = some(said, now)
        for step, (tables, at, chosen) in enumerate(used(weights, rows[:, now], target[now], active)):
            miss = -chances(tables, at).astype(float)
            miss.ravel()[np.arange(0, miss.size, WIDTH) + chosen] += 1
            for kind, square, r in zip(tables, steps(past)[step], at):
                climb(kind, square, slopes(r, miss, len(kind)), rate)
            if active:
                slope = active[1].T @ slopes(at[-1], miss, len(tables[-1])).reshape(len(active[1]), -1)
                climb(trigger_steps(weights)[step], trigger_steps(past)[step], slope, rate)


@dataclass
class LanguageModel:
    words: list[bytes]        # frequent words, most frequent first
    counts: np.ndarray
    classes: np.ndarray       # of each frequent word
    texts: int                # training texts, each with one end token
    tokens: int
    types: int
    rare_tokens: int
    unseen: float             # share of the rare class that unseen words get
    rare: DataFrame           # (hash, n) of all other training words
    weights: np.ndarray | None = None  # see steps()

    def codes(self) -> Codes:
        return Codes(zip(self.words, range(len(self.words))))

    def targets(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Class of each token, with an end after each text."""
        own = np.append(self.classes, RARE)[np.minimum(codes, len(self.words))]
        return np.insert(own, np.cumsum(lengths), END)


def fit(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the words of all ``docs`` and train the class weights on all of them."""
    counts = checkpoint(word_counts(docs, text_col))
    texts = docs.count()
    seen, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = F.col("n") >= max(MIN_COUNT, (seen + texts) * FREQUENT)
    known = sorted(((r["n"], bytes(r["word"])) for r in counts.where(frequent).collect()), reverse=True)
    rare_words, rare_tokens, once = counts.where(~frequent).agg(
        F.count("n"), F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") == 1, 1))).first()
    words = [w for _, w in known]
    classes = np.arange(2, 2 + len(words))
    if len(words) > OWN_CLASS:
        classes[OWN_CLASS:] = 2 + OWN_CLASS + spelling_classes(words[OWN_CLASS:], SPELLING_CLASSES)
    model = LanguageModel(
        words, np.array([n for n, _ in known], np.int64), classes, texts, seen + texts, types + bool(texts), rare_tokens,
        (once + 1) / (rare_tokens + 2), counts.where(~frequent).select(F.xxhash64("word").alias("hash"), "n"))
    model.weights = _train(docs, model, text_col)
    return model


def _train(docs: DataFrame, model: LanguageModel, text_col: str) -> np.ndarray:
    words, classes = model.words, model.classes
    stored = np.min_scalar_type(len(words) + ENDINGS)  # two bytes a word for most corpora

    def encode():
        codes = Codes(zip(words, range(len(words))))

        def batch(texts):
            split = [t.lower().split() for t in texts]
            return [[np.fromiter(map(codes.__getitem__, w), stored, len(w)).tobytes() for w in split]]
        return batch

    parts = max(1, min(SMALL_PARTS, -(-model.tokens // SMALL_PART_TOKENS)), -(-model.tokens // PART_TOKENS))
    encoded = checkpoint(map_rows(docs.select(text_bytes(text_col)), encode, pa.schema([("codes", pa.binary())]))
                         .repartition(parts))
    weights = np.zeros(FEATURE_WEIGHTS + TRIGGER_WEIGHTS, np.float32)
    for turn in range(ROUNDS):
        sent = docs.sparkSession.sparkContext.broadcast(weights)
        changes = encoded.mapInArrow(_part_change(sent, np.append(classes, RARE), stored, 0.5 / (1 + turn)), from_arrow_schema(CHANGE))
        for row in _sum_changes(changes, parts).collect():
            start = row["block"] * BLOCK
            weights[start:start + BLOCK] += np.frombuffer(row["change"], np.float32) / np.float32(model.tokens)
        sent.destroy()  # the next round has its own; this one would stay on every machine's disk
    return weights


# Changes of a block of weights, times the tokens they were learned from.
CHANGE = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("change", pa.binary())])


def _changes(part: int, blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, change in blocks.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                                          pa.array([change.astype(np.float32).tobytes()], pa.binary())], schema=CHANGE)


def _part_change(sent: Broadcast, own_classes: np.ndarray, stored: np.dtype, rate: float):
    """Function that trains the weights ``sent`` on one part's encoded texts and yields the changed blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        new, past = weights.copy(), np.ones(len(weights), np.float32)
        held, size, tokens = [], 0, 0

        def learn() -> None:
            codes, lengths = np.concatenate(held, dtype=np.int64), np.array([len(t) for t in held])
            target = np.insert(own_classes[np.minimum(codes, len(own_classes) - 1)], np.cumsum(lengths), END)
            gradient_pass(new, past, features(codes, lengths), target, rate, triggers(codes, lengths))

        for batch in batches:
            for text in batch.column(0):
                held.append(np.frombuffer(text.as_py(), stored))
                size += len(held[-1]) + 1
                if size >= TOKENS_HELD:
                    learn()
                    held, size, tokens = [], 0, tokens + size
        if held:
            learn()
        change = (new - weights) * np.float32(tokens + size)
        yield from _changes(TaskContext.get().partitionId(), {
            i: part for i, part in enumerate(np.split(change, range(BLOCK, len(change), BLOCK))) if part.any()})

    return run


def _sum_changes(changes: DataFrame, parts: int) -> DataFrame:
    """One change per block: sums of up to ``PARTS_SUMMED`` parts, then sums of those, and so on."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, dict[int, np.ndarray]] = {}
        for batch in batches:
            for part, block, change in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = sums.setdefault(part, {})
                own[block] = own.get(block, 0.0) + np.frombuffer(change.as_py(), np.float32).astype(float)
        for part, blocks in sums.items():
            yield from _changes(part, blocks)

    while True:
        parts = -(-parts // PARTS_SUMMED)
        changes = (changes.withColumn("part", F.floor(F.col("part") / PARTS_SUMMED).cast("int"))
                   .repartition("part", "block").mapInArrow(add, from_arrow_schema(CHANGE)))
        if parts <= 1:
            return changes


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: (id, n_tokens, n_known, base_score, score), scores as log10.

    Tokens are the words and one end. ``n_known`` counts those of the training texts.
    ``base_score`` is that of add-one word frequencies, ``score`` the model's. NULL and
    empty texts have the end alone. Every row gets its own result, repeated ones too.
    """
    words, weights, classes = model.words, model.weights, model.classes
    ends = model.texts
    log_base = np.log10(model.counts + 1.0)
    in_class = np.bincount(classes, model.counts, CLASSES) if len(words) else np.ones(CLASSES)
    log_own = np.log10(model.counts / in_class[classes])

    def prepare():
        codes_of, n = Codes(zip(words, range(len(words)))), len(words)
        base_of, own_of, class_of = np.append(log_base, 0), np.append(log_own, 0), np.append(classes, RARE)

        def batch(rows, ids, texts):
            split = [t.lower().split() for t in texts]
            lengths = np.array([len(w) for w in split])
            codes = np.fromiter(map(codes_of.__getitem__, chain.from_iterable(split)), np.int64, lengths.sum())
            place = np.minimum(codes, n)
            target = np.insert(class_of[place], np.cumsum(lengths), END)
            log_chance = np.zeros(len(target))
            at, said = features(codes, lengths), triggers(codes, lengths)
            for start in range(0, len(target), TOKENS_AT_ONCE):
                part = slice(start, start + TOKENS_AT_ONCE)
                for tables, rows_used, chosen in used(weights, at[:, part], target[part], some(said, part)):
                    log_chance[part] += np.log10(chances(tables, rows_used)[np.arange(len(chosen)), chosen])
            token_text = np.repeat(np.arange(len(texts)), lengths + 1)
            word_text = np.repeat(np.arange(len(texts)), lengths)
            scores = np.bincount(token_text, log_chance, len(texts)) + np.bincount(word_text, own_of[place], len(texts))
            base = np.bincount(word_text, base_of[place], len(texts)) + np.log10(ends + 1)
            known = np.bincount(word_text, place < n, len(texts)).astype(int) + (ends > 0)
            is_rare = place == n
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in compress(chain.from_iterable(split), is_rare.tolist())),
                                 np.uint64, is_rare.sum()).view(np.int64)
            rare = np.split(hashes, np.cumsum(np.bincount(word_text[is_rare], minlength=len(texts)))[:-1])
            return (rows, ids, lengths + 1, known, base, scores, rare)
        return batch

    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])
    source = docs.select(F.monotonically_increasing_id(), F.col(id_col).cast("long"), text_bytes(text_col))
    # A text's id and sums ride on its first rare word; a text without any gets a row that matches none.
    spread = map_rows(source, prepare, schema).select(
        "row", "id", "n_tokens", "n_known", "base", "score", F.posexplode_outer("rare").alias("at", "hash"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    spread = spread.select("row", F.col("hash").isNotNull().alias("word"),
                           F.coalesce("hash", F.xxhash64("row")).alias("hash"),
                           F.when(first, F.struct("id", "n_tokens", "n_known", "base", "score")).alias("own"))
    joined = spread.join(model.rare, "hash", "left")
    return joined.groupBy("row").agg(
        F.max("own.id").alias("id"),
        F.sum("own.n_tokens").alias("n_tokens"),
        (F.sum("own.n_known") + F.count(F.when(F.col("word"), F.col("n")))).alias("n_known"),
        F.sum(F.coalesce("own.base", F.lit(0.0)) + _rare_sum(F.log10(F.coalesce(F.col("n"), F.lit(0)) + 1.0))).alias("base"),
        F.sum(F.coalesce("own.score", F.lit(0.0)) + _rare_sum(
            F.when(F.col("n").isNull(), F.log10(F.lit(float(model.unseen))))
            .otherwise(F.log10(F.col("n") * F.lit((1 - model.unseen) / max(1, model.rare_tokens)))))).alias("score"),
    ).select("id", "n_tokens", "n_known",
             (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.types + 1)))).alias("base_score"), "score")


def _rare_sum(value: Column) -> Column:
    return F.when(F.col("word"), value).otherwise(F.lit(0.0))
