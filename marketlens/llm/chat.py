"""Chat conversations as token trees for training.

Conversations with the same first turns share them: sorted by their turns, they form
a prefix tree whose depth-first order is the sorted order. The tree is cut into blocks of
bounded size. Within a block every turn on a shared path is emitted once. Each turn has
position ids that go on from its parent's, and may attend to the token intervals of its
ancestors and itself, so that a model sees each conversation as if it stood alone.

Template of a turn: ``<|turn|>role``, a line break, the text, ``<|end|>``, a line break. Control
strings inside a role or text can't be mistaken for it: a backslash goes between ``<`` and
``|``, and one more where backslashes stand there already, which can be undone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.common import map_rows

START, END = "<|turn|>", "<|end|>\n"
LEARNED = "assistant"
BLOCK_TOKENS = 16_384
BLOCK_CONVERSATIONS = 4096
CONVERSATIONS_AT_ONCE = 256

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
BLOCK = pa.schema([
    ("tokens", pa.binary()),       # little-endian unsigned 32-bit ids
    ("positions", pa.binary()),    # likewise, one per token
    ("loss", pa.binary()),         # one byte per token: 1 for the text of assistant turns
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", pa.list_(INTERVAL))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
])


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[dict[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append({"role": unescape(role).replace("\\n", "\n").replace("\\b", "\\"),
                      "text": unescape(text.removesuffix(END))})
    return turns


# Parts that a byte-level vocabulary's own pattern makes of texts in these characters.
COMMON = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*")
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+")
REMEMBERED_PARTS = 500_000
LONG_PART = 100         # characters of parts that aren't remembered


class TextTokens:
    """Token ids of texts, as little-endian 32-bit numbers, from a byte-level vocabulary.

    Parts of common texts are remembered, new ones encoded many at a time. Other texts, and those of
    vocabularies with other rules, go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.known: dict[str, bytes] = {}
        self.tokenizer = _tokenizer(definition)
        settings = json.loads(definition)
        rule = settings.get("pre_tokenizer") or {}
        self.usual = (settings.get("normalizer") is None and rule.get("type") == "ByteLevel" and rule.get("use_regex")
                      and not rule.get("add_prefix_space"))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [PARTS.findall(t) if self.usual and COMMON.fullmatch(t) else [t] for t in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = np.array(found.ids, "<u4").tobytes()
        joined = [b"".join(map(self.known.__getitem__, parts)) for parts in split]
        for text in new:
            if len(text) > LONG_PART:
                del self.known[text]
        return joined


class _Block:
    """One block while conversations are added to it in sorted order."""

    def __init__(self):
        self.tokens: list[bytes] = []
        self.size = self.first_size = 0
        self.positions: list[np.ndarray] = []
        self.loss = bytearray()
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the last conversation, with their numbers

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoded: dict[str, bytes]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            head, body, tail = (encoded[part] for part in template(role, text))
            above = self.turns[self.path[-1][1]]["attends"] if self.path else []
            start, size = self.size, (len(head) + len(body) + len(tail)) // 4
            before = sum(i["end"] - i["start"] for i in above)
            own = {"start": start, "end": start + size}
            if above and above[-1]["end"] == start:
                own["start"], above = above[-1]["start"], above[:-1]
            self.tokens += [head, body, tail]
            self.size += size
            self.positions.append(np.arange(before, before + size, dtype="<u4"))
            self.loss += bytes(len(head) // 4) + bytes([role == LEARNED]) * (len(body) // 4) + bytes(len(tail) // 4)
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": start + size, "attends": [*above, own]})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})
        self.first_size = self.first_size or self.size

    def full(self) -> bool:
        """The first conversation's tokens don't count, so that a long start is shared by many."""
        return self.size - self.first_size >= BLOCK_TOKENS or len(self.conversations) >= BLOCK_CONVERSATIONS

    def batch(self) -> pa.RecordBatch:
        columns = [b"".join(self.tokens), b"".join(p.tobytes() for p in self.positions), bytes(self.loss), self.turns, self.conversations]
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, BLOCK)], schema=BLOCK)


def template(role: str, text: str) -> tuple[str, str, str]:
    """Head, body and tail of a turn."""
    name = role.replace("\\", "\\b").replace("\n", "\\n")
    return f"{START}{escape(name)}\n", escape(text), END


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_trees(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Blocks of merged conversations, as described by ``BLOCK``.

    ``conversations`` has a row per turn: conv_id, turn, role, text. ``vocabulary`` is the path
    of a lossless (byte-level) ``tokenizers`` file. Turns follow their number; rows that share
    one each count, ordered by role and text. NULL roles and texts are empty, NULL turn
    numbers come first, rows with a NULL conv_id are left out. Each conversation is in one
    block, whole. The rows are dealt by their turns and then their id, so conversations that share
    a first turn, or all of them, spread over many tasks. Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block = TextTokens(definition), _Block()
        for batch in batches:
            for start in range(0, batch.num_rows, CONVERSATIONS_AT_ONCE):
                part = batch.slice(start, CONVERSATIONS_AT_ONCE)
                found = [(conv_id, [(t["role"], t["text"]) for t in turns])
                         for conv_id, turns in zip(*(c.to_pylist() for c in part.columns))]
                parts = list({p for _, turns in found for turn in turns for p in template(*turn)})
                encoded = dict(zip(parts, tokens.encode(parts)))
                for conv_id, turns in found:
                    block.add(conv_id, turns, encoded)
                    if block.full():
                        yield block.batch()
                        block = _Block()
        if block.conversations:
            yield block.batch()

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (conversations.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    return (whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
            .mapInArrow(run, from_arrow_schema(BLOCK)))


def read_back(blocks: DataFrame, vocabulary: str) -> DataFrame:
    """(conv_id, formatted, turns, learned) of every conversation in ``blocks``.

    ``formatted`` is what the conversation's last turn attends to, in order, as text; ``turns`` are the
    roles and texts parsed from it; ``learned`` are the texts under the loss mask.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def prepare():
        tokenizer = _tokenizer(definition)

        def batch(tokens, losses, turns, conversations):
            ids, formatted, parsed, learned = [], [], [], []
            for t, l, nodes, members in zip(tokens, losses, turns, conversations):
                t, l = np.frombuffer(t, "<u4"), np.frombuffer(l, bool)
                spans = [slice(n["start"], n["end"]) for n in nodes]
                texts = tokenizer.decode_batch([t[s].tolist() for s in spans], skip_special_tokens=False)
                roles_and_texts = [parse(text) for text in texts]
                bodies = tokenizer.decode_batch([t[s][l[s]].tolist() for s in spans], skip_special_tokens=False)
                masked = [[unescape(body)] if l[s].any() else [] for body, s in zip(bodies, spans)]
                at = {s.start: i for i, s in enumerate(spans)} | {spans[-1].stop: len(spans)}
                for member in members:
                    path = [i for span in nodes[member["last_turn"]]["attends"] for i in range(at[span["start"]], at[span["end"]])]
                    ids.append(member["conv_id"])
                    formatted.append("".join(texts[i] for i in path))
                    parsed.append([turn for i in path for turn in roles_and_texts[i]])
                    learned.append([text for i in path for text in masked[i]])
            return ids, formatted, parsed, learned
        return batch

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return map_rows(blocks.select("tokens", "loss", "turns", "conversations"), prepare, pa.schema([
        ("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(turn)), ("learned", pa.list_(pa.string()))]))
