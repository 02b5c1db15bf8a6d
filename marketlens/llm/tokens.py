"""Token ids of documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, text_bytes

# Words a Python worker remembers (some 200 bytes each); beyond that it starts anew.
REMEMBERED_WORDS = 500_000


class WordTokens:
    """Token ids of texts, as little-endian 32-bit numbers, by remembered words.

    For vocabularies that drop white space, so that words don't influence each other.
    A text has few different words, hence most are looked up, not encoded. ASCII and common
    Latin letters are split by the vocabulary's own pattern, and new parts go to its model many at
    a time. Words with any other character go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        self.special = [t["content"] for t in settings["added_tokens"]]
        steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
        norms = [n["type"] for n in (settings.get("normalizer") or {}).get("normalizers", [])]
        suffix = settings["model"].get("end_of_word_suffix")
        plain = suffix and norms == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        self.split = None
        if plain:
            pattern = steps[0]["pattern"]["Regex"].replace(r"[\p{L}]", "[a-zß-öø-ÿ]").replace(r"[\p{N}]", "[0-9]")
            # Letters first: no other alternative starts with one, and most parts are letters.
            self.split = re.compile("[a-zß-öø-ÿ]+|" + pattern.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"))
            as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.letters = {c: as_letters.pre_tokenize_str(chr(c))[0][0] for c in range(ord("ß"), ord("ÿ") + 1)}
            self.model = Tokenizer(self.tokenizer.model)
            self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.common = re.compile("[!-~À-ÖØ-öø-ÿ \\t\\n\\r]*")

    def parts(self, text: str) -> list[str]:
        """Keys of a text's words: lower-case parts, or a line break and the word for uncommon ones."""
        if self.usual(text):
            return self.split.findall(text.lower())
        return list(chain.from_iterable(self.split.findall(word.lower()) if self.usual(word) else ["\n" + word]
                                        for word in re.split("[ \t\n\r]+", text) if word))

    def usual(self, text: str) -> bool:
        return bool(self.split and self.common.fullmatch(text)) and not any(s in text for s in self.special)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [self.parts(t.decode()) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set(chain.from_iterable(split)).difference(self.known)
        plain = [part for part in new if part[0] != "\n"]
        for start in range(0, len(plain), 200):
            self._learn(plain[start:start + 200])
        for word in new.difference(plain):
            self.known[word] = np.array(self.tokenizer.encode(word[1:], add_special_tokens=False).ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def _learn(self, parts: list[str]) -> None:
        letters = [p if p.isascii() else p.translate(self.letters) for p in parts]
        ids = np.array(self.model.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        ids = ids.tobytes()
        for part, start, end in zip(parts, [0, *ends], ends):
            self.known[part] = ids[start:end]


_words: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The worker's memory for a vocabulary, kept from one partition to the next."""
    key = hash(definition)
    if key not in _words:
        _words.clear()
        _words[key] = WordTokens(definition)
    return _words[key]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, tokens) per piece of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file, read where the job starts. A
    document's tokens are its text's, then ``end_id``; only longer ones are cut, the last
    piece being shorter. ``tokens`` holds little-endian unsigned 32-bit ids. NULL and
    empty texts have the end token alone. Every row is a document of its own.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(4, "little")

    def prepare():
        known = word_tokens(definition)

        def batch(ids, texts):
            rows = []
            for i, tokens in zip(ids, known.encode(texts)):
                tokens += end
                for start in range(0, len(tokens), 4 * capacity):
                    piece = tokens[start:start + 4 * capacity]
                    rows.append((i, start // 4 // capacity, start // 4, len(piece) // 4, piece))
            return zip(*rows)
        return batch

    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("tokens", pa.binary())])
    return map_rows(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), prepare, schema)
