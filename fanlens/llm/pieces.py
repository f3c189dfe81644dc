"""Encoding and decoding with a SentencePiece BPE model.

Byte-pair merges leave exactly one last token for every prefix of a text: the
vocabulary entry ending there that could stand beside the last token of the
prefix before it. An automaton finds the entries that end at each character, a
test of neighbouring pairs picks the one that fits, and the ids are read
backwards from the end. Merges never join a character to a following space mark,
so texts are encoded word by word, and frequent words are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: During a task, a Python worker keeps the words of two generations of this size, and so many
#: neighbouring pairs before it starts anew.
KEPT_WORDS = 150_000
KEPT_PAIRS = 500_000


class Vocabulary(NamedTuple):
    """What encoding needs from a model file; about as large as the file."""

    texts: list[str | None]
    orders: list[float]
    byte_ids: list[int]
    begin: int
    end: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a BPE model with byte fallback and no text normalisation."""
    model = SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
               for i in range(size)]
    bytes_of = {model.id_to_piece(i): i for i in range(size) if model.is_byte(i)}
    if len(bytes_of) != 256:
        raise ValueError(f"{path} has no byte fallback")
    return Vocabulary([None if special[i] else model.id_to_piece(i) for i in range(size)],
                      [-model.get_score(i) for i in range(size)],
                      [bytes_of[f"<0x{b:02X}>"] for b in range(256)], model.bos_id(), model.eos_id())


class PieceCodec:
    """Encodes texts to ids and back, as the model's own library does."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        texts = vocabulary.texts
        self.ids = {t: i for i, t in enumerate(texts) if t is not None}
        if any(MARK in t.lstrip(MARK) for t in self.ids):
            raise ValueError("an entry of the vocabulary joins two words")
        # Merges happen in this order; single characters are there from the start.
        ranked = sorted((i for i in self.ids.values() if len(texts[i]) > 1), key=lambda i: (vocabulary.orders[i], i))
        self.made = [-1] * len(texts)
        for order, i in enumerate(ranked):
            self.made[i] = order
        self.halves: list[tuple[int, int] | None] = [None] * len(texts)
        self.matches = ahocorasick.Automaton()
        for text, i in self.ids.items():
            if len(text) == 1 or self._halve(i):
                self.matches.add_word(text, (len(text), i))
        self.matches.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # A line break that is in no entry always stands alone, so words end there too.
        alone = not any("\n" in t for t in self.ids)
        self.pattern = re.compile(r"\n| *[^ \n]+| +" if alone else r" *[^ ]+| +")
        self.decoded = [b"" if t is None else t.replace(MARK, " ").encode() for t in texts]
        for value, i in enumerate(vocabulary.byte_ids):
            self.decoded[i] = bytes([value])

    def forget(self) -> None:
        """Drop the words and pairs met so far."""
        self.pairs, self.words, self.older = {}, {}, {}

    def _halve(self, token: int) -> bool:
        """Merge the entry's own characters; keep the last merge if it makes the entry."""
        symbols = [self.ids.get(c) for c in self.vocabulary.texts[token]]
        if None in symbols:
            return False
        texts = self.vocabulary.texts
        while len(symbols) > 1:
            merges = [(self.made[j], at, j) for at in range(len(symbols) - 1)
                      if (j := self.ids.get(texts[symbols[at]] + texts[symbols[at + 1]])) is not None]
            if not merges:
                return False
            _, at, j = min(merges)
            self.halves[token] = (symbols[at], symbols[at + 1])
            symbols[at:at + 2] = [j]
        return symbols[0] == token

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their texts stand side by side.

        Their merges are undone, the latest first. Two parts that face each other
        would have merged if their joint text came before the merge just undone.
        """
        a, b, bound = left, right, float("inf")
        texts, made = self.vocabulary.texts, self.made
        while True:
            joint = self.ids.get(texts[a] + texts[b])
            if joint is not None and made[joint] < bound:
                return False
            if made[a] < 0 and made[b] < 0:
                return True
            if made[a] > made[b]:
                bound, a = made[a], self.halves[a][1]
            else:  # of equal merges the left one comes first
                bound, b = made[b] + 1, self.halves[b][0]

    def encode_word(self, word: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of a word with its space marks."""
        last: list[int | None] = [None] * (len(word) + 1)
        lengths = [1] * (len(word) + 1)
        pairs, size = self.pairs, len(self.made)
        for at, (length, token) in self.matches.iter(word):
            end = at + 1
            if last[end] is not None:
                continue
            before = last[end - length]
            if before is not None:
                pair = before * size + token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= KEPT_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.fits(before, token)
                if not fits:
                    continue
            last[end], lengths[end] = token, length
        found = []
        end = len(word)
        while end:
            if last[end] is None:
                found += [self.vocabulary.byte_ids[b] for b in reversed(word[end - 1].encode())]
            else:
                found.append(last[end])
            end -= lengths[end]
        return np.array(found[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit integers, without begin and end."""
        if not text:
            return b""
        words, found = self.words, []
        for word in self.pattern.findall(" " + text.replace(MARK, " ")):
            ids = words.get(word)
            if ids is None:
                ids = self.older.get(word)
                if ids is None:
                    ids = self.encode_word(word.replace(" ", MARK))
                if len(word) <= 64:
                    if len(words) >= KEPT_WORDS:
                        self.older, self.words = words, {}
                        words = self.words
                    words[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids; begin and end ids have none."""
        joined = b"".join(map(self.decoded.__getitem__, ids.tolist()))
        return (joined[1:] if joined[:1] == b" " else joined).decode(errors="replace")


_codecs: dict[bytes, PieceCodec] = {}


def codec_of(vocabulary: Vocabulary, key: bytes) -> PieceCodec:
    """The process's codec of a vocabulary."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(vocabulary)
    return _codecs[key]


def encode_documents(docs: DataFrame, model_path: str, keep: bool = True) -> DataFrame:
    """Encode and decode every whole text with begin and end ids.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers), ``decoded_sha256`` (of the UTF-8 text decoded from the ids)
    and, with ``keep``, the ids (``token_ids``) and the text (``decoded``). Null
    text reads as empty, which has no ids but begin and end. Other columns are
    ignored; rows are kept as they are, repeated ones too.
    """
    vocabulary = read_vocabulary(model_path)
    with open(model_path, "rb") as file:
        key = hashlib.sha256(file.read()).digest()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value, key)
        begin, end = (np.array([i], "<u4").tobytes() for i in (codec.vocabulary.begin, codec.vocabulary.end))
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                columns: list[list] = [[] for _ in range(5 if keep else 3)]
                for text in part.column(1).to_pylist():
                    stored = begin + codec.encode(text or "") + end
                    ids = np.frombuffer(stored, "<u4")
                    decoded = codec.decode(ids)
                    row = (len(ids), hashlib.sha256(stored).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(),
                           ids.astype(np.int32), decoded)
                    for values, value in zip(columns, row):
                        values.append(value)
                kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)] + [pa.array(v, kind) for v, kind in zip(columns, kinds)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids", "decoded"][:1 + len(columns)])
        # Spark keeps the process for later tasks, which may need its memory.
        codec.forget()
        pa.default_memory_pool().release_unused()

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if keep:
        schema += ", token_ids array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)
