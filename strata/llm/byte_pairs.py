"""Byte-pair encoding of whole texts, exactly as the vocabulary's own library does it, and back.

A text is split into words, and the bytes of each word are merged pair by pair, the pair of
lowest rank first. Many words are merged together: their symbols lie in one flat array, and in each
round every word merges its lowest pair wherever it stands. Ranks are found by binary search in
the sorted keys of all pairs. Each different word is merged once per task and then looked up.

Decoding joins the bytes that the ids stand for. Bytes that form no character, as in a sequence
cut within one, become U+FFFD.
"""

from __future__ import annotations

import json
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.tables import read_table

#: How byte-level vocabularies of this kind part a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Known words are forgotten beyond this many characters, which bounds memory and changes no result.
KEPT_CHARACTERS = 2_000_000
#: About so many ids are decoded together.
DECODED_IDS = 1 << 19
_NO_PAIR = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    byte_ids: np.ndarray  #: the id of each single byte
    pairs: np.ndarray  #: sorted keys of the pairs that merge, see ``pair_keys``
    ranks: np.ndarray  #: the rank of each pair
    merged: np.ndarray  #: the id that each pair becomes
    data: np.ndarray  #: the bytes of all ids in a row
    starts: np.ndarray  #: where the bytes of each id start (one more entry for the end)
    special: dict[str, int]  #: tokens that are found in a text before it is split


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write a byte as the character of its number if that is visible, else as the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        file = json.load(f)
    ids = dict(file["model"]["vocab"])
    byte_of = _bytes_by_character()
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    texts = [b""] * size
    for token, i in ids.items():
        texts[i] = bytes(byte_of[c] for c in token)
    for token, i in special.items():
        texts[i] = token.encode("utf-8")
    sides = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    keys = pair_keys(*(np.array([ids[s[k]] for s in sides], np.int64) for k in (0, 1)))
    merged = np.array([ids[a + b] for a, b in sides], np.int64)
    if len(np.unique(merged)) < len(merged):
        raise ValueError("two pairs of this vocabulary become the same token, so their merges can't share a round")
    order = np.argsort(keys)
    character = {b: c for c, b in byte_of.items()}
    return Vocabulary(
        np.array([ids[character[b]] for b in range(256)], np.int64), keys[order], order.astype(np.int32), merged[order],
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), special,
    )


def merge_words(symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the pairs of many words. Words are never empty. Returns all symbols left, and how many each word has."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        rank = np.full(len(symbols), _NO_PAIR, np.int32)  # of each symbol with the next one
        inner = np.flatnonzero(word[:-1] == word[1:])
        keys = pair_keys(symbols[inner], symbols[inner + 1])
        place = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[place] == keys
        inner, place = inner[known], place[known]
        rank[inner] = vocabulary.ranks[place]
        least = np.minimum.reduceat(rank, begins)
        sizes = np.diff(begins, append=len(symbols))
        ended = np.repeat(least == _NO_PAIR, sizes)
        done.append((word[ended], symbols[ended]))
        lowest = rank[inner] == np.repeat(least, sizes)[inner]
        at, new = inner[lowest], vocabulary.merged[place[lowest]]
        # in a row of equal symbols every other pair merges, from the left
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        turn = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
        at, new = at[turn % 2 == 0], new[turn % 2 == 0]
        symbols[at] = new
        stays = ~ended
        stays[at + 1] = False
        symbols, word = symbols[stays], word[stays]
    if not done:
        return symbols, np.zeros(0, np.int64)
    word, symbols = (np.concatenate(x) for x in zip(*done))
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


class Coder:
    """Encodes and decodes batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(WORD_PATTERN)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self.seen: set[str] = set(map(chr, range(128)))
        self.doubtful: set[str] = set()
        self._forget()

    def _forget(self) -> None:
        self.characters = 0
        self.known = {token: i for i, token in enumerate(self.vocabulary.special)}
        self.ids = np.array([*self.vocabulary.special.values()], np.int64)
        self.starts = np.arange(len(self.ids) + 1)

    def _learn(self, new: list[str]) -> None:
        raw = [w.encode("utf-8") for w in new]
        symbols = self.vocabulary.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        ids, lengths = merge_words(symbols, np.fromiter(map(len, raw), np.int64, len(raw)), self.vocabulary)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.characters += sum(map(len, new))

    def _compare_characters(self, texts: list[str]) -> None:
        """Find characters that the tokenizer's library, by its own Unicode version, puts in another class than ``regex`` does."""
        from tokenizers import pre_tokenizers

        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        for c in set().union(*texts) - self.seen:
            probe = f"a{c}a1{c}1!{c}! "
            if [span for _, span in self.library.pre_tokenize_str(probe)] != [m.span() for m in self.pattern.finditer(probe)]:
                self.doubtful.add(c)
            self.seen.add(c)

    def _split(self, text: str) -> list[str]:
        if self.doubtful and not self.doubtful.isdisjoint(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand for themselves."""
        if self.special is None or not self.special.search(text):
            return self._split(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._split(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more entry for the end)."""
        if not all(map(str.isascii, texts)):
            self._compare_characters(texts)
        found: list[str] = []
        ends = [0]
        for text in texts:
            found += self.split(text)
            ends.append(len(found))
        if self.characters > KEPT_CHARACTERS:
            self._forget()
        new = list(set(found).difference(self.known))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        lengths = self.starts[at + 1] - self.starts[at]
        return self.ids[words.take_ranges(self.starts[at], lengths)], np.concatenate([[0], np.cumsum(lengths)])[ends]

    def encode_arrow(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; a null text counts as empty."""
        lists = []
        for a, b in words.slices(texts):
            ids, starts = self.encode([t or "" for t in texts.slice(a, b - a).to_pylist()])
            lists.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    def decode_arrow(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids. Null lists count as empty; ids that the vocabulary lacks are left out."""
        ends = ids.offsets.to_numpy()[1:] - ids.offsets[0].as_py() if len(ids) else np.zeros(0, np.int64)
        edges = np.flatnonzero(np.diff(ends // DECODED_IDS, prepend=0, append=-1))  # lists of about so many ids together
        return pa.concat_arrays([self._decode(ids.slice(a, b - a)) for a, b in zip([0, *edges], [*edges, len(ids)])])

    def _decode(self, ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([])
        starts = ids.offsets.to_numpy()
        one = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        there = (one >= 0) & (one < len(self.vocabulary.starts) - 1)
        one = np.where(there, one, 0)
        begin = self.vocabulary.starts[one]
        lengths = np.where(there, self.vocabulary.starts[one + 1] - begin, 0)
        data = self.vocabulary.data[words.take_ranges(begin, lengths)]
        edges = np.concatenate([[0], np.cumsum(lengths)])[starts - starts[0]]
        out = pa.StringArray.from_buffers(len(ids), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))
        try:
            out.validate(full=True)
            return out
        except pa.ArrowInvalid:
            raw = data.tobytes()
            return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.string())


def with_token_ids(docs: DataFrame, column: str = "ids", text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """Add the ids of each whole text as an array; it replaces a column of that name. A null text has an empty array."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    coders: list[Coder] = []

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not coders:
            coders.append(Coder(shared.value))
        return coders[0].encode_arrow(texts)

    # Spark repeats a deterministic function for each use of its result; this keeps it to one run
    return docs.withColumn(column, encode.asNondeterministic()(F.col(text)))


def with_decoded_text(coded: DataFrame, column: str = "text", ids: str = "ids", tokenizer_file: str | None = None) -> DataFrame:
    """Add the text of each array of ids; it replaces a column of that name."""
    shared = coded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.arrow_udf("string")
    def decode(found: pa.Array) -> pa.Array:
        return Coder(shared.value).decode_arrow(found)

    return coded.withColumn(column, decode(F.col(ids)))


def with_round_trip(docs: DataFrame, column: str = "coded", text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """Add ``ids`` and the ``text`` decoded from them as one struct, for which a task needs one Python worker only."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    coders: list[Coder] = []

    @F.arrow_udf("ids array<int>, text string")
    def code(texts: pa.Array) -> pa.Array:
        if not coders:
            coders.append(Coder(shared.value))
        ids = coders[0].encode_arrow(texts)
        return pa.StructArray.from_arrays([ids, coders[0].decode_arrow(ids)], names=["ids", "text"])

    return docs.withColumn(column, code.asNondeterministic()(F.col(text)))


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for all documents."""
    coded = with_round_trip(read_table(spark, folder, "documents").select("doc_id", "text"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )
