"""Fast exact token ids of many texts with a public tokenizer that never joins words.

The tokenizer in use drops white space and works on each word alone, so the ids of a text are
those of its words in a row. Each different word is encoded once per task and its ids are kept;
texts are then put together from them with array operations.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from strata.llm import words

#: Known words are forgotten beyond this number, which bounds memory and changes no result.
KEPT_WORDS = 400_000
_MARK = "\x1f"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: ASCII marks that always part from a letter beside them; ' belongs to endings such as 's, and <| |> to special tokens.
_PARTING = np.zeros(256, bool)
_PARTING[list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')] = True


def word_tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's file as text; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes batches of texts, each followed by the id ``end``."""

    def __init__(self, tokenizer_json: str, end: int = 0):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer.from_str(tokenizer_json)  # for lower-case words of letters only, which need no splitting
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.end = end
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def _learn(self, keys: list[int], new: list[str]) -> None:
        """Encode new words and keep their ids by key."""
        new = [w.lower() if w.isascii() else w for w in new]
        plain = [w.isalpha() and (w.isascii() or (w.islower() and max(w) < "\u0250")) for w in new]
        for tokenizer, wanted in ((self.plain, True), (self.tokenizer, False)):
            chosen = [i for i, x in enumerate(plain) if x == wanted]
            if chosen:
                base = len(self.known)
                self.known.update((keys[i], base + n) for n, i in enumerate(chosen))
                self._encode_words(tokenizer, [new[i] for i in chosen])

    def _encode_words(self, tokenizer, new: list[str]) -> None:
        """Encode words, many in one call with a mark between them."""
        joined = [f" {_MARK} ".join(new[i : i + 256]) + f" {_MARK}" for i in range(0, len(new), 256)]
        found = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        marks = np.flatnonzero(ids == self.mark)
        lengths = np.diff(marks, prepend=-1) - 1
        self.ids = np.concatenate([self.ids, ids[ids != self.mark]])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more entry for the end)."""
        data, offsets = words.utf8(texts)
        raw = data.tobytes()
        if b"<|" in raw or _MARK.encode() in raw:  # special tokens depend on letter case
            each = [np.array([*self.tokenizer.encode(t or "", add_special_tokens=False).ids, self.end], np.uint32) for t in texts.to_pylist()]
            return np.concatenate(each), np.cumsum([0, *map(len, each)])
        cut = np.zeros(len(data), bool)
        letter, parting = _LETTER[data], _PARTING[data]
        cut[1:] = (letter[1:] & parting[:-1]) | (parting[1:] & letter[:-1])
        starts, ends, rows = words.spans(data, offsets, cut)
        different, first, which = np.unique(words.hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self._forget()
        keys = different.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            self._learn([keys[i] for i in new], [raw[starts[j] : ends[j]].decode("utf-8", "replace") for j in first[new].tolist()])
        at = np.fromiter((self.known[k] for k in keys), np.int64, len(keys))[which]
        begin, length = self.offsets[at], self.offsets[at + 1] - self.offsets[at]
        n_texts = len(texts)
        per_text = np.bincount(rows, length, minlength=n_texts).astype(np.int64)
        text_starts = np.concatenate([[0], np.cumsum(per_text + 1)])
        out = np.full(text_starts[-1], self.end, np.uint32)
        out[np.arange(int(per_text.sum())) + np.repeat(np.arange(n_texts), per_text)] = self.ids[words.take_ranges(begin, length)]
        return out, text_starts
