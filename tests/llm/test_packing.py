"""Token pieces against the tokenizer itself, and packing against its rules. All texts are made up."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.packing import pack, packing_plan, token_pieces
from strata.llm.tokenizing import WordEncoder, word_tokenizer_json

ODD = [
    "It's the dog's, isn't it? WE'LL see: a-b_c.d!», «Étude» naïve étude 3.14 x2y z", "", None, "   \n\t ", "<|endoftext|> and <|ENDOFTEXT|>",
    "plain\x1fmark", "ΟΔΟΣ İstanbul ß", "a" * 5000, "日本語のテキスト。 emoji 👩‍👩‍👧 ok!!???", "word. " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(word_tokenizer_json())


def test_ids_equal_the_tokenizers(tokenizer):
    encoder = WordEncoder(word_tokenizer_json())
    for texts in [ODD, [t for t in ODD if "<|" not in (t or "") and "\x1f" not in (t or "")], ["one"]]:
        for _ in range(2):
            ids, starts = encoder.encode(pa.array(texts, pa.string()))
            for i, t in enumerate(texts):
                assert ids[starts[i] : starts[i + 1]].tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]


def test_pieces_and_sequences(documents, tokenizer):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(100 + i, "some words here " * (i * 7 % 400)) for i in range(300)] + [(3, ODD[3])]
    got = pack(token_pieces(documents(rows))).collect()
    texts, tokens = dict(rows), defaultdict(int)
    inside = defaultdict(list)
    for r in got:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")[r.start : r.start + r.length]
        assert len(ids) == r.length <= 2048 and r.start == 2048 * r.piece
        assert r.ids_crc32 == zlib.crc32(ids.tobytes())
        tokens[r.doc_id] += r.length
        inside[r.sequence_id].append((r.offset, r.length))
    assert len(tokens) == len(texts)
    for places in inside.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert sorted(inside) == list(range(len(inside)))
    assert len(inside) <= 1.05 * sum(tokens.values()) / 2048 + 1


def test_plan_uses_every_piece_once():
    counts = np.bincount(np.minimum(np.random.default_rng(1).lognormal(6, 1, 60_000).astype(int) + 1, 2048), minlength=2049)
    plan = packing_plan(counts)
    used = np.zeros(2049, int)
    for lengths, times in plan:
        assert sum(lengths) <= 2048
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    least = -(-int((counts * np.arange(2049)).sum()) // 2048)
    assert sum(t for _, t in plan) <= 1.002 * least + 1


def test_empty_table(documents):
    assert pack(token_pieces(documents([]))).count() == 0
