"""Lossless, reproducible and correctly distributed segmentations. All texts are made up."""

from collections import Counter

import numpy as np
import pyarrow as pa

from strata.llm.lattice import Pieces, Sampler, decoded, encoded, piece_model

TEXTS = ["Hello world,  this is\n\tit.  ", None, "", " ", "▁ literal ▁mark", "日本語 ünïcode 👩‍👩‍👧 \x00\x1f", "<s> </s> <0x41>", "a" * 3000, "the cat sat " * 2000]


def test_round_trip_and_same_result_in_any_partitioning(documents):
    docs = documents([*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")])
    got = sorted(((r.doc_id if r.doc_id is not None else -1, r.text, r.pieces) for r in decoded(encoded(docs)).collect()), key=str)
    again = sorted(((r.doc_id if r.doc_id is not None else -1, r.text, r.pieces) for r in decoded(encoded(docs.repartition(3))).collect()), key=str)
    assert got == again
    assert {i: t for i, t, _ in got} == {**{i: t or "" for i, t in enumerate(TEXTS)}, -1: "no id"}
    assert encoded(docs.limit(0)).count() == 0


def test_shares_of_all_segmentations():
    pieces = Pieces.load(piece_model())
    index = {t: i for i, t in enumerate(pieces.texts) if np.isfinite(pieces.chances[i])}
    text = b" then"

    def cuts(rest):
        return [[]] if not rest else [[index[rest[:k]], *tail] for k in range(1, len(rest) + 1) if rest[:k] in index for tail in cuts(rest[k:])]

    weights = {tuple(c): np.exp(pieces.chances[c].sum()) for c in cuts(text)}
    n = 20_000
    ids, at = Sampler(pieces, 1).sample(pa.array([text.decode()] * n), np.arange(n, dtype=np.uint64))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:]))
    assert set(drawn) <= set(weights) and len(drawn) > 3
    for cut, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(drawn[cut] / n - share) < 5 * np.sqrt(share / n) + 1e-3
