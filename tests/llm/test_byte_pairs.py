"""Ids and decoded texts against the tokenizer's own library. All texts are made up."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def texts():
    rng = random.Random(5)
    odd = ["", " ", "  \n\t ", "a", "aaaaa" * 5000, " " * 4001, "it's we'll I'D", "x<|endoftext|>  <|endoftext|>y  z <|endoftext", "é́ß東京 ٣٤  e",
           "\x1c\x1d a\x85b", "new letters: ꟎౜\U000323b0 1", "👩‍👩‍👧 flags 🇩🇪", "\0", "word " * 20000]
    letters = "aabcdeehiorst   \n.,!'s0123éäи東" + chr(0x30A2)
    odd += ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(300)]
    return odd + ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(60)) for _ in range(60)]


def test_ids_and_text_equal_the_library(spark, library):
    rows = [(i, t) for i, t in enumerate([*texts(), None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", byte_pairs.F.lit("clash"))
    coded = byte_pairs.with_token_ids(docs)
    got = {r.doc_id: r for r in byte_pairs.with_decoded_text(coded, "decoded").collect()}
    for i, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids, t[:80]
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False) == (t or "")


def test_ids_are_decoded_in_slices(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "DECODED_IDS", 7)
    lists = [[464], [], [464] * 20, [50256, 220], [], [3797] * 7, []]
    got = byte_pairs.Coder(byte_pairs.read_vocabulary()).decode_arrow(pa.array(lists, pa.list_(pa.int32())).slice(1)).to_pylist()
    assert got == [library.decode(x, skip_special_tokens=False) for x in lists[1:]]


def test_ids_that_form_no_text(spark, library):
    rng = random.Random(6)
    lists = [[rng.randrange(50257) for _ in range(rng.randint(0, 9))] for _ in range(300)] + [[library.token_to_id("Ã"), 50256]]
    rows = spark.createDataFrame(list(enumerate(lists)) + [(-1, None), (-2, [5, None, 60_000])], "n int, ids array<int>")
    got = {r.n: r.text for r in byte_pairs.with_decoded_text(rows).collect()}
    assert got == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(lists)} | {-1: "", -2: library.decode([5])}


def test_known_words_are_forgotten(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_CHARACTERS", 100)
    coder = byte_pairs.Coder(byte_pairs.read_vocabulary())
    for text in texts()[:60]:
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_digests_of_whole_documents(spark, library, odd_dir):
    got = {r.doc_id: r[1:] for r in byte_pairs.document_ids(spark, odd_dir).collect()}
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert len(got) == len({d.doc_id for d in docs})
    for d in docs:
        ids = library.encode(d.text or "", add_special_tokens=False).ids
        assert got[d.doc_id] == (len(ids), digest(",".join(map(str, ids))), digest(d.text or ""))


def test_empty_table(documents):
    assert byte_pairs.with_token_ids(documents([])).count() == 0
