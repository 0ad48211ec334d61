"""Toxicity of documents by a gapped-subsequence string kernel machine.

Two words are similar if they share three-letter subsequences, near or apart: a triple that
spans ``s`` letters weighs ``DECAY ** s``; marks between letters don't count. ``idiot``, ``idxiot``
and ``i-d-i-o-t`` thus stay close to each other, and so do words with one stem and different endings.

A support vector machine is trained on words: a document is toxic if one of its words is
(multiple-instance learning). Its kernel is approximated from a few landmark words (Nyström
method), so the trained machine is a weighted sum of kernel values to the landmarks. The
kernel is an inner product of triple weights, so that sum folds into a single table with a
weight per triple, and scoring a text costs a few table look-ups per character. Texts are
scored whole, in the tasks that read them, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import free_name, read_table

DECAY = 0.7
#: Distances of the second and third letter of a triple from its first.
GAPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
TABLE_BITS = 18
#: Characters worked on at a time.
CHUNK = 1 << 19


@dataclass
class Model:
    """A weight for each hashed triple, and the logistic curve from a text's highest word to a score."""

    weights: np.ndarray
    slope: float
    offset: float


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, each followed by a blank; the text of each code point."""
    lowered = [t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.repeat(np.arange(len(texts)), [len(t) for t in lowered])


_LETTER = np.array([chr(c).isalpha() if c < 0xD800 else False for c in range(0x3000)])


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters alone, the number of each one's word, and where each word starts."""
    letter = np.where(codes < len(_LETTER), _LETTER[np.minimum(codes, len(_LETTER) - 1)], True)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    first = ~blank & np.concatenate([[True], blank[:-1]])
    letter &= ~blank
    return codes[letter], (np.cumsum(first) - 1)[letter], np.flatnonzero(first)


def _triples(letters: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each kind of gap: hashed triples, where they start, and their weight."""
    for i, j in GAPS:
        if len(letters) <= j:
            continue
        a, b, c = letters[: len(letters) - j], letters[i : len(letters) - j + i], letters[j:]
        at = np.flatnonzero(word[:-j] == word[j:])
        code = (a[at] * np.uint32(0x9E3779B1) + b[at] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) + c[at] * np.uint32(0x27D4EB2F)
        yield (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TABLE_BITS), at, DECAY**j


def _norms(word: np.ndarray, n_words: int) -> np.ndarray:
    """The length of each word's feature vector if its triples all differ, by its number of letters."""
    count = np.bincount(word, minlength=n_words)
    squares = sum(np.maximum(count - j, 0) * DECAY ** (2 * j) for _, j in GAPS)
    return np.sqrt(np.maximum(squares, 3 * DECAY**4))


def word_values(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The normalised inner product of each word's triples with a weight per triple.

    Returns the values, the text of each word and the position where it starts.
    """
    codes, text = _characters(texts)
    letters, word, starts = _words(codes)
    total = np.zeros(len(starts))
    for code, at, weight in _triples(letters, word):
        total += weight * np.bincount(word[at], weights[code], minlength=len(starts))
    return total / _norms(word, len(starts)), text[starts], starts


def _highest(texts: list[str], table: np.ndarray) -> np.ndarray:
    """The highest value of any word of each text; without words, the lowest possible (-1)."""
    out = np.full(len(texts), -1.0)
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= CHUNK):
            size += len(texts[end])
            end += 1
        values, text, _ = word_values(texts[start:end], table)
        np.maximum.at(out, text + start, values)
        start = end
    return out


def score_texts(model: Model, texts: list[str]) -> np.ndarray:
    """Scores from 0 to 1 of whole texts."""
    z = model.slope * _highest(texts, model.weights) + model.offset
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


# ---------------------------------------------------------------------------
# training
# ---------------------------------------------------------------------------


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, w: np.ndarray | None = None, penalty: float = 1e-3, steps: int = 20) -> np.ndarray:
    """A linear support vector machine with squared hinge loss and a bias, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1]) if w is None else w
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        active = y * (x @ w) < 1
        xa, wa = x[active], weight[active]
        new = np.linalg.solve(ridge + (xa * wa[:, None]).T @ xa, (xa * wa[:, None]).T @ y[active])
        if np.allclose(new, w, atol=1e-3):
            break
        w = new
    return w


def _logistic(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over one variable; class 0 as a whole counts three times as much as class 1."""
    scale = max(float(z.std()), 1e-6)
    x = np.stack([z / scale, np.ones(len(z))], 1)
    weight = np.where(y > 0, 0.25 / max(y.sum(), 1), 0.75 / max((1 - y).sum(), 1))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + 1e-4 * w)
    return float(w[0] / scale), float(w[1])


def train(texts: list[str], toxic: np.ndarray, landmarks: int = 64, rounds: int = 6) -> Model:
    """Fit the machine on labelled texts; with one class only, every text gets that class.

    Landmarks are the words most typical of toxic texts and the harmless words most like
    them. Then, in turns, the highest word of each toxic text is taken as its evidence, and
    the machine is trained to part those words from all words of harmless texts.
    """
    toxic = np.asarray(toxic, float)
    if not len(texts) or toxic.min() == toxic.max():
        return Model(np.zeros(1 << TABLE_BITS), 0.0, 8.0 if len(texts) and toxic.max() > 0 else -8.0)
    index: dict[str, int] = {}
    own = [sorted({index.setdefault("".join(filter(str.isalpha, w)), len(index)) for w in set(t.lower().split())}) for t in texts]
    words = np.array(list(index), dtype=object)
    doc, word = np.repeat(np.arange(len(texts)), [len(x) for x in own]), np.concatenate([np.array(x, np.int64) for x in own])
    bad = np.bincount(word, toxic[doc], minlength=len(words))
    good = np.bincount(word, 1 - toxic[doc], minlength=len(words))
    rate = (bad + 0.1) / (toxic.sum() + 1) / ((good + 1) / ((1 - toxic).sum() + 1))
    typical = np.log(rate) * np.sqrt(bad)
    typical[(bad < 2) | np.array([len(w) < 3 for w in words])] = -np.inf
    top = np.argsort(-typical, kind="stable")[: landmarks * 2 // 3]
    near = _Landmarks([words[i] for i in top])
    like = near.values(words).max(1)
    like[(good == 0) | np.array([len(w) < 3 for w in words])] = -np.inf
    chosen = np.unique(np.concatenate([top, np.argsort(-like, kind="stable")[: landmarks - len(top)]]))
    kernel = _Landmarks([words[i] for i in chosen])
    values = kernel.values(words)
    gram = values[chosen]
    eigen, basis = np.linalg.eigh((gram + gram.T) / 2 + 1e-6 * np.eye(len(chosen)))
    root = basis / np.sqrt(np.maximum(eigen, 1e-3))
    features = (values @ root).astype(np.float32)
    del values
    harmless = np.flatnonzero(good > 0)
    # words in so many toxic texts and no other that chance can't explain it are evidence by themselves
    certain = np.flatnonzero((good == 0) & (bad >= np.log(1e-5) / np.log(toxic.mean())) & np.isfinite(typical))
    scores, w = typical, None
    for _ in range(rounds):
        order = np.lexsort((-scores[word], doc))
        first = order[np.unique(doc[order], return_index=True)[1]]
        evidence = np.union1d(word[first][toxic[doc[first]] > 0], certain)
        evidence = evidence[good[evidence] <= 0.05 * bad[evidence]]
        # a word proves little if it and words like it stand in one or two toxic texts, or in harmless ones too
        toxic_alike = (features[evidence] @ features[evidence].T > 0.6) @ bad[evidence]
        harmless_alike = np.array([good[harmless[features[harmless] @ features[e] > 0.6]].sum() for e in evidence])
        evidence = evidence[(toxic_alike >= 3) & (harmless_alike / (1 - toxic).sum() <= 0.2 * toxic_alike / toxic.sum())]
        if not len(evidence):
            break
        rows = np.concatenate([evidence, harmless])
        y = np.concatenate([np.ones(len(evidence)), -np.ones(len(harmless))])
        seen = bad[evidence] / bad[evidence].sum()  # a word of a single toxic text is weak evidence
        w = _svm(features[rows], y, 100 * np.concatenate([seen, np.full(len(harmless), 1000 / len(harmless))]), w)
        scores = features @ w[:-1] + w[-1]
    else:
        weights = kernel.folded(root @ w[:-1])
        highest = _highest(texts, weights)
        return Model(weights, *_logistic(highest, toxic))
    return Model(np.zeros(1 << TABLE_BITS), 0.0, -8.0)


class _Landmarks:
    """Kernel values to a few words; only triples that one of them holds take room."""

    def __init__(self, words: list[str]):
        found = []
        for k, w in enumerate(words):
            letters, word, starts = _words(_characters([w])[0])
            norm = _norms(word, max(len(starts), 1))[0]
            found += [(int(c), k, weight / norm) for code, _, weight in _triples(letters, word) for c in code]
        self.codes = np.array(sorted({c for c, _, _ in found}), np.int64)
        self.rows = np.zeros((len(self.codes), len(words)))
        np.add.at(self.rows, (np.searchsorted(self.codes, [c for c, _, _ in found]), [k for _, k, _ in found]), [x for _, _, x in found])
        self.row_of = np.full(1 << TABLE_BITS, -1)
        self.row_of[self.codes] = np.arange(len(self.codes))

    def folded(self, by_landmark: np.ndarray) -> np.ndarray:
        """One weight per triple that gives the weighted sum of the kernel values."""
        out = np.zeros(1 << TABLE_BITS)
        out[self.codes] = self.rows @ by_landmark
        return out

    def values(self, words: np.ndarray) -> np.ndarray:
        """A row of kernel values for each word; a word without letters has zeros."""
        out = np.zeros((len(words), self.rows.shape[1]), np.float32)
        for i in range(0, len(words), 20_000):
            codes, text = _characters(list(words[i : i + 20_000]))
            letters, word, starts = _words(codes)
            norms = _norms(word, len(starts))
            for code, at, weight in _triples(letters, word):
                known = self.row_of[code] >= 0
                own, rows = word[at[known]], self.row_of[code[known]]
                begin = np.flatnonzero(np.diff(own, prepend=-1))
                if len(begin):
                    first = own[begin]
                    out[i + text[starts[first]]] += weight * np.add.reduceat(self.rows[rows], begin, axis=0) / norms[first, None]
        return out


# ---------------------------------------------------------------------------
# over tables
# ---------------------------------------------------------------------------


def id_remainder(doc_id: str | Column = "doc_id") -> Column:
    """crc32 of the document id as text, modulo 5: a fixed fifth of all documents for each value."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1)).cast("string")) % 5


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 800) -> Model:
    """Train on up to ``per_class`` toxic and as many harmless documents, drawn by a hash of their ids.

    Both counts are the bound of the only rows that reach the driver. Labels without a
    document, or null, are ignored; of a repeated id, any of its labels may count.
    """
    ids = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_id"), "toxic")
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).where(F.col("_text").isNotNull())
    rows = []
    for label in (1, 0):
        drawn = ids.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        rows += texts.join(F.broadcast(drawn), "_id").select("_id", "_text", "toxic").collect()
    rows.sort(key=lambda r: (r["_id"], r["toxic"], r["_text"]))
    return train([r["_text"] for r in rows], np.array([r["toxic"] for r in rows]))


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Add the score of each whole text. A null or empty text has the score of a text without words."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(score_texts(shared.value, ["" if t is None else t for t in texts]))

    return docs.withColumn(column, score(F.col("text")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from the labels of four fifths of them."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(id_remainder() != 0))
    scored = with_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", (id_remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose score is below 0.5, unchanged."""
    model = fit(docs, read_table(spark, folder, "labels"))
    score = free_name(docs, "toxicity")
    return with_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)
