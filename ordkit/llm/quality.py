"""A text quality classifier with learned subword embeddings.

Each word and each piece of three and of five bytes has a hashed, learned vector. A document is the
average of its vectors; a softmax layer turns it into the probability of good quality (Joulin et al.,
*Bag of Tricks for Efficient Text Classification*, 2017). The model is fitted by stochastic gradient
descent in NumPy on a bounded sample of labelled documents. As the average and the layer before the
softmax are linear, scoring adds one number per word and piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.llm.common import read_table
from ordkit.llm.labelled import add_scores, label_sample, log_odds_shift
from ordkit.llm.textbytes import pieces, text_slices, words

BUCKETS = 4096
PIECES = (3, 5)
#: Most labelled documents that the model is fitted on.
SAMPLE = 6000


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket of each word and piece, with each text's range in it."""
    hashes, first = words(data, offsets)
    yield (hashes[:, 0] % np.uint64(BUCKETS)).astype(np.int32), first[:-1], first[1:]
    for n in PIECES:
        found, start, end = pieces(data, offsets, n)
        yield ((found + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32), start, end


@dataclass
class QualityModel:
    """``weights`` holds a number for each bucket, the log-odds that its vector adds; ``bias`` stands alone for empty texts."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; null counts as empty."""
        out = np.empty(len(texts))
        for row, data, offsets in text_slices(texts):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, start, end in _features(data, offsets):
                upto = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                total += upto[end] - upto[start]
                count += end - start
            out[row : row + len(total)] = total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def _averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of each bucket in each text, as the compressed bytes of 16-bit floats, most of which are 0."""
    for batch in batches:
        rows = []
        for _, data, offsets in text_slices(batch.column("text")):
            shares = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
            for buckets, start, end in _features(data, offsets):
                for i, (a, b) in enumerate(zip(start, end)):
                    shares[i] += np.bincount(buckets[a:b], minlength=BUCKETS)
            shares /= np.maximum(shares.sum(1, keepdims=True), 1)
            rows += [zlib.compress(r.tobytes(), 1) for r in (shares * 1000).astype(np.float16)]
        yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(rows, pa.binary())], ["label", "shares"])


def fit_embeddings(shares: list[np.ndarray], labels: np.ndarray, dim: int = 8, epochs: int = 30, rate: float = 0.1, seed: int = 17):
    """Bucket vectors and softmax layer by stochastic gradient descent, with steps scaled for each number."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (len(shares[0]), dim)), rng.normal(0, 0.5, (dim, 2)), np.zeros(2)]
    params = [p.astype(np.float32) for p in params]
    seen = [np.full_like(p, 1e-6) for p in params]
    target = np.eye(2, dtype=np.float32)[labels]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(shares)), max(1, len(shares) // 64)):
            vectors, layer, bias = params
            x = np.stack([shares[r] for r in rows]).astype(np.float32)
            mean = x @ vectors
            z = mean @ layer + bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
            for param, square, slope in zip(params, seen, (x.T @ (error @ layer.T), mean.T @ error, error.sum(0))):
                square += slope * slope
                param -= rate * slope / np.sqrt(square)
    return params


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` rows of ``labels`` (``doc_id``, ``quality``), with texts from ``docs``.

    Without labelled texts of both classes, every text scores as the share of label 1 (0.5 without labels).
    """
    drawn, counts = label_sample(labels, "quality", sample)
    texts = docs.select("doc_id", "text").join(drawn, "doc_id").select("_label", "text").limit(2 * sample)
    rows = texts.mapInArrow(_averages, "label int, shares binary").toArrow()
    y = rows.column("label").to_numpy().astype(int)
    if len(set(y)) < 2:
        rate = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(rate / (1 - rate))))
    shares = [np.frombuffer(zlib.decompress(r.as_buffer()), np.float16) for r in rows.column("shares")]
    vectors, layer, bias = fit_embeddings(shares, y)
    side = layer[:, 1] - layer[:, 0]
    shift = log_odds_shift(counts, {c: int((y == c).sum()) for c in (0, 1)})
    return QualityModel((vectors @ side * 1000).astype(np.float32), float(bias[1] - bias[0]) + shift)


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score", keep_text: bool = True) -> DataFrame:
    """Add the probability of good quality to every row, from its whole ``text`` alone.

    Null texts score as empty ones. An earlier column of that name is replaced. ``keep_text`` false drops the text.
    """
    return add_scores(docs, model.scores, column, keep_text)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, from a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, read_table(spark, root, "labels").where(~held_out))
    scored = score_quality(docs, model, "score", keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
