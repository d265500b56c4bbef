"""A convolutional toxicity classifier with thresholds for each language.

Each word is the sum of hashed, learned vectors for the word itself and for its beginnings, so that
inflected and compounded forms share what was learned. Filters over one, two and three words slide
over the whole text; each keeps its largest value, and a softmax layer turns these into a probability
(Kim, *Convolutional Neural Networks for Sentence Classification*, 2014). NumPy fits the model on a
bounded sample of labelled documents; all others set the thresholds. To score, each filter is applied to each bucket's vector once;
a text then only adds up rows of that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.llm.common import BROADCAST_ROWS, materialise, read_table
from ordkit.llm.labelled import add_scores, binary_rows, known_labels, label_sample, log_odds_shift
from ordkit.llm.textbytes import LOWER, text_slices, words

BUCKETS = 1 << 15
#: Lengths, in bytes, of the word beginnings that have vectors of their own.
BEGINNINGS = (4, 5, 6)
WIDTHS = (1, 2, 3)
FILTERS = 4
DIM = 8
#: Most labelled documents that the model is fitted on; half of them are toxic if there are as many.
SAMPLE = 6000
#: Most words in them, all told; each takes 8 bytes on the driver.
SAMPLE_WORDS = 4_000_000
#: Gradient steps, of 32 documents each, however many documents there are.
STEPS = 800
#: Sampled documents that must hold a word or beginning for it to get a vector.
LEAST_DOCUMENTS = 4
#: Scores are counted in bins of this width in log-odds to set thresholds.
BIN = 0.05


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the buckets of its parts (0: no part), and each text's first word."""
    hashes, first = words(LOWER[data], offsets, BEGINNINGS)
    part = np.arange(hashes.shape[1], dtype=np.uint64)
    return np.where(hashes == 0, 0, 1 + (hashes + part) % np.uint64(BUCKETS - 1)).astype(np.int32), first


@dataclass
class ToxicityModel:
    """``table`` has, for each place in the filters' windows and each bucket, what it adds to the filters' values."""

    table: np.ndarray  # (places, BUCKETS, FILTERS)
    offsets: np.ndarray  # (WIDTHS, FILTERS)
    layer: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null counts as empty, which no filter matches."""
        out = np.empty(len(texts))
        for row, data, offsets in text_slices(texts):
            buckets, first = _buckets(data, offsets)
            out[row : row + len(offsets) - 1] = pooled(self.table, self.offsets, buckets, first)[0] @ self.layer
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def pooled(table: np.ndarray, offsets: np.ndarray, buckets: np.ndarray, first: np.ndarray, where: bool = False):
    """Each text's largest value of each filter, at least 0; with ``where``, also the word at which its window starts.

    Windows may end beyond the text, where words count as 0, so that short texts have windows of all widths.
    """
    n, texts, place = len(buckets), len(first) - 1, 0
    best = np.zeros((texts, len(WIDTHS), FILTERS), np.float32)
    at = np.full(best.shape, -1)
    full = np.flatnonzero(np.diff(first))
    if not n:
        return best.reshape(texts, -1), at
    start, last = first[:-1][full], first[1:][full] - 1
    parts = [np.ascontiguousarray(part) for part in buckets.T]
    for w, width in enumerate(WIDTHS):
        total = np.repeat(offsets[w][None], n, axis=0)
        for k in range(width):
            value = table[place + k].take(parts[0], axis=0)
            for part in parts[1:]:
                value += table[place + k].take(part, axis=0)
            for ahead in range(k):  # a text's first k words are k words ahead of another text's
                value[(start + ahead)[start + ahead <= last]] = 0
            total[: n - k] += value[k:]
        place += width
        top = np.maximum.reduceat(total, start)
        if where:
            for t, a, b, m in zip(full, start, last + 1, top):
                at[t, w] = np.where(m > 0, a + total[a:b].argmax(0), -1)
        best[full, w] = np.maximum(top, 0)
    return best.reshape(texts, -1), at


def fit_filters(texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, rate: float = 0.1, seed: int = 17):
    """Vectors, filters and softmax layer by stochastic gradient descent, with steps scaled for each number."""
    rng = np.random.default_rng(seed)
    places = sum(WIDTHS)
    held = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=BUCKETS) >= LEAST_DOCUMENTS
    held[0] = False
    vectors = rng.normal(0, 0.01, (BUCKETS, DIM)).astype(np.float32) * held[:, None]
    filters = rng.normal(0, 0.5, (places, DIM, FILTERS)).astype(np.float32)
    offsets = np.zeros((len(WIDTHS), FILTERS), np.float32)
    layer, bias = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), np.zeros(1, np.float32)
    params = [vectors, filters, offsets, layer, bias]
    seen = [np.full_like(p, 1e-3) for p in params]
    starts = np.concatenate([[0], np.cumsum(WIDTHS)])
    rounds = max(1, len(texts) // 32)
    for _ in range(-(-steps // rounds)):
        for rows in np.array_split(rng.permutation(len(texts)), rounds):
            buckets = np.concatenate([texts[r] for r in rows]).astype(np.int32)
            first = np.concatenate([[0], np.cumsum([len(texts[r]) for r in rows])])
            used, inverse = np.unique(buckets, return_inverse=True)
            table = vectors[used] @ filters
            best, at = pooled(table, offsets, inverse.reshape(buckets.shape), first, where=True)
            error = (1 / (1 + np.exp(-(best @ layer + bias))) - labels[rows]) / len(rows)
            down = (error[:, None] * layer).reshape(at.shape) * (at >= 0)
            slopes = [np.zeros_like(p) for p in params]
            slopes[2], slopes[3], slopes[4] = down.sum(0), best.T @ error, error.sum(keepdims=True)
            text, w, f = np.nonzero(down)
            touched = []
            for k in range(max(WIDTHS)):  # only the windows that won carry a slope
                pick = (k < np.array(WIDTHS)[w]) & (at[text, w, f] + k < first[text + 1])
                t, v, g = text[pick], w[pick], f[pick]
                place, ids = starts[v] + k, buckets[at[t, v, g] + k]
                slope = down[t, v, g][:, None]
                np.add.at(slopes[1].transpose(0, 2, 1), (place, g), slope * vectors[ids].sum(1))
                back = slope * filters[place, :, g]
                touched += [(part, back) for part in ids.T]
            cells = np.concatenate([part[:, None] * DIM + np.arange(DIM) for part, _ in touched] or [np.zeros((0, DIM), int)])
            sums = np.bincount(cells.ravel(), np.concatenate([back.ravel() for _, back in touched] or [[]]), BUCKETS * DIM)
            slopes[0] = sums.reshape(vectors.shape).astype(np.float32) * held[:, None]
            for param, square, slope in zip(params, seen, slopes):
                square += slope * slope
                param -= rate * slope / np.sqrt(square)
    return vectors @ filters, offsets, layer, float(bias[0])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, data, offsets in text_slices(batch.column("text")):
            buckets, first = _buckets(data, offsets)
            rows += [buckets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_label"), pa.array(rows, pa.binary())], ["doc_id", "label", "words"])


def _narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``words`` as the bytes of 16-bit numbers, which hold all ``BUCKETS``: half as much for the driver to take."""
    for batch in batches:
        narrow = [w.astype(np.uint16).tobytes() for w in binary_rows(pa.chunked_array([batch.column("words")]), np.int32)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(narrow, pa.binary())], ["doc_id", "label", "words"])


def within(rows: DataFrame, words: int) -> DataFrame:
    """Whole texts of the sample with at most ``words`` words together, in an order that depends on their contents only.

    A text that no longer fits is left out, and shorter ones after it may still fit.
    """
    place = F.xxhash64("doc_id", "words")
    rows = materialise(rows)
    over, left = [], words * 4 * (1 + len(BEGINNINGS))
    for key, size in sorted(map(tuple, rows.select(place, F.length("words")).collect())):  # two numbers for each sampled text
        if size <= left:
            left -= size
        else:
            over.append(key)
    return rows.where(~place.isin(over)) if over else rows


def best_threshold(least: np.ndarray, most: np.ndarray, toxic: np.ndarray, others: np.ndarray) -> float:
    """The score from which a text counts as toxic, for the largest F1; between the two bins it divides.

    Each bin has its ``least`` and ``most`` score and how many texts it stands for: ``toxic`` ones and ``others``.
    """
    order = np.argsort(-least)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (hits + np.cumsum(others[order]) + toxic.sum())
    k = int(f1.argmax())
    below = most[order[k + 1]] if k + 1 < len(order) else 0.0
    return float((least[order[k]] + below) / 2)


def fit_thresholds(docs: DataFrame, known: DataFrame, fitted: pa.Table, model: ToxicityModel, least: int) -> dict[str | None, float]:
    """A threshold for all texts (None), and one for each language with at least ``least`` toxic and other texts.

    They come from all labelled texts but the ``fitted`` ones (``doc_id``, ``label``), for which others of their class
    count the more. If the labels are few enough to broadcast, only labelled texts are scored; otherwise texts are scored
    before they meet their labels, so that only scores are shuffled.
    """
    known = materialise(known)
    if known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        docs = docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")
    ids = F.broadcast(docs.sparkSession.createDataFrame(fitted.select(["doc_id"])))
    unseen = docs.select("doc_id", "text", "lang").join(ids, "doc_id", "left_anti")
    scored = add_scores(unseen, model.scores, "_score", keep_text=False).join(known, "doc_id")
    place, toxic = F.floor(F.log(F.col("_score") / (1 - F.col("_score"))) / BIN), F.col("_label") == 1
    bins = scored.groupBy("lang", place.alias("bin")).agg(
        F.min("_score").alias("least"), F.max("_score").alias("most"), F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("others")
    ).toArrow().to_pandas()
    total = bins[["toxic", "others"]].sum()
    labels = fitted.column("label").to_numpy()
    weights = [1 + (labels == c).sum() / max(total[name], 1) for c, name in ((1, "toxic"), (0, "others"))]

    def threshold(own) -> float:
        return best_threshold(own["least"].to_numpy(), own["most"].to_numpy(), own["toxic"].to_numpy() * weights[0], own["others"].to_numpy() * weights[1])

    common = bins.groupby("bin").agg({"least": "min", "most": "max", "toxic": "sum", "others": "sum"})
    found = {None: threshold(common) if total["toxic"] else 0.5}
    for lang, own in bins.groupby("lang"):
        if own[["toxic", "others"]].sum().min() >= least:
            found[lang] = threshold(own)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, least: int = 50, most_words: int = SAMPLE_WORDS) -> ToxicityModel:
    """Fit on at most ``sample`` rows of ``labels`` (``doc_id``, ``toxic``), with texts and languages from ``docs``.

    The sampled texts are whole and have at most ``most_words`` words together.

    A fifth of the sample is kept apart. With all labelled texts beyond the sample, it sets the thresholds: one for
    all texts, and one for each language with at least ``least`` toxic and other texts there. Without labelled texts
    of both classes, every text scores as the share of label 1 (0.5 without labels), and none is toxic.
    """
    drawn, counts = label_sample(labels, "toxic", sample)
    texts = docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "_label", "text").limit(2 * sample)
    rows = texts.mapInArrow(_sequences, docs.select("doc_id").schema.add("label", "integer").add("words", "binary"))
    rows = within(rows, most_words)
    rows = rows.mapInArrow(_narrow, rows.schema).toArrow()
    y = rows.column("label").to_numpy().astype(int)
    parts = 1 + len(BEGINNINGS)
    if len(set(y)) < 2:
        rate = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        empty = np.zeros((sum(WIDTHS), BUCKETS, FILTERS), np.float32)
        return ToxicityModel(empty, np.zeros((len(WIDTHS), FILTERS)), np.zeros(len(WIDTHS) * FILTERS), float(np.log(rate / (1 - rate))), {None: 1.1})
    words_of = [w.reshape(-1, parts) for w in binary_rows(rows.column("words"), np.uint16)]
    order = np.argsort([crc32(w.astype(np.int32)) for w in words_of], kind="stable")
    apart = np.zeros(len(y), bool)
    apart[order[::5]] = True
    fitted = [t for t, a in zip(words_of, apart) if not a]
    table, offsets, layer, bias = fit_filters(fitted, y[~apart])
    bias += log_odds_shift(counts, {c: int((y[~apart] == c).sum()) for c in (0, 1)})
    model = ToxicityModel(table, offsets, layer, bias)
    model.thresholds = fit_thresholds(docs, known_labels(labels, "toxic"), rows.select(["doc_id", "label"]).filter(pa.array(~apart)), model, least)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity", keep_text: bool = True) -> DataFrame:
    """Add the probability of toxicity, from the whole ``text`` alone, and ``toxic``: whether it reaches its language's threshold.

    Null texts score as empty ones; unknown and null languages use the common threshold. Earlier columns of
    these names are replaced. ``keep_text`` false drops the text.
    """
    scored = add_scores(docs.drop("toxic"), model.scores, column, keep_text)
    limit = F.lit(model.thresholds[None])
    for lang, own in model.thresholds.items():
        limit = limit if lang is None else F.when(F.col("lang") == lang, F.lit(own)).otherwise(limit)
    return scored.withColumn("toxic", F.col(column) >= limit)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents, from a model that never saw the labels of the held-out quarter."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    scored = score_toxicity(docs, model, "score", keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")
