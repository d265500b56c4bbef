"""What the text classifiers share: bounded samples of labelled documents, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """The labelled documents as (``doc_id``, ``_label``), without null ids and labels; of several labels the largest counts."""
    return labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("_label"))


def label_sample(labels: DataFrame, label: str, rows: int, seed: int = 17) -> tuple[DataFrame, dict[int, int]]:
    """At most ``rows`` / 2 documents of each class (0 and 1) as (``doc_id``, ``_label``), and the classes' full counts.

    The draw depends on ids and ``seed`` only. The sample is small enough to broadcast.
    """
    known = known_labels(labels, label)
    counts = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}
    draws = [known.where(F.col("_label") == c).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows // 2) for c in (0, 1)]
    return F.broadcast(draws[0].unionByName(draws[1])), counts


def binary_rows(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    """The values of a binary column as arrays on its own memory, without copies."""
    out = []
    for chunk in column.chunks:
        if len(chunk):
            ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            data = chunk.buffers()[2] or b""
            out += [np.frombuffer(data, dtype, (b - a) // np.dtype(dtype).itemsize, a) if b > a else np.zeros(0, dtype) for a, b in zip(ends, ends[1:])]
    return out


def log_odds_shift(counts: dict[int, int], drawn: dict[int, int]) -> float:
    """What to add to the log-odds of a model fitted on the sample, so that they hold for all labelled rows."""
    if not all(counts.get(c) and drawn.get(c) for c in (0, 1)):
        return 0.0
    return log(counts[1] / counts[0]) - log(drawn[1] / drawn[0])


def add_scores(docs: DataFrame, scores: Callable[[pa.Array], np.ndarray], column: str, keep_text: bool) -> DataFrame:
    """Add ``scores`` of ``text`` to every row, batch by batch; without ``keep_text``, the text isn't sent back."""
    docs = docs.drop(column)
    kept = [c for c in docs.columns if keep_text or c != "text"]

    def score(batches):
        for batch in batches:
            found = pa.array(scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, column])

    return docs.mapInArrow(score, docs.select(*kept).schema.add(column, "double"))
