"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Inner products are searched by pruning on coordinates (Teflioudi, Gemulla and Mykytiuk, *LEMP: Fast Retrieval of
Large Entries in a Matrix Product*, 2015). Rows are filed in blocks of similar length, each with a sorted list of
values for every coordinate. A score that an anchor asks for sets the least cosine that a row of the block needs,
which bounds the row's values at the anchor's largest coordinates. Rows within all these ranges are then
scored exactly, in whole numbers.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordkit.llm.common import materialise
from ordkit.operators.scan import with_index

#: Most rows in a block (fewer if the session's cores would have none), and anchors that one task looks up in it.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 8192
#: Coordinates of an anchor whose ranges are tested.
FOCUS = 24
#: Rows scored first, to learn which score a row must reach.
FIRST = 128
#: Largest component after scaling, so that inner products of up to 1,024 of them stay exact in 64 bits.
LARGEST = 1 << 26


class Block:
    """Rows of similar length, longest first, with sorted values for each coordinate."""

    def __init__(self, rows: pd.DataFrame):
        self.codes = np.stack(rows["codes"].to_numpy()).astype(np.int64)
        length = np.sqrt((self.codes.astype(float) ** 2).sum(1))
        order = np.argsort(-length, kind="stable")
        self.codes, self.length = self.codes[order], length[order]
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]

    @cached_property
    def unit(self) -> np.ndarray:
        return self.codes / np.maximum(self.length, 1)[:, None]

    @cached_property
    def lists(self) -> tuple[np.ndarray, np.ndarray]:
        """For each coordinate, the rows by value, and the sorted values."""
        order = np.argsort(self.unit, axis=0)
        return order, np.take_along_axis(self.unit, order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Positions of all rows whose score can reach ``least``; others may be among them."""
        size = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        if least <= 0 or not size or not self.length[0]:
            return np.arange(len(self.ids))
        cosine = least / (size * self.length[0])
        if cosine > 1 + 1e-9:
            return np.arange(0)
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angle, reach = np.arccos(np.clip(anchor[focus] / size, -1, 1)), np.arccos(min(cosine, 1.0)) + 1e-6
        low, high = np.cos(np.minimum(angle + reach, np.pi)), np.cos(np.maximum(angle - reach, 0))
        order, values = self.lists
        ranges = [(np.searchsorted(values[:, f], lo - 1e-9), np.searchsorted(values[:, f], hi + 1e-9, "right")) for f, lo, hi in zip(focus, low, high)]
        short = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        found = order[slice(*ranges[short]), focus[short]]
        for i, f in enumerate(focus):
            if i != short:
                value = self.unit[found, f]
                found = found[(value >= low[i] - 1e-9) & (value <= high[i] + 1e-9)]
        # What the focus coordinates give, and at most what the others can add.
        part, own = self.unit[np.ix_(found, focus)], anchor[focus] / size
        others = np.sqrt(np.maximum(1 - (part**2).sum(1), 0) * max(1 - (own**2).sum(), 0))
        return found[(part @ own + others + 1e-6) * self.length[found] * size >= least]

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places in ``rows`` of the ``k`` highest scores, ties to smaller ids."""
        if len(rows) > k:
            keep = np.flatnonzero(scores >= np.partition(scores, len(rows) - k)[len(rows) - k])
        else:
            keep = np.arange(len(rows))
        return keep[np.lexsort((self.ids[rows[keep]], -scores[keep]))][:k]


def _positives(k: int):
    """The ``k`` best rows of each anchor's label within a block."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        for label, own in rows.groupby("label") if len(anchors) else ():
            wanted = anchors[anchors["label"] == label]
            block = Block(own) if len(wanted) else None
            for anchor, codes in zip(wanted["vec_id"], wanted["codes"]):
                codes = np.asarray(codes, np.int64)
                first = np.flatnonzero(block.ids[:FIRST] != anchor)
                scores = block.codes[first] @ codes
                if len(block.ids) > FIRST:
                    found = block.candidates(codes, float(np.partition(scores, -k)[-k]) if len(scores) >= k else 0.0)
                    first = found[block.ids[found] != anchor]
                    scores = block.codes[first] @ codes
                out += [(anchor, block.ids[first[i]], scores[i]) for i in block.best(first, scores, k)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, percent: int):
    """For each anchor and positive, the ``k`` best rows of other labels within a block that don't score above the positive."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out, block = [], Block(rows) if len(rows) and len(anchors) else None
        for anchor, label, codes, positives in zip(*(anchors[c] for c in ("vec_id", "label", "codes", "positives"))) if block else ():
            codes, least = np.asarray(codes, np.int64), min(p["score"] for p in positives)
            found = block.candidates(codes, percent * least / 100)
            found = found[(block.labels[found] != label) & (block.ids[found] != anchor)]
            scores = block.codes[found] @ codes
            for p in positives:
                fits = np.flatnonzero((scores <= p["score"]) & (100 * scores >= percent * p["score"]))
                out += [(anchor, p["id"], p["score"], block.ids[found[fits[i]]], scores[fits[i]]) for i in block.best(found[fits], scores[fits], k)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``codes``, the components as ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out, and so are vectors of
    another length than most. Of rows with the same id, the one with the smallest label and vector counts. A
    component beyond ``LARGEST`` stops the job, as scores might not fit.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & (F.size(x) > 0), F.lit(False)))

    def code(v: Column) -> Column:
        too_large = F.raise_error(F.lit("a vector component is too large")).cast("long")
        return F.when(F.abs(v * scale) <= LARGEST, F.floor(v * scale)).otherwise(too_large)

    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", F.transform(x, code).alias("codes")).alias("_row"))
    rows = materialise(rows.groupBy("vec_id").agg(F.min("_row").alias("_row")).select("vec_id", "_row.*"))
    length = rows.groupBy(F.size("codes").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("codes") == length[0]) if length else rows


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the highest scoring rows of other labels up to the positive's score.

    ``rows`` has ``vec_id``, ``label`` and ``codes`` as ``scaled`` gives them; ``is_anchor`` tells the anchors among
    them. A score is the inner product with the anchor. Positives are the ``n_positives`` best other rows of the
    anchor's label; negatives score at least ``percent`` per cent of the positive and at most as high. Ties go to the
    smaller id. All rows are searched; an anchor without positives or a positive without negatives gives no row.
    """
    length = F.aggregate("codes", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    block_rows = min(BLOCK_ROWS, rows.count() // rows.sparkSession.sparkContext.defaultParallelism + 1)
    filed = with_index(rows.withColumn("_length", -length), ["label", "_length", "vec_id"], index="_place")
    filed = materialise(filed.select("vec_id", "label", "codes", (F.col("_place") / block_rows).cast("int").alias("_block")))
    anchors = filed.where(is_anchor).drop("_block")
    parts = anchors.count() // BLOCK_ANCHORS + 1
    n_blocks = (filed.agg(F.max("_block")).first()[0] or 0) + 1
    anchors = anchors.withColumn("_part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    dealt = filed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = dealt.toDF(*dealt.columns)  # columns of its own, to tell them from those of the anchors
    keys = ["_block", "_part"]

    places = filed.select("label", "_block").distinct()
    asked = anchors.join(places, "label")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        _positives(n_positives), "anchor_id long, positive_id long, positive_score long")
    positives = positives.withColumn("_rank", F.row_number().over(order)).where((F.col("_rank") <= n_positives) & (F.col("positive_score") >= 0))
    positives = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))

    asked = materialise(anchors.join(positives, "vec_id")).withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        _negatives(n_negatives, percent), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
