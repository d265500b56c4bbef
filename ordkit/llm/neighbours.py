"""Approximate nearest neighbours with a learned partition of the space.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal size with few edges between
them, and a small softmax classifier learns to tell the part of a vector (Dong et al., *Learning Space
Partitions for Nearest Neighbor Search*, 2020). Every vector is filed under its most probable part. A query
looks into its several most probable parts, as many as the sample shows to be needed and more if they hold
too few vectors, and ranks what it finds there by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordkit.llm.common import materialise, read_table

#: Most vectors that the partition is fitted on.
SAMPLE = 8192
#: Neighbours in the sample's graph.
DEGREE = 10
#: Vectors of one part that one task compares with the part's queries.
BLOCK_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, only finite numbers, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest ``rows`` of each query, itself included if it is there."""
    length = (rows * rows).sum(1)
    return np.concatenate([np.argpartition(length - 2 * part @ rows.T, k - 1, axis=1)[:, :k] for part in np.array_split(queries, len(queries) // 512 + 1)])


def cut_graph(vectors: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Parts of equal size with few edges between them, by repeated halving.

    A half starts at the median of the main direction; then nodes move to the side where most of their
    neighbours are, as many one way as the other.
    """
    part = np.zeros(len(vectors), int)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            if len(own) < 2:
                continue
            place = np.full(len(vectors), -1)
            place[own] = np.arange(len(own))
            edges = place[neighbours[own]]
            inside = edges >= 0
            centred = vectors[own] - vectors[own].mean(0)
            pull = centred @ np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
            side = np.zeros(len(own))
            for _ in range(rounds):
                upper = np.argsort(pull, kind="stable")[len(own) // 2 :]
                new = np.full(len(own), -1.0)
                new[upper] = 1.0
                if (new == side).all():
                    break
                side = new
                out = np.where(inside, side[edges], 0)
                back = np.bincount(edges[inside], np.broadcast_to(side[:, None], edges.shape)[inside], len(own))
                pull = out.sum(1) + back + 0.5 * side
            part[own[side > 0]] += 1 << level
    return part


def fit_softmax(x: np.ndarray, y: np.ndarray, parts: int, epochs: int = 40, rate: float = 0.5, seed: int = 17) -> np.ndarray:
    """Weights (with a last row for the constant 1) by stochastic gradient descent, with steps scaled for each number."""
    rng = np.random.default_rng(seed)
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, square, target = np.zeros((x.shape[1], parts)), np.full((x.shape[1], parts), 1e-4), np.eye(parts)[y]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), len(x) // 128 + 1):
            z = x[rows] @ weights
            p = np.exp(z - z.max(1, keepdims=True))
            slope = x[rows].T @ (p / p.sum(1, keepdims=True) - target[rows]) / max(len(rows), 1)
            square += slope * slope
            weights -= rate * slope / np.sqrt(square)
    return weights


@dataclass
class Partition:
    """A classifier of vectors and the number of parts that a query has to look into."""

    weights: np.ndarray
    probes: int
    scale: float

    def ranked(self, vectors: np.ndarray, top: int) -> np.ndarray:
        """The ``top`` most probable parts of each vector, most probable first."""
        z = vectors / self.scale @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-z, axis=1, kind="stable")[:, :top]


def fit_partition(sample: np.ndarray, parts: int, k: int = 10, recall: float = 0.97) -> Partition:
    """Fit on ``sample`` and choose the fewest probes that find ``recall`` of its vectors' ``k`` nearest others."""
    scale = float(np.sqrt((sample * sample).sum(1).mean())) or 1.0
    sample = sample / scale
    near = nearest(sample, sample, min(max(k, DEGREE) + 1, len(sample)))
    weights = fit_softmax(sample, cut_graph(sample, near, parts), parts)
    model = Partition(weights, parts, 1.0)
    order = model.ranked(sample, parts)
    rank = np.argsort(order, axis=1)  # how early a vector looks into each part
    needed = np.take_along_axis(rank, order[:, 0][near], axis=1)
    found = [(needed < probes).mean() for probes in range(1, parts + 1)]
    return Partition(weights, 1 + int(np.argmax(np.array(found) >= recall)), scale)


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, parts: int | None = None, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance in double precision; ties go
    to the smaller id. Rows with the query's own id are no candidates. Vectors that are null, all zero, not finite
    or of another length than most take no part. All vectors are filed; only the partition is fitted on a sample,
    of ``SAMPLE`` vectors at most. ``parts`` is a power of two and grows with the table if not given, up to 256.
    """
    columns = ["vec_id", F.col("embedding").cast("array<double>").alias("embedding")]
    vectors = vectors.select(*columns).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    queries = queries.select(*columns).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    dim, total = lengths[0]
    whole = F.size("embedding") == dim
    drawn = vectors.where(whole).orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).select("embedding").toArrow()
    sample = drawn.column(0).combine_chunks().flatten().to_numpy().reshape(-1, dim)
    parts = parts or 1 << min(8, max(0, (total // 2000).bit_length()))
    model = fit_partition(sample, parts, k, recall)

    def file(sizes: np.ndarray | None = None):
        """The part of each vector, or with the parts' ``sizes`` those that a query looks into: more if few rows are in them."""
        def filed(batches):
            for batch in batches:
                x = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                found, n = model.ranked(x, 1 if sizes is None else parts), np.ones(len(x), int)
                if sizes is not None:
                    n = np.minimum(np.maximum(model.probes, 1 + (np.cumsum(sizes[found], axis=1) <= k).sum(1)), parts)
                ends = pa.array(np.append(0, np.cumsum(n)), pa.int32())
                looked = found[np.arange(found.shape[1]) < n[:, None]]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(looked, pa.int32()))], ["vec_id", "embedding", "_parts"])

        return filed

    schema_in = "vec_id long, embedding array<double>, _parts array<int>"
    rows = materialise(vectors.where(whole).mapInArrow(file(), schema_in).select("vec_id", "embedding", F.col("_parts")[0].alias("_part")))
    sizes = np.zeros(parts, int)
    for part, size in rows.groupBy("_part").count().collect():  # at most 256 parts
        sizes[part] = size
    blocks = {part: -(-int(size) // BLOCK_ROWS) for part, size in enumerate(sizes) if size}
    count = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("_part"))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("vec_id"), count).cast("int"))
    asked = (
        queries.where(whole).mapInArrow(file(sizes), schema_in)
        .select("vec_id", "embedding", F.explode("_parts").alias("_part")).where(count.isNotNull())
        .withColumn("_block", F.explode(F.sequence(F.lit(0), count - 1)))
    )

    def compare(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(wanted):
            x, ids = np.stack(found["embedding"].to_numpy()), found["vec_id"].to_numpy()
            length = (x * x).sum(1)
            for query, q in zip(wanted["vec_id"], wanted["embedding"]):
                rough = length - 2 * (x @ q)
                rough[ids == query] = np.inf
                cut = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                near = np.flatnonzero((rough <= cut + 1e-9 * (abs(cut) + q @ q)) & (ids != query))
                score = np.sqrt(((x[near] - q) ** 2).sum(1))
                best = np.lexsort((ids[near], score))[:k]
                out += [(query, ids[near[b]], score[b]) for b in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["_part", "_block"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
