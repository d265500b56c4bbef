"""Linear models fitted through sums of products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_weights(rows: DataFrame, dim: int, label: str = "label", vector: str = "embedding", penalty: float = 1.0) -> DataFrame:
    """Weights of a regularised least-squares model for each label: ``label``, ``dim``, ``weight``, ``n_rows``.

    For each label, the weights minimise the squared error against 1 for rows with the label and 0 for the others,
    plus ``penalty`` times the sum of their squares. Vectors are scaled to length 1 first. Rows need a label and a
    vector of ``dim`` finite elements, not all 0; others are left out, and without any row the result is empty.

    Each task adds up products of its own vectors, so only ``dim`` x ``dim`` sums reach the driver. They are the same
    for all labels, whose equations are then solved in tasks.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    usable = F.coalesce(F.col(label).isNotNull() & (F.size(x) == dim) & finite & F.exists(x, lambda e: e != 0), F.lit(False))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                x /= np.sqrt((x * x).sum(1))[:, None]
                gram += x.T @ x
                labels, row = np.unique(batch["label"], return_inverse=True)
                sums = np.zeros((len(labels), dim))
                np.add.at(sums, row, x)
                yield pd.DataFrame({"label": labels, "row": -1, "sums": list(sums), "n": np.bincount(row)})
        yield pd.DataFrame({"label": None, "row": range(dim), "sums": list(gram), "n": 0})

    kind = rows.schema[label].dataType.simpleString()
    parts = rows.where(usable).select(F.col(label).alias("label"), x.alias("x")).mapInPandas(products, f"label {kind}, row int, sums array<double>, n long")
    parts = parts.groupBy("label", "row").agg(*[F.sum(F.col("sums")[d]).alias(f"_{d}") for d in range(dim)], F.sum("n").alias("n_rows"))
    sums = parts.select("label", "row", F.array(*[f"_{d}" for d in range(dim)]).alias("sums"), "n_rows").checkpoint()
    gram = sums.where("row >= 0").orderBy("row").select("sums").collect()  # ``dim`` rows, or none
    equations = np.array([r["sums"] for r in gram]).reshape(-1, dim) + penalty * np.eye(dim) if gram else np.eye(dim)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                weights = np.linalg.solve(equations, np.stack(batch["sums"].to_numpy()).T).T
                yield pd.DataFrame({
                    "label": np.repeat(batch["label"], dim), "dim": np.tile(np.arange(dim), len(batch)),
                    "weight": weights.ravel(), "n_rows": np.repeat(batch["n_rows"], dim),
                })

    return sums.where("row < 0").mapInPandas(solve, f"label {kind}, dim int, weight double, n_rows long")


def principal_scores(rows: DataFrame, dim: int, n: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's scores on the ``n`` directions of largest variance: ``key``, ``component``, ``score``, ``variance``.

    Vectors are centred first. A component has length 1, and its element of largest absolute value is positive. Rows need a
    vector of ``dim`` finite elements; others are left out. Means and products are summed in tasks, and the driver
    finds the directions of one ``dim`` x ``dim`` matrix.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    used = rows.where(F.coalesce((F.size(x) == dim) & finite, F.lit(False))).select(key, x.alias("x"))
    count, *means = used.agg(F.count(F.lit(1)), *[F.avg(F.col("x")[d]) for d in range(dim)]).first()
    centre = np.array(means, float) if count else np.zeros(dim)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dim, dim))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["x"].to_numpy()) - centre
                total += centred.T @ centred
        yield pd.DataFrame({"row": range(dim), "sums": list(total)})

    parts = used.select("x").mapInPandas(products, "row int, sums array<double>").groupBy("row").agg(*[F.sum(F.col("sums")[d]) for d in range(dim)])
    covariance = np.array([list(r)[1:] for r in parts.orderBy("row").collect()], float).reshape(-1, dim) / max(count, 1)
    values, vectors = np.linalg.eigh(covariance) if count else (np.zeros(dim), np.eye(dim))
    values, vectors = values[::-1][:n], vectors[:, ::-1][:, :n]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(n)])

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = (np.stack(batch["x"].to_numpy()) - centre) @ vectors
                yield pd.DataFrame({key: np.repeat(batch[key], n), "component": np.tile(np.arange(n), len(batch)),
                                    "score": found.ravel(), "variance": np.tile(values, len(batch))})

    kind = rows.schema[key].dataType.simpleString()
    return used.mapInPandas(scores, f"{key} {kind}, component int, score double, variance double")
