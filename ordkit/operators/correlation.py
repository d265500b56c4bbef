"""The groups whose values over time correlate most closely, found by comparing groups in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups in one block, about; a task compares two blocks.
BLOCK = 512
#: Values that differ by less than this share of the largest one count as constant.
CONSTANT = 1e-9
#: Share of its squares above which a group's variance is exact enough when it comes from sums of products.
CLEAR = 1e-4


def _dense(rows: pd.DataFrame, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One line of values for each group, scaled to at most 1, and which of them are known (1) or not (0)."""
    values, known = np.zeros((2, len(rows), len(times)))
    for line, (at, own) in enumerate(zip(rows["_times"], rows["_values"])):
        place = np.searchsorted(times, at)
        values[line, place] = own / (np.abs(own).max() or 1.0)
        known[line, place] = 1
    return values, known


def _centred(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values relative to each line's mean and scaled to at most 1, and the smallest deviation there that isn't constant."""
    moved = (values - (values.sum(1) / known.sum(1))[:, None]) * known
    width = np.abs(moved).max(1)
    width[width == 0] = 1.0
    return moved / width[:, None], CONSTANT / width


def _one_by_one(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray) -> np.ndarray:
    """Correlation of one line with each line of ``y``, from deviations over the shared times alone."""
    both = (in_x * in_y) > 0
    apart, varies = [], True
    for side in (np.broadcast_to(x, y.shape), y):
        low, high = np.where(both, side, np.inf).min(1), np.where(both, side, -np.inf).max(1)
        varies = varies & (high - low > CONSTANT * np.maximum(np.abs(low), np.abs(high)))
        moved = np.where(both, side - (np.where(both, side, 0).sum(1) / both.sum(1))[:, None], 0)
        apart.append(moved / np.maximum(np.abs(moved).max(1), np.finfo(float).tiny)[:, None])
    a, b = apart
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(varies, (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)), np.nan)


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's r of each line of ``x`` with each of ``y`` over their shared times, and how many those are.

    r is NaN with fewer than ``least`` shared times, or if a line is constant there. Products of whole blocks give
    nearly all results; pairs that hardly vary over the shared times are computed one by one.
    """
    n = in_x @ in_y.T
    (a, least_a), (b, least_b) = _centred(x, in_x), _centred(y, in_y)
    squares_a, squares_b = (a * a) @ in_y.T, in_x @ (b * b).T
    sums_a, sums_b = a @ in_y.T, in_x @ b.T
    with np.errstate(invalid="ignore", divide="ignore"):
        vary_a, vary_b = squares_a - sums_a**2 / n, squares_b - sums_b**2 / n
        r = (a @ b.T - sums_a * sums_b / n) / np.sqrt(vary_a * vary_b)
    clear = (vary_a > np.maximum(CLEAR * squares_a, n * least_a[:, None] ** 2)) & (vary_b > np.maximum(CLEAR * squares_b, n * least_b**2))
    r[n < least] = np.nan
    for line in np.flatnonzero(((n >= least) & ~clear).any(1)):
        others = np.flatnonzero((n[line] >= least) & ~clear[line])
        r[line, others] = _one_by_one(x[line], in_x[line], y[others], in_y[others])
    return np.clip(r, -1, 1), n


def _closest(own: np.ndarray, others: np.ndarray, r: np.ndarray, n: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` others with the largest absolute r of each line, at least those that tie with the last one."""
    strength = np.where(np.isnan(r), -1.0, np.abs(r))
    cut = np.partition(strength, -k, axis=1)[:, -k] if strength.shape[1] > k else np.zeros(len(own))
    line, other = np.nonzero(strength >= np.maximum(cut, 0)[:, None])
    return pd.DataFrame({"own": own[line], "other_id": others[other], "n_shared": n[line, other].astype(int), "r": r[line, other]})


def closest_correlations(rows: DataFrame, by: str, at: str, value: str, k: int = 5, least: int = 30, block: int = BLOCK) -> DataFrame:
    """For each group its ``k`` others with the largest absolute correlation: ``by``, ``rank``, ``other_id``, ``n_shared``, ``r``.

    ``rows`` has at most one finite ``value`` for each group and whole number ``at``. Two groups are compared over the
    ``n_shared`` places that both have, if these are at least ``least`` and both groups vary there; ties go to
    the smaller id. Groups are dealt into blocks, and each pair of blocks is one task, which sends on only the
    closest ones of each group. A group's values lie in one row, so ``at`` should be coarse, such as a day.
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(at).cast("long").alias("t"), F.col(value).cast("double").alias("v"))))
    series = rows.groupBy(by).agg(pairs.alias("_pairs"), F.min(value).alias("_low"), F.max(value).alias("_high"))
    series = series.where((F.size("_pairs") >= least) & (F.col("_low") < F.col("_high")))
    series = series.select(F.col(by).alias("own"), F.col("_pairs.t").alias("_times"), F.col("_pairs.v").alias("_values")).checkpoint()
    blocks = -(-series.count() // block) or 1
    dealt = series.withColumn("_block", F.pmod(F.xxhash64("own"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"_a": F.least("_block", "_with"), "_b": F.greatest("_block", "_with")}).drop("_with")

    def compare(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        times = np.unique(np.concatenate(found["_times"].to_numpy()))
        first, second = (found[found["_block"] == side] for side in key)
        if first.empty or second.empty:
            return pd.DataFrame({"own": [], "other_id": [], "n_shared": [], "r": []})
        ids, other_ids = first["own"].to_numpy(), second["own"].to_numpy()
        r, n = correlations(*_dense(first, times), *_dense(second, times), least)
        if key[0] == key[1]:
            r = np.triu(r, 1) + np.triu(r, 1).T  # the same both ways
            np.fill_diagonal(r, np.nan)
            return _closest(ids, ids, r, n, k)
        return pd.concat([_closest(ids, other_ids, r, n, k), _closest(other_ids, ids, r.T, n.T, k)])

    kind = rows.schema[by].dataType.simpleString()
    found = dealt.groupBy("_a", "_b").applyInPandas(compare, f"own {kind}, other_id {kind}, n_shared long, r double")
    order = Window.partitionBy("own").orderBy(F.abs("r").desc(), "other_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("own").alias(by), "rank", "other_id", "n_shared", "r")
