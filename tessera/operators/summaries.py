"""Sum up any number of vectors as a few weighted means, and find cluster centres from those.

Summaries can be merged: the means of two summaries are summed up like vectors, by weight. So
each task sums up its own rows, and a stream keeps one summary of fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Weighted means kept in a summary.
MEANS = 1000
#: Tasks that merge the summaries of all others before the last one does.
MERGERS = 16
SUMMARY = "weight double, mean array<double>"


def nearest_of(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(index, squared distance)`` of the centre nearest to each point."""
    distances = np.maximum((points * points).sum(1)[:, None] + (centres * centres).sum(1)[None, :] - 2.0 * points @ centres.T, 0.0)
    return distances.argmin(1), distances.min(1)


def spread_out(points: np.ndarray, weights: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """Up to ``k`` different points, each drawn by its weighted squared distance to those before it."""
    picked = [int(draw.choice(len(points), p=weights / weights.sum()))]
    gaps = ((points - points[picked[0]]) ** 2).sum(1)
    while len(picked) < k and (gaps * weights).sum() > 0:
        chances = gaps * weights
        picked.append(int(draw.choice(len(points), p=chances / chances.sum())))
        gaps = np.minimum(gaps, ((points - points[picked[-1]]) ** 2).sum(1))
    return points[picked]


def weighted_means(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, means)`` of the points nearest to each centre; centres without points are left out."""
    group, _ = nearest_of(points, centres)
    total = np.bincount(group, weights, len(centres))
    sums = np.stack([np.bincount(group, weights * column, len(centres)) for column in points.T], axis=1)
    return total[total > 0], sums[total > 0] / total[total > 0][:, None]


def summed_up(points: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, means)``: at most ``size`` weighted means in place of all points."""
    if len(points) <= size:
        return weights, points
    return weighted_means(points, weights, spread_out(points, weights, size, np.random.default_rng(len(points))))


def summarize(summary: DataFrame, size: int = MEANS) -> DataFrame:
    """At most ``size`` rows ``(weight, mean)`` in place of those of ``summary``; total weight and mean stay the same."""

    def shrink(batches):
        weights, points = np.zeros(0), None
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = batch.column("mean").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            points = fresh if points is None else np.concatenate([points, fresh])
            weights = np.concatenate([weights, batch.column("weight").to_numpy(zero_copy_only=False)])
            if len(points) > 8 * size:
                weights, points = summed_up(points, weights, size)
        if points is not None:
            weights, points = summed_up(points, weights, size)
            yield pa.RecordBatch.from_arrays([pa.array(weights), pa.array(list(points), pa.list_(pa.float64()))], names=["weight", "mean"])

    for tasks in (MERGERS, 1):
        summary = summary.mapInArrow(shrink, SUMMARY).repartition(tasks)
    return summary.mapInArrow(shrink, SUMMARY)


def best_centres(weights: np.ndarray, points: np.ndarray, k: int, starts: int = 20, rounds: int = 50) -> np.ndarray:
    """``k`` centres with the least weighted squared distance to ``points`` among several starts of k-means.

    With fewer than ``k`` different points, some centres coincide.
    """
    draw, best, least = np.random.default_rng(7), None, np.inf
    for _ in range(starts):
        centres = spread_out(points, weights, k, draw)
        for _ in range(rounds):
            moved = weighted_means(points, weights, centres)[1]
            if moved.shape == centres.shape and np.allclose(moved, centres):
                break
            centres = moved
        cost = float((nearest_of(points, centres)[1] * weights).sum())
        if cost < least:
            best, least = centres, cost
    return np.concatenate([best, np.repeat(best[:1], k - len(best), axis=0)])


def centres_of_summary(summary: DataFrame, k: int) -> DataFrame:
    """``(cluster, centre)``: ``k`` cluster centres of a summary, none for an empty one."""

    def fit(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            points = np.concatenate([b.column("mean").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1) for b in batches])
            weights = np.concatenate([b.column("weight").to_numpy(zero_copy_only=False) for b in batches])
            centres = best_centres(weights, points, k)
            yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(centres), pa.list_(pa.float64()))], names=["cluster", "centre"])

    return summary.select(F.col("weight"), F.col("mean")).coalesce(1).mapInArrow(fit, "cluster int, centre array<double>")
