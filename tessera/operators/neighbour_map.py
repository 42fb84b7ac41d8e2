"""A two-dimensional map of vectors on which near neighbours stay near.

A bounded sample of landmarks is laid out by stochastic neighbour embedding (t-SNE): each
landmark is drawn to its neighbours and pushed away from the rest until distances on the map
give the same chances of being neighbours as the vectors do. Every vector is then placed
between the landmarks it is closest to, by itself, so any number of vectors can be placed in
parallel and equal vectors share one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Landmarks laid out in one task. Time and memory of the layout grow with its square.
LANDMARKS = 1500
#: A vector is placed between so many of its nearest landmarks.
BETWEEN = 16
#: Vectors placed at a time.
AT_ONCE = 512


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T, 0.0)


def neighbour_chances(distances: np.ndarray, perplexity: float, steps: int = 50) -> np.ndarray:
    """Each row's chances of picking each column as its neighbour, spread over about ``perplexity`` of them.

    Chances fall off as a normal curve, whose width is bisected for each row. Infinite
    distances get no chance.
    """
    nearest = distances.min(1, keepdims=True)
    gaps = distances - nearest
    scale = np.where(np.isfinite(gaps), gaps, 0.0).mean(1, keepdims=True) + 1e-300
    low, high = np.full(scale.shape, -60.0), np.full(scale.shape, 60.0)
    for _ in range(steps):
        middle = (low + high) / 2
        chances = np.exp(-gaps / scale * np.exp(middle))
        total = chances.sum(1, keepdims=True)
        chances /= total
        entropy = -(chances * np.log(chances, where=chances > 0, out=np.zeros_like(chances))).sum(1, keepdims=True)
        wide = entropy > np.log(perplexity)
        low, high = np.where(wide, middle, low), np.where(wide, high, middle)
    return chances


def lay_out(points: np.ndarray, perplexity: float, rounds: int = 500, early: int = 125) -> np.ndarray:
    """Places on the map for distinct ``points``, starting from their two principal axes."""
    n = len(points)
    if n < 3:
        return np.arange(2 * n, dtype=float).reshape(n, 2)
    distances = squared_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    chances = neighbour_chances(distances, max(1.0, min(perplexity, (n - 1) / 3)))
    wanted = ((chances + chances.T) / (2 * n)).astype(np.float32)
    centred = points - points.mean(0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    start = np.zeros((n, 2))
    start[:, : len(axes)] = centred @ axes.T
    places = (start / max(start[:, 0].std(), 1e-300) * 1e-4 + np.random.default_rng(1).normal(0, 1e-6, (n, 2))).astype(np.float32)
    step, speed, gains = max(n / 12 / 4, 50.0), np.zeros_like(places), np.ones_like(places)
    for turn in range(rounds):
        pull = 12.0 if turn < early else 1.0
        closeness = 1.0 / (1.0 + squared_distances(places, places))
        np.fill_diagonal(closeness, 0.0)
        force = (pull * wanted - closeness / closeness.sum()) * closeness
        slope = 4.0 * (force.sum(1)[:, None] * places - force @ places)
        gains = np.maximum(np.where(slope * speed < 0, gains + 0.2, gains * 0.8), 0.01)
        speed = (0.5 if turn < early else 0.8) * speed - step * gains * slope
        places = places + speed
        places -= places.mean(0)
    return places.astype(float)


def place(points: np.ndarray, landmarks: np.ndarray, places: np.ndarray, perplexity: float = 3.0) -> np.ndarray:
    """A place for each of ``points`` between those of its nearest landmarks; a landmark gets its own."""
    distances = squared_distances(points, landmarks)
    nearest = distances.argmin(1)
    own = (points == landmarks[nearest]).all(1)
    out = places[nearest].copy()
    if len(landmarks) > 3 and not own.all():
        near = np.argpartition(distances[~own], min(BETWEEN, len(landmarks)) - 1, axis=1)[:, :BETWEEN]
        shares = neighbour_chances(np.take_along_axis(distances[~own], near, axis=1), perplexity)
        out[~own] = (shares[:, :, None] * places[near]).sum(1)
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def landmark_places(vectors: DataFrame, perplexity: float, landmarks: int) -> tuple[np.ndarray, np.ndarray]:
    """``(vectors, places)`` of up to ``landmarks`` distinct vectors, picked by a hash and laid out in one task."""

    def layout(batches):
        points = [_matrix(b.column("weights")) for b in batches if b.num_rows]
        if points:
            points = np.concatenate(points)
            found = lay_out(points, perplexity)
            lists = [pa.array(list(rows), pa.list_(pa.float64())) for rows in (points, found)]
            yield pa.RecordBatch.from_arrays(lists, names=["point", "place"])

    picked = vectors.select("weights").distinct().orderBy(F.xxhash64("weights"), "weights").limit(landmarks)
    rows = picked.coalesce(1).mapInArrow(layout, "point array<double>, place array<double>").collect()
    return np.array([r["point"] for r in rows]), np.array([r["place"] for r in rows])


def neighbour_map(vectors: DataFrame, perplexity: float = 30.0, landmarks: int = LANDMARKS) -> DataFrame:
    """``(id, label, x, y)`` for ``vectors`` (``id, label, weights``, all of one length, no nulls).

    ``perplexity`` is about the number of neighbours each vector should stay close to. Only
    the landmarks, ``landmarks`` vectors at most, pass through the driver.
    """
    points, places = landmark_places(vectors, perplexity, landmarks)

    def put(column: pa.Array) -> pa.Array:
        cut = [column.slice(start, AT_ONCE) for start in range(0, len(column), AT_ONCE)]
        found = np.concatenate([place(_matrix(part), points, places) for part in cut]) if cut else np.zeros((0, 2))
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["x", "y"])

    return vectors.select("id", "label", F.arrow_udf(put, "x double, y double")("weights").alias("at")).select("id", "label", "at.x", "at.y")
