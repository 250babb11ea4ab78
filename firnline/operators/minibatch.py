"""Mini-batch k-means (Sculley, 2010) whose batches all come from one scan.

A hash of its key deals a row to one of the steps, or to none, so all batches
are drawn together. They are small by choice, and the steps run on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.functions.draws import seeded_uniform


def draw_batches(rows: DataFrame, key: str, vector: str, batch_size: int, steps: int, seed: int) -> list[np.ndarray]:
    """Return up to ``steps`` disjoint batches of about ``batch_size`` vectors; small tables are dealt out whole."""
    n = rows.count()
    if not n:
        return []
    share = min(1 / steps, batch_size / n)
    step = F.floor(seeded_uniform(seed, key) / F.lit(share)).cast("int")
    drawn = rows.select(step.alias("step"), F.col(key).alias("key"), F.col(vector).alias("vector")).where(F.col("step") < steps)
    found = sorted(drawn.collect(), key=lambda r: (r["step"], r["key"]))
    return [np.array([r["vector"] for r in found if r["step"] == s], float) for s in sorted({r["step"] for r in found})]


def first_centres(points: np.ndarray, k: int) -> np.ndarray:
    """Spread-out first centres: each next one is the best of some draws by squared distance (k-means++)."""
    draw = np.random.default_rng(0)
    centres = [points[draw.integers(len(points))]]
    away = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k:
        chances = away / away.sum() if away.sum() else None
        tried = points[draw.choice(len(points), size=8, p=chances)]
        left = np.minimum(away, ((points[None] - tried[:, None]) ** 2).sum(axis=2))
        best = left.sum(axis=1).argmin()
        centres.append(tried[best])
        away = left[best]
    return np.array(centres)


def fit(batches: list[np.ndarray], k: int) -> list[list[float]]:
    """Move each centre to the running mean of the vectors that the batches have brought it."""
    points = np.concatenate(batches)
    centres = first_centres(points, min(k, len(np.unique(points, axis=0))))
    counts = np.zeros(len(centres))
    for batch in batches:
        nearest = ((batch[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, batch)
        counts += new
        hit = new > 0
        centres[hit] += (sums[hit] - new[hit, None] * centres[hit]) / counts[hit, None]
    return centres.tolist()
