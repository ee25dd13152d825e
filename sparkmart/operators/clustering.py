"""K-means for points on a bounded grid.

Spark counts the rows in each grid cell in one pass. The iterations then run on those counts, whose
number is bounded by the grid size, instead of scanning all rows up to a hundred times.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, lit, struct

MAX_CELLS = 100_000


def cluster_cells(
    cells_df: DataFrame,
    coords: Sequence[Column],
    weight_col: str,
    cluster_col: str,
    max_iterations: int,
) -> DataFrame:
    """Run weighted k-means from the initial assignments in ``cluster_col``, until convergence or ``max_iterations``.

    Ties go to the lower cluster id. Clusters that become empty are dropped, not reinitialized.
    """
    cells = (
        cells_df.select(cluster_col, weight_col, *coords).limit(MAX_CELLS + 1).collect()
    )
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"the grid has more than {MAX_CELLS} cells; round the points to a coarser one"
        )
    if not cells:
        return cells_df
    matrix = np.array(sorted(cells), dtype=float)
    centroids = _fit_centroids(
        matrix[:, 0], matrix[:, 1], matrix[:, 2:], max_iterations
    )

    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            (coord - float(mean)) * (coord - float(mean))
            for coord, mean in zip(coords, centroid)
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return cells_df.withColumn(cluster_col, array_min(array(*candidates))["number"])


def _fit_centroids(
    labels: np.ndarray, weights: np.ndarray, points: np.ndarray, max_iterations: int
) -> dict[int, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids used in the last assignment step, keyed by cluster id."""
    for _ in range(max_iterations):
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [
                np.average(points[labels == i], axis=0, weights=weights[labels == i])
                for i in cluster_ids
            ]
        )
        new_labels = cluster_ids[
            ((points[:, None, :] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        ]
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return dict(zip(map(int, cluster_ids), centroids))
