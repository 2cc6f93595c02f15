"""Inverted-file (IVF) index: vectors partitioned into cells by direction and norm, with per-cell statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
    xxhash64,
)

from vitrine.functions.draws import DEFAULT_SEED, random_fraction, random_key
from vitrine.functions.matrices import (
    sum_rows_by_group,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from vitrine.operators.scan import MAX_SCORES_PER_BATCH
from vitrine.operators.skew import skew_join
from vitrine.runtime import materialize, materialize_with_metrics

# The centroid count grows with the square root of the catalog size. Centroids are broadcast, so their total number of
# values is capped. At 896 dimensions, this limit is enough for 300 million vectors.
MAX_CENTROID_VALUES = 32_000_000
# Training vectors sampled per centroid, and the approximate maximum number of values held by one task.
SAMPLE_PER_CELL = 24
TASK_VALUES = 16_000_000
K_MEANS_ITERATIONS = 8
# Tolerance in radians for the floating-point error of arccos near 1.
ANGLE_TOLERANCE = 1e-6
# Each centroid has one cell per norm band. Band boundaries shrink by BAND_RATIO, and the last band is open-ended.
NORM_BANDS = 3
BAND_RATIO = 0.75


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics: centroid index, vector count, maximum norm and maximum angle from the centroid."""

    directions: np.ndarray
    direction_of: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """Estimate the maximum dot product in each cell for every query."""
        return (queries @ self.directions.T)[:, self.direction_of] * self.lengths

    def most_promising(
        self, queries: np.ndarray, num_probes: int, margin: float = 0
    ) -> np.ndarray:
        """Return a mask of each query's top ``num_probes`` cells by estimated score, plus any within ``margin``."""
        estimates = self.promise(queries)
        num_probes = min(num_probes, len(self.sizes))
        return (
            estimates
            >= np.partition(estimates, -num_probes, axis=1)[:, [-num_probes]] - margin
        )

    def able_to_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the cells whose upper bound on the dot product is at least the query's threshold."""
        query_angles = np.arccos(
            np.clip(normalize_rows(queries) @ self.directions.T, -1, 1)
        )[:, self.direction_of]
        max_cosines = np.cos(
            np.clip(query_angles - self.angles - ANGLE_TOLERANCE, 0, np.pi / 2)
        )
        return (
            np.linalg.norm(queries, axis=1, keepdims=True) * self.lengths * max_cosines
            >= thresholds[:, None]
        )


def sample_vectors(vectors: DataFrame, key: str, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows by key hash, so the result is independent of row order."""
    return (
        vectors.orderBy(random_key(DEFAULT_SEED, "vector sample", key), key)
        .limit(sample_size)
        .toArrow()
    )


def _iter_cosine_batches(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        batch @ centroids.T
        for batch in np.array_split(
            points, 1 + len(points) * len(centroids) // MAX_SCORES_PER_BATCH
        )
    )


def _spherical_k_means(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    points = normalize_rows(sample).astype(np.float32)
    centroids = points[:num_centroids]
    for _ in range(K_MEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                cosines.argmax(axis=1)
                for cosines in _iter_cosine_batches(points, centroids)
            ]
        )
        sums = sum_rows_by_group(points, nearest, len(centroids))
        centroids = normalize_rows(sums[np.unique(nearest)])
    return normalize_rows(centroids.astype(np.float64))


def _assign_nearest_centroid(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each vector's nearest centroid index (``direction``), norm (``length``) and ``angle`` from that centroid."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("struct<direction:int,length:double,angle:double>")
    def find_nearest_centroid(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        matches = [
            (scores.argmax(axis=1), scores.max(axis=1))
            for scores in _iter_cosine_batches(
                normalize_rows(matrix), broadcast_centroids.value
            )
        ]
        nearest, cosines = map(np.concatenate, zip(*matches))
        columns = [
            nearest.astype(np.int32),
            np.linalg.norm(matrix, axis=1),
            np.arccos(np.clip(cosines, -1, 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["direction", "length", "angle"])

    return vectors.withColumn("place", find_nearest_centroid("vector")).select(
        *vectors.columns, "place.*"
    )


def _fit_centroids(vectors: DataFrame, key: str, num_rows: int, dim: int) -> np.ndarray:
    """Fit centroids on a sample. Large samples are partitioned by coarse centroids, then clustered in parallel."""
    num_centroids = min(2 * isqrt(num_rows), MAX_CENTROID_VALUES // dim)
    sample_size = min(num_rows, num_centroids * SAMPLE_PER_CELL)
    rows_per_task = max(1, TASK_VALUES // dim)
    randomized = vectors.select(
        "vector", random_fraction(DEFAULT_SEED, "cell sample", key).alias("draw")
    )
    sample = randomized.filter(col("draw") < sample_size / num_rows)
    group_keys = []
    if sample_size > rows_per_task:
        coarse_centroids = _spherical_k_means(
            to_matrix(sample_vectors(sample, "draw", rows_per_task)["vector"]),
            2 * sample_size // rows_per_task,
        )
        sample = materialize(_assign_nearest_centroid(sample, coarse_centroids))
        sample = skew_join(sample, sample.groupBy("direction").count(), ["direction"])
        group_keys = [
            "direction",
            pmod(xxhash64("draw"), F.ceil(col("count") / rows_per_task)),
        ]

    def fit_group(group: pa.Table) -> pa.Table:
        centroids = _spherical_k_means(
            to_matrix(group.sort_by("draw")["vector"]),
            ceil(len(group) * num_centroids / sample_size),
        )
        return pa.table({"vector": to_vectors(centroids)})

    fitted = sample.groupBy(*group_keys).applyInArrow(fit_group, "vector array<double>")
    return np.unique(to_matrix(fitted.toArrow()["vector"]), axis=0)


def assign_cells(
    vectors: DataFrame, key: str, num_rows: int, dim: int
) -> tuple[DataFrame, CellStats]:
    """Assign a ``cell`` to each of the ``num_rows`` vectors of dimension ``dim`` and compute per-cell statistics."""
    centroids = _fit_centroids(vectors, key, num_rows, dim)
    assigned, metrics = materialize_with_metrics(
        _assign_nearest_centroid(vectors, centroids),
        typical=avg(rint(8 * log(BAND_RATIO, "length"))),
    )
    # Center the middle band on the typical norm so that vectors of equal norm stay in the same band.
    band_index = floor(
        log(BAND_RATIO, "length") - (metrics["typical"] or 0) / 8 + NORM_BANDS / 2
    )
    assigned = assigned.withColumn(
        "band", greatest(least(band_index, lit(NORM_BANDS - 1)), lit(0))
    )
    summary = (
        assigned.groupBy("direction", "band")
        .agg(count("*"), F.max("length"), F.max("angle"))
        .toArrow()
    )
    summary = summary.sort_by([("direction", "ascending"), ("band", "ascending")])
    centroid_ids, _, sizes, max_norms, max_angles = (
        column.to_numpy() for column in summary.columns
    )
    cell_lookup = summary.select(["direction", "band"]).append_column(
        "cell", pa.array(range(len(summary)), pa.int32())
    )
    indexed = assigned.join(
        broadcast(vectors.sparkSession.createDataFrame(cell_lookup)),
        ["direction", "band"],
    )
    return indexed.select(*vectors.columns, "cell"), CellStats(
        centroids, centroid_ids, sizes, max_norms, max_angles
    )
