"""Groups of securities by the level and the volatility of their weight.

This is Lloyd's k-means as one aggregation per step, seeded by splitting the widest group along
its principal axis (Su and Dy, 2007). MLlib's seeding is random, depends on the partitioning and
can leave groups empty; this gives the same full set of groups on every run.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.plans.series import daily_series
from weightbook.workspace import materialize

_FEATURE_COLUMNS = ("level", "volatility")


@dataclass(frozen=True)
class _ClusterStats:
    """The moments of the securities nearest to one centre, in original units."""

    size: int
    mean: np.ndarray
    covariance: np.ndarray


def build_security_profiles(raw: DataFrame, min_days: int = 7) -> DataFrame:
    """The mean and the sample deviation of each security's daily weights."""
    return (
        daily_series(raw, "part")
        .groupBy("code")
        .agg(
            F.avg("part").alias("level"),
            F.stddev_samp("part").alias("volatility"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def cluster_profiles(
    profiles: DataFrame, count: int = 4, tolerance: float = 0.02, max_steps: int = 500
) -> DataFrame:
    """Add each profile's ``cluster``, numbered by rising level, and that cluster's centre.

    Distances and ``tolerance`` are in standard deviations of each axis. There are fewer than
    ``count`` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    groups = _summarize_clusters(profiles, F.lit(0))
    if not groups:
        return _assign_clusters(profiles, [np.zeros(2)], np.zeros(2))

    (everything,) = groups
    variance = (
        np.diag(everything.covariance) * everything.size / max(everything.size - 1, 1)
    )
    scale = np.divide(1, np.sqrt(variance), out=np.zeros(2), where=variance > 0)
    for _ in range(max_steps):
        centres = (
            _split_highest_sse_cluster(groups, scale)
            if len(groups) < count
            else _sorted_centroids(groups)
        )
        known = len(groups)
        groups = _summarize_clusters(profiles, _nearest_centroid(centres, scale))
        complete = len(groups) == len(centres) and len(groups) in (count, known)
        if complete and _max_centroid_shift(centres, groups, scale) <= tolerance:
            return _assign_clusters(profiles, centres, scale)
    raise RuntimeError(f"The clusters had not settled after {max_steps} steps")


def _sorted_centroids(groups: list[_ClusterStats]) -> list[np.ndarray]:
    return sorted((group.mean for group in groups), key=tuple)


def _max_centroid_shift(
    centres: list[np.ndarray], groups: list[_ClusterStats], scale: np.ndarray
) -> float:
    return max(
        np.linalg.norm((group.mean - c) * scale) for c, group in zip(centres, groups)
    )


def _split_highest_sse_cluster(
    groups: list[_ClusterStats], scale: np.ndarray
) -> list[np.ndarray]:
    """The groups' means, with two centres in place of the one with the largest squared error."""
    widest = max(
        groups, key=lambda group: group.size * np.diag(group.covariance) @ scale**2
    )
    variances, axes = np.linalg.eigh(widest.covariance * np.outer(scale, scale))
    if variances[-1] <= 0:
        return _sorted_centroids(groups)
    step = np.divide(
        axes[:, -1] * np.sqrt(variances[-1]), scale, out=np.zeros(2), where=scale > 0
    )
    others = [group.mean for group in groups if group is not widest]
    return sorted([*others, widest.mean - step, widest.mean + step], key=tuple)


def _nearest_centroid(centres: list[np.ndarray], scale: np.ndarray) -> Column:
    """The 1-based number of the nearest centre.

    The centres go in as one array, not as constants, so each step reuses the generated code.
    """
    level, volatility = (
        F.col(axis) * float(factor) for axis, factor in zip(_FEATURE_COLUMNS, scale)
    )
    scaled = F.from_json(
        F.lit(json.dumps((centres * scale).tolist())), "array<array<double>>"
    )
    distances = F.transform(
        scaled, lambda at: F.hypot(level - at[0], volatility - at[1])
    )
    return F.array_position(distances, F.array_min(distances))


def _summarize_clusters(profiles: DataFrame, cluster: Column) -> list[_ClusterStats]:
    """The non-empty groups, in the order of their centres."""
    moments = profiles.groupBy(cluster.alias("cluster")).agg(
        F.count("*"),
        F.array(*map(F.avg, _FEATURE_COLUMNS)),
        F.array(
            *(
                F.covar_pop(one, other)
                for one in _FEATURE_COLUMNS
                for other in _FEATURE_COLUMNS
            )
        ),
    )
    return [
        _ClusterStats(size, np.array(mean), np.reshape(covariance, (2, 2)))
        for _, size, mean, covariance in sorted(moments.collect())
    ]


def _assign_clusters(
    profiles: DataFrame, centres: list[np.ndarray], scale: np.ndarray
) -> DataFrame:
    coordinates = {
        f"center_{axis}": F.element_at(
            F.lit(values.tolist()), F.col("cluster").cast("int")
        )
        for axis, values in zip(_FEATURE_COLUMNS, np.transpose(centres))
    }
    return profiles.withColumn(
        "cluster", _nearest_centroid(centres, scale)
    ).withColumns(coordinates)
