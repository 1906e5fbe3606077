"""Regions clustered from user coordinates, for reports that don't depend on city spellings.

Runs k-means on the unit sphere. Centres are initialized from a grid aggregate of all users, so only
one or two expensive full scans are usually needed. Sums use fixed-point arithmetic, so the result
doesn't depend on how the data is partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.arrays import array_literal
from tasktally.functions.geo import AXES, squared_length
from tasktally.models.centres import fit_kmeans
from tasktally.operators.locations import get_geolocated_users
from tasktally.session import materialize
from tasktally.sources.tables import read_users

NUM_REGIONS = 8

# Training stops when no centre moves by more than this fraction of the data's extent (at most 2).
# Each user's own centre is then at most 0.008 farther away than the nearest one.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 200
_GRID_STEPS = 24
_FIXED_POINT_SCALE = 2.0**50


def assign_regions(points: DataFrame, num_regions: int = NUM_REGIONS) -> DataFrame:
    """Add each point's ``region_no`` and that region's centroid. ``points`` is scanned repeatedly.

    No region is empty, and there are fewer than ``num_regions`` only with fewer distinct points.
    """
    centres, means = _fit_centres(points, num_regions)
    region = F.col("region_no")
    centroid_columns = {
        f"centre_{axis}": array_literal(values.tolist(), "double")[region]
        for axis, values in zip(AXES, means.T)
    }
    return points.withColumn("region_no", _nearest_centre_index(centres)).withColumns(
        centroid_columns
    )


def user_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with valid coordinates into up to eight regions."""
    points = materialize(
        get_geolocated_users(read_users(spark, data_dir)).select("user_id", *AXES)
    )
    return assign_regions(points).drop(*AXES)


def _fit_centres(points: DataFrame, num_regions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres that define the regions and the mean of the points assigned to each."""
    extent = points.agg(
        F.greatest(*[F.max(axis) - F.min(axis) for axis in AXES])
    ).first()[0]
    if extent is None:
        return np.zeros((1, 3)), np.zeros((1, 3))
    cell_size = max(extent / _GRID_STEPS, 1 / _FIXED_POINT_SCALE)
    sizes, means, _, _ = _summarize_groups(
        points, F.array(*[F.floor(F.col(a) / cell_size) for a in AXES])
    )
    centres = fit_kmeans(means, sizes, num_regions)
    for _ in range(_MAX_ITERATIONS):
        sizes, means, mins, maxes = _summarize_groups(
            points, _nearest_centre_index(centres)
        )
        splittable_sizes = sizes * (mins != maxes).any(axis=1)
        if len(means) < num_regions and splittable_sizes.any():
            largest = splittable_sizes.argmax()
            centres = np.vstack(
                [np.delete(means, largest, axis=0), mins[largest], maxes[largest]]
            )
        elif (
            len(means) == len(centres)
            and _max_centre_shift(centres, means) <= _CONVERGENCE_TOLERANCE * extent
        ):
            return centres, means
        else:
            centres = means
    raise RuntimeError(f"the regions did not settle in {_MAX_ITERATIONS} passes")


def _summarize_groups(points: DataFrame, group_key: Column) -> list[np.ndarray]:
    """Collect each group's size, mean, min and max point. The number of groups must be bounded."""
    point = F.array(*AXES)
    exact_sums = [
        F.sum(F.floor(F.col(axis) * _FIXED_POINT_SCALE).cast("decimal(28,0)"))
        for axis in AXES
    ]
    mean = F.array(
        *[
            total.cast("double") / _FIXED_POINT_SCALE / F.count("*")
            for total in exact_sums
        ]
    )
    mean = F.when(F.min(point) == F.max(point), F.min(point)).otherwise(mean)
    groups = points.groupBy(group_key).agg(
        F.count("*"), mean, F.min(point), F.max(point)
    )
    _, *stats = zip(*sorted(groups.collect()))
    return [np.array(values, dtype=float) for values in stats]


def _nearest_centre_index(centres: np.ndarray) -> Column:
    offsets = (
        [F.col(a) - value for a, value in zip(AXES, centre)]
        for centre in centres.tolist()
    )
    distances = F.array(*map(squared_length, offsets))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _max_centre_shift(old_centres: np.ndarray, new_centres: np.ndarray) -> float:
    return np.linalg.norm(new_centres - old_centres, axis=1).max()
