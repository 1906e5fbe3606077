"""Exact nearest-neighbour search on the globe that scales to dense regions.

Space is partitioned into cubes, and dense cubes are subdivided level by level. Each query point
(the ``seeker`` column) prunes cubes whose bounding box is farther away than its best known candidate,
and is compared with individual points only in sparse cubes. A city of millions therefore adds only
a few levels, whereas a fixed grid would compare every pair of points in it.

The search uses chord distances on the unit sphere, which rank points as great-circle distances do.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktally.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    squared_length,
    chord_to_great_circle_km,
)
from tasktally.operators.joins import salted_join
from tasktally.operators.latest import get_first_per_key
from tasktally.operators.skew import find_hot_keys
from tasktally.operators.stacking import union_by_name
from tasktally.session import materialize_as_parquet

TIE_TOLERANCE_KM = 1e-6
BRUTE_FORCE_MAX_POINTS = 512

# Keep candidates within this margin of the best distance, to cover all ties plus rounding error.
_CHORD_TOLERANCE = 2 * TIE_TOLERANCE_KM / EARTH_RADIUS_KM
# Each level divides the cube edge by eight. Last-level cubes are far smaller than the tie tolerance.
_SPLIT_FACTOR = 8
_MAX_LEVEL = 11


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    max_km: float,
    few_points: int = BRUTE_FORCE_MAX_POINTS,
) -> DataFrame:
    """Return each query point with its nearest candidate's ``neighbour_id`` and ``distance_km``.

    Both inputs need unit-sphere ``x``, ``y`` and ``z`` columns, and candidates also need an ``id``.
    Ties within ``TIE_TOLERANCE_KM`` of the minimum distance are broken by lowest id. Query points
    with no candidate within ``max_km`` are omitted.
    """
    points = candidates.groupBy(_point_struct().alias("point")).agg(
        F.min("id").alias("neighbour_id")
    )
    points = materialize_as_parquet(points)
    radius = max_km / EARTH_RADIUS_KM + _CHORD_TOLERANCE
    frontier = _candidate_cubes(
        queries.select(_point_struct().alias("seeker")).distinct(), radius
    )
    matches_by_level = []
    for level in count():
        indexed_points = points.withColumn(
            "cube", _cube_index(F.col("point"), 2 * radius / _SPLIT_FACTOR**level)
        )
        cubes = materialize_as_parquet(
            _prune_cubes(frontier, indexed_points, _SPLIT_FACTOR if level else 1)
        )
        should_split = (F.col("points") > few_points) & F.lit(level < _MAX_LEVEL)
        matches_by_level.append(
            _nearest_in_each_cube(cubes.filter(~should_split), indexed_points)
        )
        if cubes.filter(should_split).isEmpty():
            break
        frontier = cubes.filter(should_split).select(
            "seeker", F.col("cube").alias("parent"), "known"
        )

    distance_km = F.col("distance_km")
    ties = (
        union_by_name(matches_by_level)
        .filter(distance_km <= max_km)
        .withColumn("least_km", F.min(distance_km).over(Window.partitionBy("seeker")))
        .filter(distance_km <= F.col("least_km") + TIE_TOLERANCE_KM)
    )
    return get_first_per_key(ties, ["seeker"], ["neighbour_id"]).select(
        "seeker.*", "neighbour_id", distance_km
    )


def _candidate_cubes(queries: DataFrame, radius: float) -> DataFrame:
    """Return the top-level cubes around each query: two per axis, as their edge is ``2 * radius``."""
    for axis in AXES:
        position = F.col("seeker")[axis]
        low, high = (
            F.floor((position + offset) / (2 * radius)) for offset in (-radius, radius)
        )
        queries = queries.withColumn(axis, F.explode(F.sequence(low, high)))
    return queries.select(
        "seeker", _point_struct().alias("parent"), F.lit(radius).alias("known")
    )


def _prune_cubes(
    frontier: DataFrame, indexed_points: DataFrame, split_factor: int
) -> DataFrame:
    """Return the cubes within each query's frontier that may contain its nearest neighbour."""
    point, query = F.col("point"), F.col("seeker")
    cubes = indexed_points.groupBy("cube").agg(
        _struct_per_axis(
            lambda axis: F.floor(F.col("cube")[axis] / split_factor)
        ).alias("parent"),
        _struct_per_axis(lambda axis: F.min(point[axis])).alias("low"),
        _struct_per_axis(lambda axis: F.max(point[axis])).alias("high"),
        F.count("*").alias("points"),
        F.min(point).alias("example"),
    )
    closest_in_box = _struct_per_axis(
        lambda axis: F.greatest(
            F.col("low")[axis], F.least(query[axis], F.col("high")[axis])
        )
    )
    upper_bound = F.min(F.least("known", _chord_distance_to(F.col("example"))))
    may_be_nearest = F.col("to_box") <= F.col("known") + _CHORD_TOLERANCE
    return (
        salted_join(frontier, cubes, ["parent"], ["seeker"], "inner")
        .withColumn("to_box", _chord_distance_to(closest_in_box))
        .filter(may_be_nearest)
        .withColumn("known", upper_bound.over(Window.partitionBy("seeker")))
        .filter(may_be_nearest)
        .select("seeker", "cube", "points", "known")
    )


def _nearest_in_each_cube(cubes: DataFrame, indexed_points: DataFrame) -> DataFrame:
    """Return the nearest point for each query and cube, including ties.

    Distances are computed twice, first to find the minimum and then to find the matching points,
    which avoids shuffling the query-candidate pairs.
    """
    chord = _chord_distance_to(F.col("point"))
    hot_cubes = find_hot_keys(cubes, ["cube"])

    def join_points(queries: DataFrame) -> DataFrame:
        return salted_join(
            queries, indexed_points, ["cube"], ["seeker"], "inner", hot=hot_cubes
        )

    min_distances = (
        join_points(cubes).groupBy("seeker", "cube").agg(F.min(chord).alias("least"))
    )
    nearest = join_points(min_distances).filter(
        chord <= F.col("least") + _CHORD_TOLERANCE
    )
    return nearest.select(
        "seeker", "neighbour_id", chord_to_great_circle_km(chord).alias("distance_km")
    )


def _struct_per_axis(axis_expr: Callable[[str], Column]) -> Column:
    return F.struct(*[axis_expr(axis).alias(axis) for axis in AXES])


def _point_struct() -> Column:
    return F.struct(*AXES)


def _cube_index(point: Column, edge_length: float) -> Column:
    return _struct_per_axis(lambda axis: F.floor(point[axis] / edge_length))


def _chord_distance_to(point: Column) -> Column:
    return F.sqrt(
        squared_length([point[axis] - F.col("seeker")[axis] for axis in AXES])
    )
