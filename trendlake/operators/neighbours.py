"""Exact k-nearest-neighbour search in the unit cube, using equi-joins on a hierarchical grid.

Grid level `n` divides each axis into 2**n cells. For each point, the finest enclosing cell with enough other points
gives an upper bound on the search radius. The point is then compared only with points in that level's cells within
the radius. Dense regions are searched on fine grids and sparse ones on coarse grids. Each cell is queried by a
bounded number of points, so the cost is linear in the number of points, regardless of their distribution.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.dedup import keep_max_by_key
from trendlake.operators.joins import skew_join
from trendlake.operators.ranking import top_k_per_group
from trendlake.sources.scratch import materialize

_MAX_GRID_LEVEL = 60
_DENSE_CELL_THRESHOLD = 64


def _cell(coordinate: Column) -> Column:
    cells_per_axis = F.pow(2, "level").cast("long")
    return F.least(
        F.greatest(F.floor(coordinate * cells_per_axis), F.lit(0)), cells_per_axis - 1
    )


def _length(differences: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (difference * difference for difference in differences)))


def _cell_keys(axes: Sequence[str]) -> list[str]:
    return ["level", *(f"{axis}_cell" for axis in axes)]


def _assign_grid_cells(
    points: DataFrame, axes: Sequence[str], levels: Iterable[int]
) -> DataFrame:
    points_by_level = points.withColumn("level", F.explode(F.lit(list(levels))))
    return points_by_level.withColumns(
        {f"{axis}_cell": _cell(F.col(axis)) for axis in axes}
    )


def _choose_grid_depth(points: DataFrame, axes: Sequence[str], search_k: int) -> int:
    """Return a grid level at which no cell exceeds the density limit, capped at `_MAX_GRID_LEVEL`."""
    for level in range(10, _MAX_GRID_LEVEL, 5):
        cell_counts = (
            _assign_grid_cells(points, axes, [level]).groupBy(*_cell_keys(axes)).count()
        )
        if cell_counts.filter(
            F.col("count") > _DENSE_CELL_THRESHOLD + search_k
        ).isEmpty():
            return level
    return _MAX_GRID_LEVEL


def _compute_search_areas(
    grid_points: DataFrame, axes: Sequence[str], search_k: int
) -> DataFrame:
    """Compute a `radius` containing `search_k` points for each location, and return one row per cell to search."""
    bounds = (
        agg_func(axis).alias(f"{axis}_{agg_func.__name__}")
        for axis in axes
        for agg_func in (F.min, F.max)
    )
    eligible_cells = (
        grid_points.groupBy(*_cell_keys(axes))
        .agg(F.count("*").alias("points"), *bounds)
        .filter((F.col("points") >= search_k) | (F.col("level") == 0))
    )
    max_deltas = (
        F.greatest(
            F.col(axis) - F.col(f"{axis}_min"), F.col(f"{axis}_max") - F.col(axis)
        )
        for axis in axes
    )
    # Add a small tolerance so that floating-point error cannot exclude a point on the boundary.
    radius = (_length(max_deltas) * (1 + 1e-9)).alias("radius")
    radii = skew_join(grid_points, eligible_cells, _cell_keys(axes)).select(
        *axes, "level", radius
    )
    areas = keep_max_by_key(radii, axes, ["level"])
    for axis in axes:
        cell_range = F.sequence(
            _cell(F.col(axis) - F.col("radius")), _cell(F.col(axis) + F.col("radius"))
        )
        areas = areas.withColumn(f"{axis}_cell", F.explode(cell_range))
    return areas


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's `k` nearest neighbours, with `rank` ordered by Euclidean `distance`, then `neighbour_id`.

    Args:
        points: A DataFrame with a unique `key` and a few `axes` columns with values in [0, 1]. It is read twice.
    """
    # Search once per distinct location for k + 1 points, since each point also matches itself. Ties are broken by
    # the smallest key, so only the first k + 1 points at the same location can be neighbours of any point.
    search_k = k + 1
    eligible = materialize(
        top_k_per_group(points.select(key, *axes), axes, [key], search_k).drop("rank")
    )
    grid_points = _assign_grid_cells(
        eligible, axes, range(_choose_grid_depth(eligible, axes, search_k) + 1)
    )

    candidates = grid_points.select(
        *_cell_keys(axes),
        F.col(key).alias("neighbour_id"),
        F.struct(*axes).alias("other"),
    )
    within_radius = (
        skew_join(
            _compute_search_areas(grid_points, axes, search_k),
            candidates,
            _cell_keys(axes),
        )
        .withColumn(
            "distance", _length(F.col(axis) - F.col("other")[axis] for axis in axes)
        )
        .filter(F.col("distance") <= F.col("radius"))
    )
    nearest = (
        top_k_per_group(within_radius, axes, ["distance", "neighbour_id"], search_k)
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour_id"] != F.col(key)),
        1,
        k,
    )
    return (
        skew_join(points, nearest, axes)
        .select(key, F.posexplode(neighbours).alias("index", "found"))
        .select(
            key,
            (F.col("index") + 1).cast("long").alias("rank"),
            "found.neighbour_id",
            "found.distance",
        )
    )
