"""Distance joins that compare only points in neighbouring grid cells."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, isnull, lit

from leadtime.functions.geo import EARTH_RADIUS_KM, haversine_km, spatial_grid_cell
from leadtime.operators.ordering import keep_first_per_group
from leadtime.sources.workspace import checkpoint_with_metrics

_CELL = ("_cell_x", "_cell_y", "_cell_z")

# Compare distances at micrometre precision; anything finer is floating-point noise.
_DISTANCE_DECIMALS = 9


def radius_join(left: DataFrame, right: DataFrame, max_km: float) -> DataFrame:
    """Join each left row to the right rows at most ``max_km`` away, adding ``distance_km``.

    Both sides must have ``lat`` and ``lon``; the result keeps the left coordinates. Each left row is
    replicated to the 27 cells in its neighbourhood, so the left side should be the smaller one. Rows
    with missing coordinates never match.
    """
    if max_km <= 0:
        raise ValueError(f"max_km must be positive, not {max_km}.")
    lat, lon = col("lat"), col("lon")
    cell_columns = dict(zip(_CELL, spatial_grid_cell(lat, lon, max_km)))
    offsets_sql = ", ".join(
        f"array{offset}" for offset in product((-1, 0, 1), repeat=3)
    )

    left_cells = (
        left.dropna(subset=["lat", "lon"])
        .withColumns(cell_columns)
        .withColumn("_step", explode(expr(f"array({offsets_sql})")))
        .withColumns(
            {name: col(name) + col("_step")[axis] for axis, name in enumerate(_CELL)}
        )
    )
    right_cells = (
        right.dropna(subset=["lat", "lon"])
        .withColumns(cell_columns)
        .withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
    )
    return (
        left_cells.join(right_cells, list(_CELL))
        .withColumn("distance_km", haversine_km(lat, lon, col("_lat"), col("_lon")))
        .filter(col("distance_km") <= max_km)
        .drop(*_CELL, "_step", "_lat", "_lon")
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    max_km: float,
    keep_ties: bool = False,
) -> DataFrame:
    """Join each left row to its nearest right row within ``max_km``, dropping unmatched left rows.

    Ties are broken by the smallest ``right_key``, unless ``keep_ties`` is set to keep all tied rows.
    """
    distance = F.round("distance_km", _DISTANCE_DECIMALS)
    order_by = [distance] if keep_ties else [distance, right_key, "distance_km"]
    return keep_first_per_group(
        radius_join(left, right, max_km), [left_key], order_by, keep_ties
    )


def nearest_distances(
    left: DataFrame, right: DataFrame, left_key: str, initial_radius_km: float
) -> DataFrame:
    """Return ``(left_key, nearest_km)``: the unbounded distance to the nearest right row, or null if there is none.

    The search radius starts at ``initial_radius_km`` and doubles each round, retrying only unmatched left rows.
    """
    distances = left.select(
        left_key, "lat", "lon", lit(None).cast("double").alias("nearest_km")
    )
    targets = right.select("lat", "lon")
    radius_km = initial_radius_km
    while True:
        pairs = radius_join(distances.filter("nearest_km IS NULL"), targets, radius_km)
        min_distances = pairs.groupBy(left_key).agg(
            F.min("distance_km").alias("_found")
        )
        updated = distances.join(min_distances, left_key, "left").withColumn(
            "nearest_km", coalesce("nearest_km", "_found")
        )
        distances, metrics = checkpoint_with_metrics(
            updated.drop("_found"), searching=count_if(isnull("nearest_km"))
        )
        if not metrics["searching"] or radius_km >= math.pi * EARTH_RADIUS_KM:
            return distances.select(left_key, "nearest_km")
        radius_km *= 2
