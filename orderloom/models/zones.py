"""Spatial clustering: k-means zones of address points and grid-based delivery hotspots."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import coordinate_mean
from orderloom.operators.components import with_connected_components
from orderloom.operators.joins import with_group_aggregates
from orderloom.schemas import LATITUDE, LONGITUDE
from orderloom.sources.scratch import Scratch, stage

_ZONES_SCHEMA = pa.schema(
    {
        "zone_no": pa.int32(),
        "point_count": pa.int64(),
        "centre_lat": pa.float64(),
        "centre_lng": pa.float64(),
    }
)
_CELLS_PER_DEGREE = 10
# Exceeds the number of cells in 360 degrees of longitude, so cell IDs do not wrap between rows.
_CELLS_PER_ROW = 400 * _CELLS_PER_DEGREE


def with_nearest_zone(
    points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    """Add ``zone``, the 1-based index of the first centre with the minimum squared distance."""
    lats, lons = (
        ", ".join(f"{degrees!r}D" for degrees in axis) for axis in zip(*centres)
    )
    squared_dist = "POWER(latitude - lat, 2) + POWER(longitude - lon, 2)"
    distances = F.expr(
        f"ZIP_WITH(ARRAY({lats}), ARRAY({lons}), (lat, lon) -> {squared_dist})"
    )
    zone = F.expr("ARRAY_POSITION(distances, ARRAY_MIN(distances))")
    return (
        points.withColumn("distances", distances)
        .withColumn("zone", zone)
        .drop("distances")
    )


def fit_kmeans_zones(
    positions: DataFrame, k: int = 24, iterations: int = 10
) -> DataFrame:
    """Run Lloyd's algorithm, seeded with the centroids of the ``k`` zips with the most points.

    MLlib's k-means does not accept initial centres and stops early. Here the distinct points are
    staged once with their counts, each iteration is one scan with a map-side aggregation, and only
    the centres are collected to the driver. An empty zone keeps its previous centre.
    """
    aggregates = [
        F.sum("count").alias("points"),
        coordinate_mean("latitude", "count").alias("lat"),
        coordinate_mean("longitude", "count").alias("lon"),
    ]
    with Scratch(positions.sparkSession, "zones") as scratch:
        points = scratch.stage(
            positions.groupBy("zip", "latitude", "longitude").count()
        )
        top_zips = (
            points.groupBy("zip")
            .agg(*aggregates)
            .orderBy(F.desc("points"), "zip")
            .take(k)
        )
        centres = {
            zone_no: (row.lat, row.lon) for zone_no, row in enumerate(top_zips, start=1)
        }
        counts = {}
        for _ in range(iterations if centres else 0):
            assigned = with_nearest_zone(points, list(centres.values()))
            zone_stats = assigned.groupBy("zone").agg(*aggregates).collect()
            centres.update({row.zone: (row.lat, row.lon) for row in zone_stats})
            counts = {row.zone: row.points for row in zone_stats}
    result = [
        dict(zip(_ZONES_SCHEMA.names, (zone_no, counts.get(zone_no, 0), *centre)))
        for zone_no, centre in centres.items()
    ]
    return positions.sparkSession.createDataFrame(
        pa.Table.from_pylist(result, _ZONES_SCHEMA)
    )


def find_hotspots(geocoded_orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return grid cells with at least ``min_orders`` orders, each labelled with its hotspot.

    Cells are 0.1 degrees wide. Adjacent cells, including diagonal neighbours, form a hotspot,
    which is identified by its southernmost, then westernmost cell.
    """
    dense_cells = stage(
        geocoded_orders.groupBy(
            F.expr(f"INT(FLOOR({LATITUDE} * {_CELLS_PER_DEGREE})) AS square_lat"),
            F.expr(f"INT(FLOOR({LONGITUDE} * {_CELLS_PER_DEGREE})) AS square_lon"),
        )
        .agg(F.count_distinct("order_id").alias("order_count"))
        .filter(F.col("order_count") >= min_orders)
        .withColumn("square", F.expr(f"square_lat * {_CELLS_PER_ROW} + square_lon"))
    )
    east_and_north_offsets = [1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1]
    edges = (
        dense_cells.select(
            "square", F.explode(F.lit(east_and_north_offsets)).alias("step")
        )
        .selectExpr("square AS neighbour", "square + step AS square")
        .join(dense_cells, "square", "left_semi")
    )
    return with_group_aggregates(
        with_connected_components(dense_cells, "square", edges),
        ["component"],
        F.min_by("square_lat", "square").alias("hotspot_lat"),
        F.min_by("square_lon", "square").alias("hotspot_lon"),
        F.count("*").alias("hotspot_squares"),
    ).drop("component", "square")
