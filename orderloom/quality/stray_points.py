"""Detect geolocation outliers: valid points that are far from the others in their zip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import great_circle_km
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import aggregate_with_quantiles
from orderloom.plans.places import select_positions
from orderloom.schemas import ROW_NO
from orderloom.sources.scratch import stage


def find_outlier_points(points: DataFrame, max_km: float = 50) -> DataFrame:
    """Return the points more than ``max_km`` from their zip's median latitude and longitude."""
    positions = select_positions(points)
    unpivoted_coordinates = positions.select(
        "zip", F.posexplode(F.array("latitude", "longitude")).alias("axis", "degrees")
    )
    zip_medians = (
        aggregate_with_quantiles(
            unpivoted_coordinates, ["zip", "axis"], "degrees", {"median": 0.5}
        )
        .groupBy("zip")
        .agg(
            F.min_by("median", "axis").alias("middle_lat"),
            F.max_by("median", "axis").alias("middle_lon"),
        )
    )
    distance = great_circle_km("latitude", "longitude", "middle_lat", "middle_lon")
    return (
        lookup_join(positions, stage(zip_medians), "zip")
        .select(ROW_NO, "zip", "latitude", "longitude", distance.alias("distance_km"))
        .filter(F.col("distance_km") > max_km)
    )
