"""The geometric median of each zip's points, in the plane of latitude and longitude.

A zip may hold a large share of all points, so they are never gathered. Each pass condenses
them onto a polar grid around the current estimate, which leaves a bounded number of weighted
cells per zip, and moves the estimate to the median of those cells. Replacing points by their
cell's mean can only shorten the summed distance, so the cells also give a lower bound on the
optimum. A zip is settled once its exact summed distance is provably close to that bound.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import Scratch

# How far above the least possible a zip's summed distance may be.
TOLERANCE = 1e-3

_SECTORS = 256
_RING_GROWTH = 1.1
_MAX_PASSES = 30
_MAX_STEPS = 20_000
_ESTIMATE = ("zip", "median_lat", "median_lng")


def geometric_medians(positions: DataFrame) -> DataFrame:
    """Per zip: ``point_count``, ``median_lat``, ``median_lng`` and the ``total_distance`` to it."""

    def start(axis: str) -> str:
        return f"IF(MIN({axis}) = MAX({axis}), MIN({axis}), AVG({axis}))"

    scratch = Scratch(positions.sparkSession, "medians")
    means = positions.groupBy("zip").agg(
        F.expr(f"{start('latitude')} AS median_lat"),
        F.expr(f"{start('longitude')} AS median_lng"),
    )
    estimates = scratch.stage(means)
    is_settled = F.col("total_distance") <= (1 + TOLERANCE) * F.col("move.lower_bound")
    settled = []
    for _ in range(_MAX_PASSES):
        assessed = scratch.stage(_assess(positions, estimates))
        settled.append(assessed.filter(is_settled))
        estimates = assessed.filter(~is_settled).selectExpr(
            "zip",
            "median_lat + move.north AS median_lat",
            "median_lng + move.east AS median_lng",
        )
        if estimates.isEmpty():
            return union_all(settled).select(
                "zip", "point_count", *_ESTIMATE[1:], "total_distance"
            )
    raise ArithmeticError(
        f"some geometric medians did not settle in {_MAX_PASSES} passes"
    )


def _assess(positions: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each estimate's exact ``total_distance``, and the ``move`` that its cells suggest."""
    cells = (
        lookup_join(positions, estimates, "zip")
        .selectExpr(
            *_ESTIMATE,
            "latitude - median_lat AS north",
            "longitude - median_lng AS east",
        )
        .withColumn("distance", F.expr("SQRT(north * north + east * east)"))
        .groupBy(
            *_ESTIMATE,
            F.floor(F.log(_RING_GROWTH, "distance")),
            F.floor(F.atan2("north", "east") * (_SECTORS / math.tau)),
        )
        .agg(
            F.expr(
                "STRUCT(AVG(north) AS north, AVG(east) AS east, COUNT(*) AS weight) AS cell"
            ),
            F.sum("distance").alias("distance"),
        )
    )
    best_move = F.arrow_udf(
        _best_moves, "north double, east double, lower_bound double"
    )
    return (
        cells.groupBy(*_ESTIMATE)
        .agg(
            F.sum("cell.weight").alias("point_count"),
            F.sum("distance").alias("total_distance"),
            F.collect_list("cell").alias("cells"),
        )
        .withColumn("move", best_move("cells"))
        .drop("cells")
    )


def _best_moves(cells: pa.Array) -> pa.Array:
    """Weiszfeld's iteration on many zips' cells at once, with positions as complex numbers.

    The pulls of the cells, corrected to cancel out, solve the dual problem and so bound the
    optimum from below. A zip leaves the iteration when its cost is close to that bound.
    """
    north, east, weights = (field.to_numpy() for field in cells.flatten().flatten())
    places, sizes = north + 1j * east, cells.value_lengths().to_numpy()
    moves = np.zeros(len(cells), complex)
    bounds = np.zeros(len(cells))
    unsolved = np.arange(len(cells))

    def per_zip(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(sizes) - sizes)

    for _ in range(_MAX_STEPS):
        if not unsolved.size:
            break
        offsets = places - moves[unsolved].repeat(sizes)
        distances = np.abs(offsets)
        cost = per_zip(weights * distances)
        weight = per_zip(weights)
        # A floor under the distances keeps the pull of a cell at the estimate finite.
        floor = np.where(cost > 0, TOLERANCE / 10 * cost / weight, 1)
        pulls = weights / np.maximum(distances, floor.repeat(sizes))
        drift = per_zip(pulls * offsets) / weight
        dual = (
            per_zip(pulls * distances**2)
            - (drift.conj() * per_zip(weights * offsets)).real
        )
        bounds[unsolved] = np.maximum(bounds[unsolved], dual / (1 + np.abs(drift)))
        goes_on = cost > (1 + TOLERANCE / 4) * bounds[unsolved]
        moves[unsolved] += goes_on * drift * weight / per_zip(pulls)
        their_cells = goes_on.repeat(sizes)
        places = places[their_cells]
        weights = weights[their_cells]
        unsolved, sizes = unsolved[goes_on], sizes[goes_on]
    fields = {"north": moves.real, "east": moves.imag, "lower_bound": bounds}
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
