"""Estimate each seller's effect on delivery days, controlling for destination and weather.

Delivery time is the overall mean plus a seller effect plus the effects of two *conditions*: the
one-degree grid cell and the weather band. All effects are fitted jointly by ridge regression.

The number of sellers grows with the data, but each seller effect has a closed form given the
condition effects. Eliminating them leaves a linear system in the conditions alone, at most about
65,000 worldwide. It is solved by conjugate gradients, with each iteration making one pass over a
table with one row per seller.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import CELL_COLUMNS
from orderloom.reports.weather import assign_weather_bands
from orderloom.sources.scratch import Scratch, stage

_RESULT_SCHEMA = (
    "seller_id string, shipments bigint, mean_days double, effect_days double"
)


def estimate_seller_effects(
    enriched_df: DataFrame, ridge: float = 5.0, tolerance: float = 0.002
) -> DataFrame:
    """Return ``shipments``, ``mean_days`` and ``effect_days`` (within ``tolerance``) per seller."""
    spark = enriched_df.sparkSession
    with Scratch(spark, "effects") as scratch:
        totals_df = scratch.stage(
            assign_weather_bands(enriched_df, "seller_id", *CELL_COLUMNS)
            .groupBy(
                "seller_id",
                F.concat_ws(" ", *CELL_COLUMNS).alias("cell"),
                F.concat_ws(" ", "rain_band", "temp_band").alias("band"),
            )
            .agg(F.count("*").alias("n"), F.sum("days").alias("days"))
        )
        pair_totals_pdf = (
            totals_df.groupBy("cell", "band").agg(*_sum_aggregates()).toPandas()
        )
        if pair_totals_pdf.empty:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        condition_names, pairs = np.unique(
            pair_totals_pdf[["cell", "band"]].to_numpy(str), return_inverse=True
        )
        pairs, counts = pairs.reshape(-1, 2), pair_totals_pdf["n"].to_numpy()
        global_mean = float(pair_totals_pdf["days"].sum() / counts.sum())
        sellers_df = scratch.stage(
            _aggregate_by_seller(totals_df, condition_names.tolist())
        )
        excess_days = F.col("days") - global_mean * F.col("n")

        def sum_by_condition(pair_values: np.ndarray) -> np.ndarray:
            return np.bincount(pairs.ravel(), pair_values.repeat(2))

        def sum_seller_effects(seller_total: Column) -> np.ndarray:
            """Return the part of the seller totals explained by seller effects, per condition."""
            effects_df = sellers_df.select(
                (seller_total / (F.col("n") + ridge)).alias("effect"), "met"
            )
            by_condition = effects_df.select("effect", F.inline("met")).groupBy(
                "condition"
            )
            condition_totals = by_condition.agg(
                F.expr("SUM(n * effect) AS days")
            ).toArrow()
            return condition_totals.sort_by("condition")["days"].to_numpy()

        def matvec(effects: np.ndarray) -> np.ndarray:
            condition_term = (
                sum_by_condition(counts * effects[pairs].sum(axis=1)) + ridge * effects
            )
            return condition_term - sum_seller_effects(_explained_days(effects))

        rhs = sum_by_condition(
            pair_totals_pdf["days"].to_numpy() - global_mean * counts
        ) - sum_seller_effects(excess_days)
        diagonal = sum_by_condition(counts) + ridge
        # All eigenvalues are at least ``ridge``, and a seller effect's error is bounded by the
        # combined error of two condition effects.
        effects = _solve_conjugate_gradient(
            matvec, rhs, diagonal, ridge * tolerance / 2
        )
        return stage(
            sellers_df.select(
                "seller_id",
                F.col("n").alias("shipments"),
                F.expr("days / n AS mean_days"),
                ((excess_days - _explained_days(effects)) / (F.col("n") + ridge)).alias(
                    "effect_days"
                ),
            )
        )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "days")]


def _aggregate_by_seller(totals_df: DataFrame, condition_names: list[str]) -> DataFrame:
    """Aggregate totals per seller, collecting shipment counts by condition id in ``met``."""
    condition_ids_df = totals_df.sparkSession.createDataFrame(
        enumerate(condition_names), "condition int, name string"
    )
    return (
        totals_df.withColumn("name", F.explode(F.array("cell", "band")))
        .join(F.broadcast(condition_ids_df), "name")
        .groupBy("seller_id", "condition")
        .agg(*_sum_aggregates())
        .groupBy("seller_id")
        .agg(
            # Each shipment is counted twice, once per condition.
            F.expr("SUM(n) DIV 2 AS n"),
            F.expr("SUM(days) / 2 AS days"),
            F.collect_list(F.struct("condition", "n")).alias("met"),
        )
    )


def _explained_days(effects: np.ndarray) -> Column:
    """Return the total days explained by condition effects across a seller's shipments."""
    effect_lookup = F.from_json(F.lit(json.dumps(effects.tolist())), "array<double>")
    return F.aggregate(
        "met", F.lit(0.0), lambda acc, x: acc + x.n * effect_lookup[x.condition]
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients with a diagonal preconditioner."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    while np.linalg.norm(residual) > max_residual:
        rho = residual @ (residual / diagonal)
        matvec_direction = matvec(direction)
        step_size = rho / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return solution
