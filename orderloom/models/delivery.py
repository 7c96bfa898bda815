"""Predict delivery duration and late-delivery probability at purchase time.

An order has one shipment leg per seller. A linear model estimates each leg's duration from
distance, promised days and seasonality, adjusted by a per-seller effect. The order's prediction
is the maximum over its legs. Models are trained only on orders delivered before the cutoff.
Huber loss limits the influence of outliers, such as parcels that were lost for months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import wall_clock_days_between
from orderloom.functions.numeric import clamp
from orderloom.models.learning import (
    fit_logistic_regression,
    approx_quartiles,
    fit_huber_regression,
    with_key_effect,
)
from orderloom.models.routes import with_distance
from orderloom.plans.flow import OrderFlow
from orderloom.schemas import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from orderloom.sources.scratch import stage

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
_FENCE_IQR_MULTIPLIER = 3
_SELLER_PRIOR_ROWS = 2

_FEATURES = {
    "km": "km",
    "km_unknown": "km_unknown",
    "promise": "COALESCE(promised_days, 0)",
    "promise_unknown": "INT(promised_days IS NULL)",
    "promise_for_km": "COALESCE(promised_days, 0) * km_unknown",
    "season_sin": "SIN(DAYOFYEAR(purchase_date) * 2 * PI() / 365.25)",
    "season_cos": "COS(DAYOFYEAR(purchase_date) * 2 * PI() / 365.25)",
}
_DISTANCE_COLUMNS = ("km", "km_unknown")
_ORDER_COLUMNS = (
    "purchase_date",
    "delivery_date",
    "promised_days",
    "actual_days",
    "was_late",
)


def _build_shipment_legs(flow: OrderFlow) -> DataFrame:
    legs_df = flow.totals.filter(f"{DELIVERED_AT} >= {PURCHASED_AT}").withColumns(
        {
            "purchase_date": F.to_date(PURCHASED_AT),
            "delivery_date": F.to_date(DELIVERED_AT),
            "promised_days": F.datediff(ESTIMATED_DELIVERY, F.to_date(PURCHASED_AT)),
            "actual_days": wall_clock_days_between(PURCHASED_AT, DELIVERED_AT),
            "was_late": F.to_date(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY),
        }
    )
    return with_distance(legs_df, flow).select(
        "order_id", "seller_id", *_ORDER_COLUMNS, *_DISTANCE_COLUMNS
    )


def _with_features(legs_df: DataFrame, is_training: Column) -> DataFrame:
    """Add feature columns, clipping ``promised_days`` to the training set's Tukey fences.

    Without clipping, a mistyped delivery estimate would distort the whole fit.
    """
    promised_days = F.col("promised_days")
    q1, _, q3 = approx_quartiles(legs_df.filter(is_training), promised_days)
    margin = _FENCE_IQR_MULTIPLIER * max(q3 - q1, 1)
    clipped_days = F.when(
        promised_days.isNotNull(), clamp(promised_days, q1 - margin, q3 + margin)
    )
    features = {name: F.expr(expression) for name, expression in _FEATURES.items()}
    return legs_df.withColumn("promised_days", clipped_days).withColumns(features)


def _orders_with_estimate(flow: OrderFlow, cutoff: date) -> DataFrame:
    is_training = F.col("delivery_date") < cutoff
    legs_df = _with_features(stage(_build_shipment_legs(flow)), is_training)
    train_df = legs_df.filter(is_training)
    prediction, huber_threshold = fit_huber_regression(
        train_df, list(_FEATURES), F.col("actual_days")
    )
    clipped_residual = clamp(
        F.col("actual_days") - prediction, -huber_threshold, huber_threshold
    )
    return (
        with_key_effect(
            legs_df, train_df, "seller_id", clipped_residual, _SELLER_PRIOR_ROWS
        )
        .groupBy("order_id", *_ORDER_COLUMNS)
        .agg(
            F.greatest(F.max(prediction + F.col("effect")), F.lit(0.0)).alias(
                "predicted_days"
            )
        )
    )


def predict_days(flow: OrderFlow, cutoff: date) -> DataFrame:
    """Return ``actual_days`` and ``predicted_days`` for orders purchased on or after ``cutoff``."""
    holdout_df = _orders_with_estimate(flow, cutoff).filter(
        F.col("purchase_date") >= cutoff
    )
    return holdout_df.select("order_id", "actual_days", "predicted_days")


def predict_lateness(flow: OrderFlow, cutoff: date) -> DataFrame:
    """Return ``was_late`` and ``late_probability`` for orders purchased on or after ``cutoff``.

    Orders without an estimated delivery date are excluded.
    """
    orders_df = stage(
        _orders_with_estimate(flow, cutoff).filter(F.isnotnull("promised_days"))
    )
    train_df = orders_df.filter(F.col("delivery_date") < cutoff)
    late_probability = fit_logistic_regression(
        train_df, ["promised_days", "predicted_days"], F.col("was_late")
    )
    holdout_df = orders_df.filter(F.col("purchase_date") >= cutoff)
    return holdout_df.select(
        "order_id", "was_late", late_probability.alias("late_probability")
    )
