"""Estimate an item's freight cost from its price, product and shipping distance."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import clamp
from orderloom.models.learning import (
    fit_linear_regression,
    fit_logistic_regression,
    with_key_effect,
)
from orderloom.models.routes import with_distance
from orderloom.operators.dedup import keep_first
from orderloom.operators.joins import lookup_join
from orderloom.plans.flow import OrderFlow
from orderloom.schemas import LANDED_AT, ROW_NO
from orderloom.sources.scratch import stage

_PRODUCT_PRIOR_ROWS = 1
# The logarithm of the largest amount that the freight column can hold.
_MAX_LOG_FREIGHT = 23.0

_FEATURES = {
    "log_price": "LOG1P(ABS(price))",
    "log_price_squared": "POWER(LOG1P(ABS(price)), 2)",
    "km": "km",
    "root_km": "SQRT(km)",
    "km_unknown": "km_unknown",
}


def estimate_freight(flow: OrderFlow, cutoff: datetime) -> DataFrame:
    """Return ``predicted_freight`` for items with null freight or ingested at or after ``cutoff``.

    The remaining items train a two-part model: a free-shipping classifier and a cost regression.
    Price, distance and product size act multiplicatively, so the cost model is log-linear.
    Items with a free-shipping probability above 0.5 are predicted as 0, minimizing absolute error.
    Customers are looked up from orders of any status.
    """
    orders_df = flow.tables["raw_orders"].filter(
        "order_id IS NOT NULL AND customer_id IS NOT NULL"
    )
    order_customers_df = keep_first(orders_df, ["order_id"], ROW_NO).select(
        "order_id", "customer_id"
    )
    is_known = F.isnotnull("freight_value") & (F.col(LANDED_AT) < cutoff)
    item_columns = ("order_id", "order_item_id", "freight_value")
    features = [f"{expression} AS {name}" for name, expression in _FEATURES.items()]
    items_df = stage(
        with_distance(
            lookup_join(flow.items, order_customers_df, "order_id", "left"), flow
        )
        .withColumn("is_known", is_known)
        .selectExpr(*item_columns, "product_id", "is_known", *features)
    )
    train_df = items_df.filter("is_known")
    scoring_df = items_df.filter("NOT is_known")
    is_free = F.col("freight_value") <= 0
    free_probability = fit_logistic_regression(train_df, list(_FEATURES), is_free)

    charged_df = train_df.filter(~is_free)
    log_freight = F.log1p("freight_value")
    log_prediction = fit_linear_regression(charged_df, list(_FEATURES), log_freight)
    residual = log_freight - log_prediction
    with_effect_df = with_key_effect(
        scoring_df, charged_df, "product_id", residual, _PRODUCT_PRIOR_ROWS
    )
    cost = F.expm1(clamp(log_prediction + F.col("effect"), 0.0, _MAX_LOG_FREIGHT))
    prediction = F.when(free_probability > 0.5, 0.0).otherwise(cost)
    return with_effect_df.select(*item_columns, prediction.alias("predicted_freight"))
