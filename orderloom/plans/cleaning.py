"""Cleaning rules for the five input tables, selected by column signature."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import valid_coordinates
from orderloom.functions.numeric import are_present
from orderloom.functions.text import normalize_name
from orderloom.operators.dedup import keep_first
from orderloom.schemas import (
    CUSTOMER_ZIP,
    DELIVERED_AT,
    POINT_ZIP,
    PURCHASED_AT,
    RAW_INPUTS,
    ROW_NO,
    SELLER_ZIP,
    Schema,
)


def is_delivered() -> Column:
    """Return a predicate for orders whose status is exactly 'delivered'."""
    return F.col("order_status") == "delivered"


@dataclass(frozen=True)
class CleaningRule:
    """Defines how one input type is detected and cleaned.

    Attributes:
        role: the input type.
        signature: the columns that identify a table or file of this type.
        required: the columns that must not have missing values.
        valid: builds the validation predicate that a complete row must satisfy.
        key: the deduplication key; the valid row with the lowest ``row_no`` is kept.
        city: the city name column to normalise.
    """

    role: str
    signature: tuple[str, ...]
    required: tuple[str, ...]
    valid: Callable[[], Column] | None = None
    key: tuple[str, ...] = ()
    city: str | None = None

    @property
    def table(self) -> str:
        return f"raw_{self.role}"

    @property
    def schema(self) -> Schema:
        return RAW_INPUTS[self.table]

    def is_complete(self) -> Column:
        """Return a predicate for rows that have all required values."""
        return are_present(self.schema, *self.required)

    def is_usable(self) -> Column:
        """Return a predicate that is true for complete, valid rows and false or null otherwise."""
        return self.is_complete() & self.valid() if self.valid else self.is_complete()

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean ``df``, filtering before deduplication so invalid rows never displace valid ones."""
        df = df.filter(self.is_usable())
        if self.key:
            df = keep_first(df, self.key, ROW_NO)
        if self.city:
            df = df.withColumn(self.city, normalize_name(self.city))
        return df


SELLER_RULE = CleaningRule(
    "sellers",
    signature=(SELLER_ZIP,),
    required=("seller_id",),
    key=("seller_id",),
    city="seller_city",
)
ITEM_RULE = CleaningRule(
    "order_items",
    signature=("order_id", "order_item_id"),
    required=("order_id", "order_item_id", "product_id", "seller_id", "price"),
    key=("order_id", "order_item_id"),
)
ORDER_RULE = CleaningRule(
    "orders",
    signature=("order_status",),
    required=("order_id", PURCHASED_AT, DELIVERED_AT),
    valid=is_delivered,
    key=("order_id",),
)
POINT_RULE = CleaningRule(
    "geolocation",
    signature=(POINT_ZIP,),
    required=(POINT_ZIP, "geolocation_lat", "geolocation_lng"),
    valid=lambda: valid_coordinates("geolocation_lat", "geolocation_lng"),
    city="geolocation_city",
)
CUSTOMER_RULE = CleaningRule(
    "customers", signature=(CUSTOMER_ZIP,), required=("customer_id", CUSTOMER_ZIP)
)

# In order of precedence, for tables that match several signatures.
RULES = (SELLER_RULE, ITEM_RULE, ORDER_RULE, POINT_RULE, CUSTOMER_RULE)


def find_cleaning_rule(columns: Iterable[str]) -> CleaningRule | None:
    """Return the first rule whose signature is a subset of ``columns``, or None."""
    column_set = set(columns)
    return next((rule for rule in RULES if column_set.issuperset(rule.signature)), None)


def clean(df: DataFrame) -> DataFrame:
    """Apply the cleaning rule that matches the columns, or return ``df`` unchanged if none does."""
    rule = find_cleaning_rule(df.columns)
    return rule.apply(df) if rule else df
