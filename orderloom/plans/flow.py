"""The order pipeline, from raw inputs to serving rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import LOCAL_ZONE
from orderloom.functions.geo import CELL_COLUMNS
from orderloom.operators.joins import bloom_prefilter
from orderloom.plans.cleaning import ORDER_RULE, clean
from orderloom.plans.enrichment import enrich_from_archives
from orderloom.plans.order_times import convert_to_utc
from orderloom.plans.places import compute_zip_centroids
from orderloom.plans.serving import IS_UNIQUE_KEY, get_valid_serving_rows
from orderloom.plans.totals import (
    repartition_by_order,
    geocode_deliveries,
    compute_seller_totals,
)
from orderloom.sources.tables import Tables


class OrderFlow:
    """Exposes each stage of the order flow as a lazy DataFrame.

    Each stage retains its upstream columns, and Spark prunes those that the caller does not
    select. Overriding a stage, e.g. with a materialized copy, feeds the downstream stages.
    """

    def __init__(self, tables: Tables, zone: str = LOCAL_ZONE, day_zone: str = "UTC"):
        """Interpret order times as local to ``zone`` and derive lookup dates in ``day_zone``."""
        self.tables = tables
        self.zone = zone
        self.day_zone = day_zone

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "OrderFlow":
        """Create a flow from the Parquet tables in ``data_dir``."""
        return cls(Tables(spark, data_dir))

    @classmethod
    def of_cleaned(cls, tables: Tables, zone: str = LOCAL_ZONE) -> "OrderFlow":
        """Create a flow from inputs that are already cleaned."""
        flow = cls(tables, zone)
        flow.orders = tables["raw_orders"]
        flow.items = tables["raw_order_items"]
        flow.sellers = tables["raw_sellers"]
        flow.customers = tables["raw_customers"]
        flow.points = tables["raw_geolocation"]
        return flow

    def orders_where(self, condition: Column) -> DataFrame:
        """Return the cleaned orders that match ``condition``.

        Unless ``orders`` is already set, a Bloom filter drops most orders with no matching
        raw row before cleaning.
        """
        if "orders" in vars(self):
            return self.orders.filter(condition)
        valid_orders = self.tables["raw_orders"].filter(ORDER_RULE.is_usable())
        return clean(
            bloom_prefilter(
                valid_orders, valid_orders.filter(condition), ORDER_RULE.key
            )
        ).filter(condition)

    def restricted_to(self, orders: DataFrame) -> "OrderFlow":
        """Return a flow restricted to the given cleaned, materialized orders.

        Bloom filters drop most unrelated items and customers at the scan; joins drop the rest.
        """
        tables = self.tables.replacing(
            raw_order_items=bloom_prefilter(
                self.tables["raw_order_items"], orders, ["order_id"]
            ),
            raw_customers=bloom_prefilter(
                self.tables["raw_customers"], orders, ["customer_id"]
            ),
        )
        restricted_flow = OrderFlow(tables, self.zone, self.day_zone)
        restricted_flow.orders = orders
        restricted_flow.centroids = self.centroids
        return restricted_flow

    def without_repeats(self) -> "OrderFlow":
        """Return a flow with distinct customer addresses, for results that ignore duplicates."""
        deduplicated_flow = OrderFlow(self.tables, self.zone, self.day_zone)
        deduplicated_flow.located = geocode_deliveries(
            self.totals, self.customers, self.centroids, repeats=False
        )
        return deduplicated_flow

    @cached_property
    def orders(self) -> DataFrame:
        """The first complete delivered row of each order."""
        return clean(self.tables["raw_orders"])

    @cached_property
    def items(self) -> DataFrame:
        """The first complete row of each order line, partitioned by order."""
        return clean(repartition_by_order(self.tables["raw_order_items"]))

    @cached_property
    def sellers(self) -> DataFrame:
        """The first row of each seller."""
        return clean(self.tables["raw_sellers"])

    @cached_property
    def customers(self) -> DataFrame:
        """The customer rows with an id and a zip, including duplicates."""
        return clean(self.tables["raw_customers"])

    @cached_property
    def points(self) -> DataFrame:
        """The geolocation points with a zip and valid coordinates, including duplicates."""
        return clean(self.tables["raw_geolocation"])

    @cached_property
    def centroids(self) -> DataFrame:
        """The centroid of each zip."""
        return compute_zip_centroids(self.tables["raw_geolocation"])

    @cached_property
    def totals(self) -> DataFrame:
        """The total value per order and seller."""
        return compute_seller_totals(self.orders, self.items)

    @cached_property
    def located(self) -> DataFrame:
        """The totals geocoded by customer zip, with local timestamps."""
        return geocode_deliveries(self.totals, self.customers, self.centroids)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The geocoded totals with UTC timestamps and lookup dates."""
        return convert_to_utc(self.located, self.zone, self.day_zone)

    @cached_property
    def enriched(self) -> DataFrame:
        """The deliveries that have a market close and weather."""
        return enrich_from_archives(self.deliveries, self.tables)

    @cached_property
    def candidates(self) -> DataFrame:
        """The enriched rows with deduplicated addresses and an ``IS_UNIQUE_KEY`` flag.

        The flag is true when the key is guaranteed unique. Keys are unique in ``totals``, so
        only multiple addresses or weather readings can duplicate them.
        """
        reading_count = F.count("*").over(
            Window.partitionBy(*CELL_COLUMNS, "weather_date")
        )
        weather = self.tables["weather_days"].withColumn("reading_count", reading_count)
        archives = self.tables.replacing(weather_days=weather)
        enriched = enrich_from_archives(self.without_repeats().deliveries, archives)
        return enriched.withColumn(
            IS_UNIQUE_KEY, F.expr("address_count * reading_count = 1")
        )

    @cached_property
    def serving(self) -> DataFrame:
        """The valid enriched rows cast to the serving schema, built from ``totals``."""
        return get_valid_serving_rows(self.candidates, IS_UNIQUE_KEY)
