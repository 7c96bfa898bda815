"""Group sellers into connected components based on shared orders.

Two sellers are linked if they share at least two orders. Generating all seller pairs for a very
large order would be quadratic, so links are computed between cohorts, level by level. Each seller
starts in its own cohort. Each level pairs cohorts only within narrow orders (those with few
cohorts), then drops those orders. Cohorts with identical sets of remaining orders are merged,
which narrows those orders in turn: the sellers of a few very large orders collapse into a few
cohorts. Every link is counted exactly once.

If cohorts cannot be merged, exact partner counts still require all pairs. An order's cohorts are
then paired in blocks to distribute the work across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.components import with_connected_components
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join, with_group_aggregates
from orderloom.sources.scratch import Scratch

# Maximum cohorts in a narrow order at the first level, and that limit's growth factor per level.
NARROW_ORDER_THRESHOLD = 32
_WIDTH_GROWTH_FACTOR = 4
_COHORTS_PER_BLOCK = 128


def group_sellers(
    items: DataFrame, width_threshold: int = NARROW_ORDER_THRESHOLD
) -> DataFrame:
    """Return each seller's ``group_id``, ``group_size`` and ``linked_sellers`` count."""
    with Scratch(items.sparkSession, "sellers") as scratch:
        order_sellers = scratch.stage(items.select("order_id", "seller_id").distinct())
        # A cohort is identified by its minimum seller_id.
        seller_cohorts = order_sellers.selectExpr(
            "seller_id", "seller_id AS cohort"
        ).distinct()
        order_cohorts = order_sellers.selectExpr(
            "order_id", "seller_id AS cohort", "1L AS size"
        )
        edges, degrees = [], [seller_cohorts.selectExpr("seller_id", "0 AS partners")]
        while True:
            order_cohorts = scratch.stage(_with_order_width(order_cohorts))
            min_width, max_width = (
                order_cohorts.agg(F.min("width"), F.max("width")).fillna(0).first()
            )
            # Newly merged cohorts cannot merge again until at least one more order is processed.
            while edges and width_threshold < min_width:
                width_threshold *= _WIDTH_GROWTH_FACTOR
            pair_counts = _count_shared_orders(
                order_cohorts.filter(F.col("width") <= width_threshold)
            )
            wide_orders = order_cohorts.filter(F.col("width") > width_threshold)
            is_last_level = max_width <= width_threshold
            if is_last_level:
                links = scratch.stage(pair_counts.filter("narrow_orders >= 2"))
            else:
                merge_map = scratch.stage(_build_cohort_merge_map(wide_orders))
                order_cohorts = _merge_order_cohorts(wide_orders, merge_map)
                links = scratch.stage(
                    _find_level_links(pair_counts, merge_map, order_cohorts)
                )

            linked = lookup_join(seller_cohorts, _count_linked_sellers(links), "cohort")
            degrees.append(linked.select("seller_id", "partners"))
            edges += [
                links.select("a", "b"),
                linked.selectExpr("seller_id AS a", "cohort AS b"),
            ]
            if is_last_level:
                break
            remapped = lookup_join(seller_cohorts, merge_map, "cohort")
            seller_cohorts = remapped.selectExpr("seller_id", "merged AS cohort")
            width_threshold *= _WIDTH_GROWTH_FACTOR

        sellers = (
            union_all(degrees)
            .groupBy("seller_id")
            .agg(F.sum("partners").alias("partners"))
        )
        grouped = with_connected_components(
            sellers, "seller_id", union_all(edges).filter("a != b")
        )
    aggregates = F.min("seller_id").alias("group_id"), F.count("*").alias("group_size")
    return with_group_aggregates(grouped, ["component"], *aggregates).selectExpr(
        "seller_id", "group_id", "group_size", "partners AS linked_sellers"
    )


def _with_order_width(order_cohorts: DataFrame) -> DataFrame:
    """Add ``width``, the number of cohorts per order, and drop single-seller orders."""
    orders = order_cohorts.groupBy("order_id").agg(
        F.count("*").alias("width"), F.sum("size").alias("sellers")
    )
    return lookup_join(
        order_cohorts, orders.filter("sellers > 1").drop("sellers"), "order_id"
    )


def build_cohort_pairs(order_cohorts: DataFrame) -> DataFrame:
    """Return cohort pairs (``a``, ``b``) per order, with self-pairs for multi-seller cohorts."""
    spark = order_cohorts.sparkSession
    num_blocks = F.ceil(F.col("width") / _COHORTS_PER_BLOCK)
    join_keys = ["order_id", "a_block", "b_block"]
    # Set the partition count explicitly, since AQE would coalesce based on the small input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def prepare_side(side: str, other_side: str) -> DataFrame:
        return order_cohorts.select(
            "order_id",
            F.col("cohort").alias(side),
            F.col("size").alias(f"{side}_size"),
            F.pmod(F.xxhash64("cohort"), num_blocks).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        ).repartition(num_partitions, *join_keys)

    return (
        prepare_side("a", "b")
        .join(prepare_side("b", "a"), join_keys)
        .filter("a < b OR (a = b AND a_size > 1)")
    )


def _count_shared_orders(narrow_orders: DataFrame) -> DataFrame:
    """Count the narrow orders shared by each cohort pair (``a``, ``b``)."""
    pairs = build_cohort_pairs(narrow_orders).groupBy("a", "a_size", "b", "b_size")
    return pairs.agg(F.count("*").alias("narrow_orders"))


def _build_cohort_merge_map(wide_orders: DataFrame) -> DataFrame:
    """Map each cohort to its ``merged`` cohort using a 128-bit hash of its set of wide orders."""
    order_sets = wide_orders.groupBy("cohort", "size").agg(
        F.count("*").alias("orders"),
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "order_id")).alias(f"hash_{seed}")
            for seed in (1, 2)
        ],
    )
    aggregates = F.min("cohort").alias("merged"), F.sum("size").alias("merged_size")
    merge_map = with_group_aggregates(
        order_sets, ["orders", "hash_1", "hash_2"], *aggregates
    )
    return merge_map.select("cohort", "orders", "merged", "merged_size")


def _merge_order_cohorts(wide_orders: DataFrame, merge_map: DataFrame) -> DataFrame:
    representatives = lookup_join(
        wide_orders, merge_map.filter("cohort = merged"), "cohort"
    )
    return representatives.selectExpr("order_id", "cohort", "merged_size AS size")


def _find_level_links(
    pair_counts: DataFrame, merge_map: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Return linked cohort pairs, excluding those that the remaining orders alone would link."""
    for side in "ab":
        side_map = merge_map.selectExpr(
            f"cohort AS {side}", f"STRUCT(orders, merged) AS {side}_merged"
        )
        pair_counts = lookup_join(pair_counts, side_map, side, "left")
    # Start from the cohort with fewer orders and look them up among the other cohort's orders.
    endpoints = F.sort_array(F.array("a_merged", "b_merged"))
    pair_counts = pair_counts.withColumns(
        {"fewer": endpoints[0]["merged"], "more": endpoints[1]["merged"]}
    )
    pair_keys = ["fewer", "more"]
    overlaps = (
        pair_counts.select(*pair_keys)
        .distinct()
        .join(remaining.selectExpr("cohort AS fewer", "order_id"), "fewer")
        .join(remaining.selectExpr("cohort AS more", "order_id"), ["more", "order_id"])
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("wide_orders"))
    )
    return (
        lookup_join(pair_counts, overlaps, pair_keys, "left")
        .fillna(0, ["wide_orders"])
        .filter("wide_orders < 2 AND wide_orders + narrow_orders >= 2")
    )


def _count_linked_sellers(links: DataFrame) -> DataFrame:
    """Count the sellers linked to each cohort member. A self-link adds all other members."""
    both_directions = (
        "STACK(2, a, b_size, b, IF(a = b, -1, a_size)) AS (cohort, partners)"
    )
    return (
        links.selectExpr(both_directions)
        .groupBy("cohort")
        .agg(F.sum("partners").alias("partners"))
    )
