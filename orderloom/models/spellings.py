"""Group city name variants by edit distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import MISSING_NAME, normalize_name
from orderloom.operators.components import with_connected_components
from orderloom.operators.joins import with_group_aggregates
from orderloom.plans.cleaning import POINT_RULE
from orderloom.sources.scratch import stage

_STATE = "geolocation_state"
_CITY = "geolocation_city"


def group_city_spellings(points: DataFrame) -> DataFrame:
    """Map each state's normalised city names to the most frequent spelling in their group.

    Names are linked if their edit distance is 1 (one insertion, deletion or substitution).
    Each group is a connected component of those links.
    """
    names = stage(
        points.filter(POINT_RULE.is_usable() & F.isnotnull(_STATE))
        .groupBy(_STATE, _CITY)
        .count()
        .groupBy(_STATE, normalize_name(_CITY).alias(_CITY))
        .agg(F.sum("count").alias("point_count"))
        .withColumn("name_id", F.monotonically_increasing_id())
        .filter(~F.col(_CITY).isin("", MISSING_NAME))
    )
    most_frequent_name = F.min(F.struct(-F.col("point_count"), _CITY))[_CITY]
    return with_group_aggregates(
        with_connected_components(names, "name_id", _find_one_edit_links(names)),
        ["component"],
        most_frequent_name.alias("standard_city"),
        F.count("*").alias("group_size"),
    ).drop("component", "name_id")


def _find_one_edit_links(names: DataFrame) -> DataFrame:
    """Return edges that connect all names one edit apart, without pairwise comparison.

    Two names are one edit apart if and only if they share a pattern with a single wildcard that
    replaces a character or is inserted before it. Each name is linked to the lowest ``name_id``
    for its pattern. Names sharing a pattern differ in one character, so their count is bounded
    by the alphabet size.
    """
    # Append a sentinel so that a wildcard can also be inserted at the end of the name.
    char_array = F.split(F.concat(_CITY, F.lit("$")), "")
    characters = names.select(
        "name_id", _STATE, F.posexplode(char_array).alias("position", "character")
    )
    substitutions, insertions = zip(*[_hash_wildcard_patterns(seed) for seed in (1, 2)])
    patterns = characters.select(
        "name_id",
        _STATE,
        F.array(F.struct(*substitutions), F.struct(*insertions)).alias("patterns"),
    ).withColumn("pattern", F.explode("patterns"))
    min_name_id = F.min("name_id").over(Window.partitionBy(_STATE, "pattern"))
    return patterns.select("name_id", min_name_id.alias("first")).filter(
        "name_id != first"
    )


def _hash_wildcard_patterns(seed: int) -> tuple[Column, Column]:
    """Return 64-bit hashes of the substitution and insertion patterns at the row's position.

    A pattern's hash is the XOR of its (position, character) hashes. All patterns for a name
    are derived from running XORs, so the cost is linear in the name's length.
    """
    char_hash = F.xxhash64(F.lit(seed), "position", "character")
    shifted_hash = F.xxhash64(F.lit(seed), F.col("position") + 1, "character")
    name_window = Window.partitionBy("name_id")
    suffix_window = name_window.orderBy(F.desc("position"))
    name_hash = F.bit_xor(char_hash).over(name_window)
    suffix_delta = F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(suffix_window)
    return name_hash.bitwiseXOR(char_hash), name_hash.bitwiseXOR(suffix_delta)
