"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
removes a constant fraction of the nodes regardless of graph topology, so even a long chain
converges in a logarithmic number of iterations, each on a smaller table than the last.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import Scratch, stage

_EDGES_PER_TASK = 500_000


def with_connected_components(
    nodes: DataFrame, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, each node's connected component ID, given a two-column edge list."""
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    with Scratch(nodes.sparkSession, "components") as scratch:
        edges = scratch.stage(edges.toDF("a", "b"))
        label_maps, edge_count = [], edges.count()
        for seed in count():
            # The graph shrinks quickly, so reduce the partition count to limit task overhead.
            num_partitions = max(edge_count // _EDGES_PER_TASK, parallelism)
            label_maps.append(
                scratch.stage(_choose_labels(edges, seed).coalesce(num_partitions))
            )
            edges = scratch.stage(
                _contract_edges(edges, label_maps[-1]).coalesce(num_partitions)
            )
            if not (edge_count := edges.count()):
                break
        labels = label_maps.pop()
        for previous_labels in reversed(label_maps):
            labels = _relabel(previous_labels, "label", labels)
        return stage(
            _relabel(nodes.withColumn("component", F.col(id_col)), "component", labels)
        )


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("label")
        )
        .groupBy("node")
        .agg(F.min_by("label", hash_node("label")).alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the values in ``column`` with their labels, leaving unmatched values unchanged."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    mapped = _relabel(_relabel(edges, "a", labels), "b", labels)
    return (
        mapped.filter("a != b")
        .selectExpr("LEAST(a, b) AS a", "GREATEST(a, b) AS b")
        .distinct()
    )
