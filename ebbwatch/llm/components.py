"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Every step is an aggregation or an equi-join of edges, so neither a component nor a node's adjacency
list has to fit in a single task. The number of steps is logarithmic in the longest path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.runtime import materialize_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``input_edges`` has two integer columns. Edge direction, duplicate edges, self-loops and rows
    with nulls are ignored.
    """
    pairs = input_edges.toDF("one", "other").dropna()
    edges = _materialize_edges(
        pairs.select(F.greatest("one", "other"), F.least("one", "other"))
    )
    while True:
        symmetric_edges = edges.union(edges.select("root", "node")).toDF(
            "centre", "neighbour"
        )
        agg_exprs = F.min("neighbour").alias("least"), F.max("neighbour").alias(
            "greatest"
        )
        neighbour_bounds = materialize_table(
            symmetric_edges.groupBy("centre").agg(*agg_exprs)
        )
        if neighbour_bounds.where("least < centre AND least < greatest").isEmpty():
            return edges

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        stars = edges.join(neighbour_bounds, F.col("root") == F.col("centre"))
        stars = stars.select("node", F.least("centre", "least").alias("root"))
        # Small-star: connect each node and its smaller neighbours to their minimum. The computed
        # join key forces a separate shuffle, which lets Spark split skewed partitions.
        min_roots = stars.groupBy("node").agg(F.min("root").alias("least"))
        stars = stars.join(
            min_roots.withColumn("node", F.col("node").bitwiseXOR(0)), "node"
        )
        edges = _materialize_edges(
            stars.select(F.explode(F.array("node", "root")), "least")
        )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize_table(
        edges.toDF("node", "root").where("node <> root").distinct()
    )


def with_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the smallest node in the component that contains ``node_col``."""
    joined = df.join(components.toDF(node_col, "reached_root"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("reached_root", node_col)).drop(
        "reached_root"
    )
