"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from clickloom.llm.frames import skew_join
from clickloom.runtime.storage import checkpoint_df, stage_as_parquet


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's out-degree and the minimum id among itself and its neighbours."""
    min_node = least(F.min("other"), "node").alias("lowest")
    return checkpoint_df(
        edges_df.groupBy("node").agg(min_node, count("*").alias("degree"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint of the (node, other) edges, ignoring self-loops.

    A component is identified by its minimum node. Each iteration rewires edges towards that node
    until every component is a star. This takes O(log^2 n) iterations, and returns immediately if
    the components are already stars.
    """
    max_node = greatest("node", "other").alias("node")
    min_node = least("node", "other").alias("other")
    reversed_cols = col("other").alias("node"), col("node").alias("other")
    while True:
        # Stage as Parquet to get accurate size statistics. A checkpoint keeps its plan's size
        # estimate, which every join squares, making it too large to compute after a dozen rounds.
        staged_df = stage_as_parquet(
            edges_df.filter("node != other").select(max_node, min_node).distinct(),
            "edges",
        )
        symmetric_df = staged_df.select(
            inline(array(struct("node", "other"), struct(*reversed_cols)))
        )
        min_neighbours_df = _find_min_neighbours(symmetric_df)
        if min_neighbours_df.filter("lowest < node AND degree > 1").count() == 0:
            return min_neighbours_df.select("node", col("lowest").alias("component"))

        # Large-star: connect every larger neighbour to the minimum node in the neighbourhood.
        large_star_df = skew_join(
            staged_df.select(*reversed_cols),
            min_neighbours_df,
            "node",
            "inner",
            "degree",
            "other",
        )
        rewired_df = large_star_df.select(
            col("other").alias("node"), col("lowest").alias("other")
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        small_star_df = skew_join(
            rewired_df,
            _find_min_neighbours(rewired_df),
            "node",
            "inner",
            "degree",
            "other",
        )
        endpoints = explode(array("node", "other")).alias("node")
        edges_df = small_star_df.select(endpoints, col("lowest").alias("other"))
