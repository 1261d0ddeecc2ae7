"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from forecourt.operators.joins import lookup_join
from forecourt.runtime.scratch import (
    checkpoint_with_metrics,
    release_checkpoints,
    temporary_pins,
)


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it is smaller."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges, "high"), "high", keys_like=keys_like
    )
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Checkpoint the distinct edges and return them with convergence metrics.

    Endpoints only ever decrease, so an unchanged sum means that no edge changed.
    """
    endpoint_sum = expr("sum(CAST(high AS DECIMAL(20,0)) + low)")
    return checkpoint_with_metrics(
        edges.distinct(), edges=count("*"), ends=endpoint_sum
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to the smallest node of its component, the `root`.

    `input_edges` has two integer columns, in either order. Roots and isolated nodes are omitted.
    """
    non_loop_edges = input_edges.toDF("one", "other").filter("one <> other")
    edges, metrics = _checkpoint_edges(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
    )
    previous_metrics = None
    while metrics != previous_metrics:
        previous_metrics, previous_edges = metrics, edges
        with temporary_pins() as retain_checkpoint:
            edges, metrics = _checkpoint_edges(
                _small_star(_large_star(edges), keys_like=edges)
            )
            retain_checkpoint(edges)
        release_checkpoints(previous_edges)
    return edges.selectExpr("high AS node", "low AS root")
