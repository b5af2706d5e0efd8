"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. Each step is a
min aggregation and a salted join, so the edges of a high-degree node are never shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
    when,
)

from crosswave.operators.skew import with_salted_aggregates
from crosswave.storage import Store, materialise

HIGH, LOW = "high", "low"


def _edge_struct(node: str, neighbour: str) -> Column:
    return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    directed_edges = edges.select(
        inline(array(_edge_struct(HIGH, LOW), _edge_struct(LOW, HIGH)))
    )
    edges_with_min = with_salted_aggregates(
        directed_edges, "node", "neighbour", smallest=F.min(least("node", "neighbour"))
    )
    return (
        edges_with_min.where(col("neighbour") > col("node"))
        .select("neighbour", "smallest")
        .toDF(HIGH, LOW)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col(LOW) == col("smallest"), col(HIGH)).otherwise(col(LOW))
    return (
        with_salted_aggregates(edges, HIGH, LOW, smallest=F.min(LOW))
        .select(source_node, "smallest")
        .toDF(HIGH, LOW)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array(LOW, HIGH)).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return nodes.where("points = 1 and edges > 1").isEmpty()


def connected_components(
    input_edges: DataFrame, temp_store: Store | None = None
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its ``component``.

    The smallest node of each component is omitted. Every iteration is materialised, in ``temp_store`` if provided.
    """
    id_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*id_columns).alias(HIGH), least(*id_columns).alias(LOW)
    )
    edges = materialise(edges.where(col(HIGH) != col(LOW)).distinct(), temp_store)
    while not _is_star_forest(edges):
        edges = materialise(
            _small_star(_large_star(edges).distinct()).distinct(), temp_store
        )
    return edges.toDF("node", "component")
