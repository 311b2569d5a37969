"""Connected components by iterative graph contraction, using only joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.llm.scratch import ScratchDirectory


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return `node` and `component` for every endpoint of `edges` (`a`, `b`). A component's id is one of its nodes.

    Each iteration maps every node to the minimum of itself and its neighbours, then relabels the edges.
    Iterations alternate between natural node order, which collapses a star or clique in one step, and a new
    random order, which shrinks any graph by a constant fraction on average. Even a path graph therefore
    converges in a logarithmic number of iterations.
    """
    mappings = []
    edges = scratch.store(edges.select("a", "b").where(F.col("a") != F.col("b")))
    while not edges.isEmpty():
        mappings.append(
            scratch.store(_select_min_neighbours(edges, step=len(mappings)))
        )
        merged = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1]).where(
            F.col("a") != F.col("b")
        )
        edges = scratch.store(
            merged.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = relabel(mapping, "component", components)
    return scratch.store(components) if mappings else components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component ids. Isolated nodes keep their own id."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("moved_to")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("moved_to", column))
        .select(*df.columns)
    )


def _select_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return F.xxhash64(column, F.lit(step)) if step % 2 else F.col(column)

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("neighbour")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("neighbour", sort_key("neighbour")).alias("component")
    )
