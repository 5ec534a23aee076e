"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from panelflow.llm.documents import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Neighbour lists are never collected: each step computes the
    minimum neighbour, which allows map-side aggregation, and joins it back.
    """
    edges = stored(_canonicalise_edges(edges))
    while not _is_star_forest(edges):
        edges = stored(_small_star_step(_large_star_step(edges)))
    return edges


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger `node` to smaller `root`, dropping duplicates and self-loops."""
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter("node > root").distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's minimum neighbour, materialised so that AQE can split a skewed join."""
    return stored(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return _canonicalise_edges(joined.select(explode(array("node", "root")), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every non-root node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0
