"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan, SOSA 2019."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from meterline.sources.scratch import materialise, release


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    The number of iterations is logarithmic in the longest path. A node's neighbours are aggregated, never collected.
    Every join reads materialised tables through plain shuffles, which lets adaptive query execution split the edges
    of a high-degree node across many tasks.
    """
    current_edges = edges.select(*_orient_edge(col(src_col), col(dst_col))).filter(
        col("node") != col("root")
    )
    current_edges = materialise(current_edges.distinct())
    while True:
        parents = materialise(
            current_edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        current_edges, previous_edges = (
            materialise(_shortcut_edges(current_edges, parents)),
            current_edges,
        )
        release(previous_edges, parents)
        if current_edges.filter("moved").isEmpty():
            return current_edges.drop("moved")


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("root")]


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each node-to-parent edge to the grandparent, and every other edge to the parents of its endpoints.

    A node's parent is the smallest of its lower-valued neighbours. At convergence, each component is a star graph.
    """
    node, root = col("node"), col("root")
    new_src = when(root == col("parent"), node).otherwise(col("parent"))
    new_dst = coalesce("parent_of_root", root)
    return (
        edges.join(parents, "node")
        .join(parents.toDF("root", "parent_of_root"), "root", "left")
        .select(
            *_orient_edge(new_src, new_dst),
            ((new_src != node) | (new_dst != root)).alias("moved")
        )
        .filter(node != root)
        .groupBy(node, root)
        .agg(bool_or("moved").alias("moved"))
    )
