"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter, and
no step collects a whole component or a node's adjacency list in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from mashtun.operators.joins import join_null_safe
from mashtun.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` with the smallest node in its component as `parent`.

    Each input edge must point from a `node` to a smaller `parent`. The smallest node of a component has no
    output row. Every iteration is materialized to `scratch`.
    """
    edges = scratch.stage(edges.select("node", "parent").distinct())
    while True:
        star_edges = _small_star(_large_star(edges))
        distinct_edges = star_edges.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        staged, metrics = scratch.stage_and_measure(
            distinct_edges, count_if("moved").alias("moved")
        )
        edges = staged.drop("moved")
        if metrics["moved"] == 0:
            return edges


def _min_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key)).agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    return join_null_safe(
        edges, _min_parents(edges, "parent"), ["parent"], "left"
    ).select(
        "node",
        coalesce("least", "parent").alias("parent"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and connect its other parents to that parent."""
    is_extra_parent = col("parent") != col("least")
    return join_null_safe(edges, _min_parents(edges, "node"), ["node"]).select(
        when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
        col("least").alias("parent"),
        (col("moved") | is_extra_parent).alias("moved"),
    )
