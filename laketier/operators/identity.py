"""Entity resolution: group source IDs into connected components by shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from laketier.operators.skew import lookup_join
from laketier.sources.scratch import materialize, materialize_if_needed


def resolve_entities(df: DataFrame, id_col: str, match_key_col: str) -> DataFrame:
    """Return each ID with its ``entity_id`` (the smallest ID in its entity) and ``entity_size``.

    IDs that share a non-null match key, directly or transitively, belong to the same entity.
    Each ID is linked only to the smallest ID with that key, so a key shared by a million IDs
    produces a million edges rather than all pairs.
    """
    df = df.select(col(id_col).alias("node"), col(match_key_col).alias("token"))
    df = materialize_if_needed(df.where(isnotnull("node")).distinct())
    matchable = df.where(isnotnull("token"))
    node_bounds = matchable.groupBy("token").agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    edges = lookup_join(
        matchable, node_bounds.where("parent < last"), ["token"], "inner"
    ).where("parent < node")
    roots = component_roots(edges.select("node", "parent"))

    entity_sizes = roots.groupBy("parent").agg((count("*") + 1).alias("entity_size"))
    nodes = df.select("node").distinct().join(roots, "node", "left")
    assignments = materialize_if_needed(
        nodes.withColumn("parent", coalesce("parent", "node"))
    )
    return lookup_join(assignments, entity_sizes, ["parent"]).select(
        col("node").alias(id_col),
        col("parent").alias("entity_id"),
        coalesce("entity_size", lit(1)).alias("entity_size"),
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Rewire edges (``node`` > ``parent``) until each node points to its component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the iteration count is logarithmic
    in the longest path. Each iteration is materialized to shared storage to truncate the lineage.
    """
    edges = materialize(edges)
    while True:
        rewired = materialize(_small_star(_large_star(edges)))
        edges = rewired.drop("moved")
        if rewired.where("moved").isEmpty():
            return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(smallest, parent) AS parent", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    edges = materialize_if_needed(edges)
    rewired = lookup_join(edges, _get_min_parents(edges), ["node"], "inner").selectExpr(
        "IF(parent = smallest, node, parent) AS node",
        "smallest AS parent",
        "moved OR parent != smallest AS moved",
    )
    return rewired.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
