"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
never increases the edge count and converges on a chain in about log(length) iterations, whereas label
propagation would take one iteration per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tallybook.operators.joins import lookup
from tallybook.operators.reshape import explode_rows
from tallybook.storage.scratch import stage, stage_and_clean_up


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to its ``root``, the smallest node in its component.

    ``pairs`` has two columns, the endpoints of an edge. Root nodes have no row in the result.
    """
    return stage_and_clean_up(
        pairs.sparkSession, lambda: _contract_to_stars(pairs), "components"
    )


def _contract_to_stars(pairs: DataFrame) -> DataFrame:
    """Iterate until every component is a star, materializing the edges after each iteration to truncate lineage."""
    src_col, dst_col = pairs.columns
    directed = pairs.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = stage(directed.filter("child > parent").distinct(), "edges")
    while True:
        edge_count, has_converged = _check_convergence(edges)
        if has_converged:
            return edges.select(col("child").alias("node"), col("parent").alias("root"))
        edges = stage(_small_star(_large_star(edges, edge_count), edge_count), "edges")


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every child has exactly one parent and no children of its own."""
    endpoints = explode_rows(
        [
            {"node": col("child"), "up": lit(True)},
            {"node": col("parent"), "up": lit(False)},
        ]
    )
    degrees = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(count_if("up").alias("parents"), count("*").alias("degree"))
    )
    edge_count, unconverged_count = degrees.agg(
        F.sum("parents"), count_if(expr("parents > 0 AND degree > 1"))
    ).first()
    return edge_count or 0, unconverged_count == 0


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    joined = _with_min_parent(edges, "parent", edge_count)
    return joined.select(
        "child", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Keep only each child's minimum parent, and attach the child's other parents to that node."""
    joined = _with_min_parent(edges, "child", edge_count)
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return joined.select(
        new_child.alias("child"), col("lowest").alias("parent")
    ).distinct()


def _with_min_parent(edges: DataFrame, join_key: str, edge_count: int) -> DataFrame:
    min_parents = edges.groupBy("child").agg(F.min("parent")).toDF(join_key, "lowest")
    return lookup(
        edges,
        min_parents,
        join_key,
        "left",
        spread_by=["child", "parent"],
        max_table_rows=edge_count,
    )
