"""Walking the category tree stored as an adjacency list (``id``, ``parent_id``).

Walks expand a frontier one level per step with joins, keeping only pairs not seen
before, so parent cycles terminate and depths are minimal. Each step's result is
checkpointed to cut the growing lineage. The number of steps is the tree's depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint_root


def _edges(categories: DataFrame) -> DataFrame:
    """(child, parent) for every category whose parent_id names a category."""
    ids = categories.select(F.col("id").alias("_parent"))
    return (categories.select(F.col("id").alias("child"), F.col("parent_id").alias("parent"))
            .join(ids, F.col("parent") == F.col("_parent"), "left_semi"))


def descendants(categories: DataFrame) -> DataFrame:
    """(ancestor_id, descendant_id, depth) for every pair at any depth, smallest depth.

    A category is never paired with itself, even inside a parent cycle.
    """
    checkpoint_root(categories.sparkSession)
    edges = _edges(categories).checkpoint()
    found = edges.select(F.col("parent").alias("ancestor_id"), F.col("child").alias("descendant_id"),
                         F.lit(1).alias("depth")).filter(F.col("ancestor_id") != F.col("descendant_id")).checkpoint()
    frontier = found
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        step = (frontier.join(edges, frontier["ancestor_id"] == edges["child"])
                .select(F.col("parent").alias("ancestor_id"), "descendant_id", F.lit(depth).alias("depth"))
                .filter(F.col("ancestor_id") != F.col("descendant_id"))
                .dropDuplicates(["ancestor_id", "descendant_id"])
                .join(found, ["ancestor_id", "descendant_id"], "left_anti")).checkpoint()
        found = found.unionByName(step).checkpoint()
        frontier = step
    return found


def paths(categories: DataFrame, separator: str = " > ") -> DataFrame:
    """(category_id, root_id, depth, path) for every category not on or below a cycle.

    A category whose parent_id is null or names no category is a root at depth 1.
    """
    checkpoint_root(categories.sparkSession)
    ids = categories.select(F.col("id").alias("_pid"))
    rows = categories.select("id", "parent_id", "name")
    roots = (rows.join(ids, F.col("parent_id") == F.col("_pid"), "left_anti")
             .select(F.col("id").alias("category_id"), F.col("id").alias("root_id"), F.lit(1).alias("depth"),
                     F.col("name").alias("path"))).checkpoint()
    done = roots
    frontier = roots
    while not frontier.isEmpty():
        step = (frontier.join(rows, frontier["category_id"] == rows["parent_id"])
                .select(F.col("id").alias("category_id"), "root_id", (F.col("depth") + 1).alias("depth"),
                        F.concat(F.col("path"), F.lit(separator), F.col("name")).alias("path"))
                .join(done.select("category_id"), "category_id", "left_anti")).checkpoint()
        done = done.unionByName(step).checkpoint()
        frontier = step
    return done
