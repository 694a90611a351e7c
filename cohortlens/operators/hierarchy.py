"""Rebuilding the closed concept hierarchy from its direct parent-child links.

Breadth-first over path length: the frontier of level k holds every (ancestor, descendant)
pair joined by a chain of exactly k direct links. Level k + 1 is the frontier joined with the
links, de-duplicated. Each level is checkpointed into the shared checkpoint folder, which cuts
the lineage and lets a lost executor's work be re-read instead of recomputed from level 1.
The loop stops at the first empty level, so it runs as many rounds as the deepest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


class HierarchyCycleError(ValueError):
    """Raised when the direct links contain a cycle (chains would never end)."""


def direct_links(ancestor: DataFrame) -> DataFrame:
    return ancestor.where(F.col("min_levels_of_separation") == 1).select(
        F.col("ancestor_concept_id").cast("long").alias("a"),
        F.col("descendant_concept_id").cast("long").alias("d"),
    ).distinct()


def closure_from_links(concept: DataFrame, links: DataFrame, max_levels: int = 1000) -> DataFrame:
    """(ancestor_concept_id, descendant_concept_id, min_levels, max_levels) for every pair
    joined by one or more links, plus (c, c, 0, 0) for every concept."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    frontier = links.select("a", "d", F.lit(1).alias("k"))
    levels = []
    depth = 1
    while True:
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        if depth > max_levels:
            raise HierarchyCycleError(f"chains longer than {max_levels} links; the links hold a cycle")
        levels.append(frontier)
        step = frontier.alias("f").join(links.alias("l"), F.col("f.d") == F.col("l.a"))
        frontier = step.select(F.col("f.a").alias("a"), F.col("l.d").alias("d"),
                               (F.col("f.k") + 1).alias("k")).distinct()
        depth += 1
    selves = concept.select(F.col("concept_id").cast("long").alias("a"), F.col("concept_id").cast("long").alias("d"),
                            F.lit(0).alias("k"))
    paths = selves
    for lv in levels:
        paths = paths.unionByName(lv)
    return paths.groupBy(F.col("a").alias("ancestor_concept_id"), F.col("d").alias("descendant_concept_id")).agg(
        F.min("k").cast("int").alias("min_levels"), F.max("k").cast("int").alias("max_levels")
    )


def compare_with_shipped(rebuilt: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Adds ``in_shipped``: the shipped hierarchy has the same pair with both levels equal."""
    shipped = ancestor.select(
        F.col("ancestor_concept_id").cast("long").alias("ancestor_concept_id"),
        F.col("descendant_concept_id").cast("long").alias("descendant_concept_id"),
        F.col("min_levels_of_separation").cast("int").alias("min_levels"),
        F.col("max_levels_of_separation").cast("int").alias("max_levels"),
        F.lit(True).alias("in_shipped"),
    ).distinct()
    keys = ["ancestor_concept_id", "descendant_concept_id", "min_levels", "max_levels"]
    out = rebuilt.join(shipped, keys, "left")
    return out.select(*keys, F.coalesce("in_shipped", F.lit(False)).alias("in_shipped"))
