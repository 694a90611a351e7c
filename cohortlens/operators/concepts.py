"""Concept sets: from definition items to resolved code sets.

A code set is (included seeds plus their valid descendants) minus (excluded seeds plus their
valid descendants). Seeds count when their id exists in the vocabulary, valid or not;
descendants count only when valid. All sets are resolved in one pass: the items table is
small and bounded by the definition, so it is broadcast against the vocabulary tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Resolved code sets up to this many (set, concept) rows become literal membership tests
# (``InSet``) evaluated inside the table scan: no join, no broadcast stage, and the test is
# pushed to the Parquet reader. Larger ones are joined as tables; either way a domain table is
# scanned once for all sets.
LITERAL_CODESET_ROWS = 50_000


@dataclass
class Codesets:
    """Resolved code sets, persisted once.

    Small code sets (the usual case: they are bounded by the vocabulary, not by the clinical
    data) are also held as literal id lists, which the domain filters test inline. Otherwise
    ``select`` hands out the sets as a table, and Spark chooses the join by its measured size.
    """

    df: DataFrame
    literals: dict[int, tuple[int, ...]] | None = None

    @classmethod
    def materialize(cls, df: DataFrame, literal_rows: int = LITERAL_CODESET_ROWS) -> "Codesets":
        kept = df.persist()
        head = kept.limit(literal_rows + 1).collect()
        if len(head) <= literal_rows:
            grouped: dict[int, list[int]] = {}
            for r in head:
                grouped.setdefault(int(r["codeset_id"]), []).append(int(r["concept_id"]))
            # The filters use the literal lists; the cached table is no longer needed.
            kept.unpersist()
            return cls(df, {k: tuple(sorted(v)) for k, v in grouped.items()})
        return cls(kept)

    def ids(self, codeset_id: int) -> tuple[int, ...]:
        return self.literals.get(int(codeset_id), ()) if self.literals is not None else ()

    def select(self, codeset_ids: Iterable[int]) -> DataFrame:
        ids = sorted({int(i) for i in codeset_ids})
        return self.df.where(F.col("codeset_id").isin(ids)).select("codeset_id", "concept_id")

    def release(self) -> None:
        self.df.unpersist()


def concept_set_items(items: DataFrame, codeset_ids: Iterable[int] | None = None) -> DataFrame:
    """The definition items, optionally restricted to the code sets a cohort uses."""
    out = items.select(
        F.col("codeset_id").cast("int").alias("codeset_id"),
        F.col("concept_id").cast("long").alias("concept_id"),
        F.coalesce(F.col("is_excluded"), F.lit(False)).alias("is_excluded"),
        F.coalesce(F.col("include_descendants"), F.lit(False)).alias("include_descendants"),
    )
    if codeset_ids is not None:
        out = out.where(F.col("codeset_id").isin([int(i) for i in codeset_ids]))
    return out


def valid_concepts(concept: DataFrame) -> DataFrame:
    return concept.where(F.col("invalid_reason").isNull()).select(F.col("concept_id").cast("long").alias("concept_id"))


def concept_lookup(concept: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose concept exists in the vocabulary, valid or not.

    ``concept_id`` is unique in ``concept``, so an inner join keeps each item once; unlike a
    semi-join, it lets the planner build the hash table from the small item side and stream
    the vocabulary past it.
    """
    known = concept.select(F.col("concept_id").cast("long").alias("concept_id"))
    return known.join(items, "concept_id")


def concept_descendants(concept: DataFrame, ancestor: DataFrame, items: DataFrame) -> DataFrame:
    """Valid descendants, at any level, of the items flagged ``include_descendants``."""
    expand = items.where("include_descendants").select("codeset_id", "is_excluded", "concept_id")
    edges = ancestor.select(
        F.col("ancestor_concept_id").cast("long").alias("concept_id"),
        F.col("descendant_concept_id").cast("long").alias("descendant_concept_id"),
    )
    found = edges.join(expand, "concept_id").select(
        "codeset_id", "is_excluded", F.col("descendant_concept_id").alias("concept_id")
    )
    return valid_concepts(concept).join(found, "concept_id").select("codeset_id", "is_excluded", "concept_id")


def resolved_sides(concept: DataFrame, ancestor: DataFrame, items: DataFrame) -> DataFrame:
    """(codeset_id, is_excluded, concept_id): each side of each set before subtraction.

    The items are a definition's few rows; the planner broadcasts them against the vocabulary
    tables from their measured size (and AQE re-checks it at run time), so no count is run.
    """
    seeds = concept_lookup(concept, items).select("codeset_id", "is_excluded", "concept_id")
    descendants = concept_descendants(concept, ancestor, items)
    return seeds.unionByName(descendants)


def side_flags(sides: DataFrame) -> DataFrame:
    """Per (codeset_id, concept_id): is it on the included side, on the excluded side."""
    return sides.groupBy("codeset_id", "concept_id").agg(
        F.max(~F.col("is_excluded")).alias("_included"), F.max(F.col("is_excluded")).alias("_excluded")
    )


def resolve_concept_sets(
    concept: DataFrame,
    ancestor: DataFrame,
    items: DataFrame,
    codeset_ids: Iterable[int] | None = None,
) -> DataFrame:
    """(codeset_id int, concept_id long), one row per distinct pair.

    Inclusion minus exclusion is one aggregation over both sides: a concept stays when it is
    on the included side and never on the excluded side.
    """
    flags = side_flags(resolved_sides(concept, ancestor, concept_set_items(items, codeset_ids)))
    return flags.where(F.col("_included") & ~F.col("_excluded")).select("codeset_id", "concept_id")


def concept_set_item_problems(concept: DataFrame, ancestor: DataFrame, items: DataFrame) -> DataFrame:
    """Items naming an unknown or invalid concept, or a concept on both sides of its set.

    Columns: codeset_id, concept_id, is_excluded, problem. Items without a problem give no row.
    """
    item_rows = concept_set_items(items)
    vocab = concept.select(
        F.col("concept_id").cast("long").alias("concept_id"),
        F.col("invalid_reason").isNotNull().alias("_invalid"),
    )
    both = (
        side_flags(resolved_sides(concept, ancestor, item_rows))
        .where(F.col("_included") & F.col("_excluded"))
        .select("codeset_id", "concept_id", F.lit(True).alias("_both"))
    )
    checked = item_rows.join(vocab, "concept_id", "left").join(both, ["codeset_id", "concept_id"], "left")
    problem = (
        F.when(F.col("_invalid").isNull(), F.lit("unknown_concept"))
        .when(F.col("_invalid"), F.lit("invalid_concept"))
        .when(F.col("_both"), F.lit("included_and_excluded"))
    )
    return checked.select("codeset_id", "concept_id", "is_excluded", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )
