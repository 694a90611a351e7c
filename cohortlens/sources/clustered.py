"""A copy of the CDM's person tables, laid out by person."""

from __future__ import annotations

from cohortlens.sources.cdm import PERSON_TABLES, Cdm


def store_by_person(cdm: Cdm, database: str, buckets: int = 512, tables: tuple[str, ...] = PERSON_TABLES) -> Cdm:
    """Writes each person table once into ``buckets`` files by ``person_id``, sorted within, and returns the
    CDM that reads them.

    A study joins the same tables by person again and again: with their observation periods, with cohorts
    and with each other. Stored like this, they are never shuffled for it; only the smaller side moves.
    Choose ``buckets`` so that the largest table has about 256 MB in each. One task reads a bucket, so if a
    single person holds a large share of a table, leave that table out. The layout is known to the
    catalog: later processes need one that lasts, and open the tables with :func:`open_by_person`.
    """
    for name in tables:
        by_person = cdm.table(name).repartition(buckets, "person_id")
        by_person.write.bucketBy(buckets, "person_id").sortBy("person_id").format("parquet").saveAsTable(f"{database}.{name}")
    return open_by_person(cdm, database, tables)


def open_by_person(cdm: Cdm, database: str, tables: tuple[str, ...] = PERSON_TABLES) -> Cdm:
    """``cdm`` with the tables that :func:`store_by_person` wrote in place of its own."""
    for name in tables:
        cdm = cdm.with_table(name, cdm.spark.table(f"{database}.{name}"))
    return cdm
