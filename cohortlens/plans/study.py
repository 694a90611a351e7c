"""The whole proning study as a sequence of restartable steps.

For each cohort: build it and replace its rows in the cohort table, save its note subset,
export the notes as files for the annotation tool, load the tool's mentions of those notes,
and summarise every member. Each step reads what the previous step stored and replaces its
own output, so a run stopped after any step and started again ends with the same tables as
one clean run: nothing is appended twice and no existing table, partition or file makes it
fail. The stored tables also cut the lineage between steps.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.labels import TREATED
from cohortlens.functions.lexicon import DEFAULT_LEXICON, Lexicon
from cohortlens.operators.concepts import Codesets
from cohortlens.operators.extract import extract_mentions
from cohortlens.operators.mentions import mentions_of_notes, parse_mentions, read_mention_csv, read_mention_folder
from cohortlens.operators.notes import NoteExport, cohort_subset, cohort_subsets
from cohortlens.operators.summary import label_changes, patient_summary
from cohortlens.plans import presets
from cohortlens.plans.cohort_builder import CohortFamily
from cohortlens.plans.definitions import CohortDefinition
from cohortlens.session import ensure_checkpoint_dir, warehouse_dir
from cohortlens.sources.cdm import VOCABULARY_TABLES, Cdm
from cohortlens.sources.sinks import COHORT_COLUMNS, cohort_replace, cohort_rows, table_open, table_replace


@dataclass(frozen=True)
class StudyTables:
    """Names of the tables a study run writes. Cohort n of the run uses suffix ``_t<n>``."""

    cohort: str = "cohort"
    database: str | None = None

    def _name(self, base: str) -> str:
        return f"{self.database}.{base}" if self.database else base

    def cohort_table(self) -> str:
        return self._name(self.cohort)

    def notes(self, n: int) -> str:
        return self._name(f"note_t{n}")

    def mentions(self, n: int) -> str:
        return self._name(f"nlp_mention_t{n}")

    def summary(self, n: int) -> str:
        return self._name(f"nlp_summary_t{n}")


def default_export_root(spark: SparkSession) -> str:
    """Note files go under the warehouse, which every executor of a cluster can reach."""
    return f"{warehouse_dir(spark)}/note_files"


class Study:
    """One run of the study over a CDM. Each public method is one restartable step."""

    def __init__(self, cdm: Cdm, definitions=presets.STUDY_COHORTS, tables: StudyTables = StudyTables(),
                 export_root: str | None = None, mention_source: DataFrame | dict[int, DataFrame] | None = None):
        self.cdm = cdm
        self.spark = cdm.spark
        self.definitions = tuple(definitions)
        self.tables = tables
        self.export_root = export_root or default_export_root(self.spark)
        self.mention_source = mention_source
        self._family: CohortFamily | None = None
        self._family_lock = threading.Lock()
        self._stored: dict[str, DataFrame] = {}
        self._exports: dict[str, NoteExport] = {}

    @property
    def family(self) -> CohortFamily:
        """The cohort builds of this run, sharing code sets and criteria evaluations."""
        with self._family_lock:
            if self._family is None:
                self._family = CohortFamily(self.cdm, self.definitions)
            return self._family

    @property
    def codesets(self) -> Codesets:
        return self.family.codesets

    def release(self) -> None:
        """Drops the data the cohort builds persisted; the stored tables stay."""
        if self._family is not None:
            self._family.release()

    def cohort_number(self, definition: CohortDefinition) -> int:
        return self.definitions.index(definition) + 1

    def export_folder(self, definition: CohortDefinition) -> str:
        return os.path.join(self.export_root, f"cohort_{definition.cohort_definition_id}")

    # Steps ------------------------------------------------------------------------------

    def write_cohort(self, definition: CohortDefinition) -> DataFrame:
        build = self.family[definition.cohort_definition_id]
        rows = cohort_replace(build.cohort, self.tables.cohort_table(), definition.cohort_definition_id)
        build.release()
        self._stored[self._cohort_key(definition)] = rows
        return rows

    def write_cohorts(self, parallel: bool = True) -> None:
        """Every cohort, side by side, after a check of the input tables' columns."""
        self.cdm.require()
        _ = self.family
        try:
            self._each(self.write_cohort, parallel)
        finally:
            self.release()

    def _cohort_key(self, definition: CohortDefinition) -> str:
        return f"{self.tables.cohort_table()}/{definition.cohort_definition_id}"

    def cohort(self, definition: CohortDefinition) -> DataFrame:
        """The definition's rows as this run stored them, else as they are now."""
        stored = self._stored.get(self._cohort_key(definition))
        if stored is None:
            stored = cohort_rows(self.spark, self.tables.cohort_table(), definition.cohort_definition_id)
        return stored

    def cohorts(self) -> DataFrame:
        """The rows of all cohorts of this run."""
        return reduce(DataFrame.unionByName, map(self.cohort, self.definitions))

    def _store(self, rows: DataFrame, table: str) -> DataFrame:
        """Replaces a table. This run goes on with these rows, also when others replace the table meanwhile."""
        self._stored[table] = table_replace(rows, table)
        return self._stored[table]

    def _open(self, table: str) -> DataFrame:
        stored = self._stored.get(table)
        return table_open(self.spark, table) if stored is None else stored

    def write_notes(self, definition: CohortDefinition) -> DataFrame:
        subset = cohort_subset(self.cdm.table("note"), self.cohort(definition), "note_date")
        return self._store(subset, self.tables.notes(self.cohort_number(definition)))

    def write_all_notes(self) -> None:
        """Every cohort's note subset from one pass over the note table.

        The notes inside any cohort's intervals are selected in one join, tagged by cohort and
        persisted; each cohort's note table is then written from its share of that data, side
        by side. The note bodies are read once however many cohorts the run has (a lost cached
        block is recomputed from the notes).
        """
        if len(self.definitions) == 1:
            self.write_notes(self.definitions[0])
            return
        tagged = cohort_subsets(self.cdm.table("note"), self.cohorts(), "note_date").persist()

        def write(definition: CohortDefinition) -> None:
            own = tagged.where(F.col("cohort_definition_id") == definition.cohort_definition_id)
            self._store(own.drop("cohort_definition_id"), self.tables.notes(self.cohort_number(definition)))

        try:
            self._each(write, True)
        finally:
            tagged.unpersist()

    def notes(self, definition: CohortDefinition) -> DataFrame:
        return self._open(self.tables.notes(self.cohort_number(definition)))

    def export(self, definition: CohortDefinition) -> DataFrame:
        """Makes the cohort's folder hold the files of its notes, and lists them once all are complete."""
        folder = self.export_folder(definition)
        export = self._exports.setdefault(folder, NoteExport(self.spark, folder))
        return export.publish(self.notes(definition))

    def raw_mentions(self, definition: CohortDefinition | None = None) -> DataFrame:
        """The tool's output with ids parsed: the cohort's own source when one was given per
        cohort (a dict of cohort id to DataFrame), else the shared source or table nlp_mention."""
        source = self.mention_source
        if isinstance(source, dict):
            source = source.get(definition.cohort_definition_id) if definition is not None else None
        if source is None:
            source = self.cdm.table("nlp_mention")
        return parse_mentions(source)

    def load_mentions(self, definition: CohortDefinition) -> DataFrame:
        """The tool's output for this cohort, ids parsed, stored as the cohort's mention table.

        Every row is kept as delivered; the summary counts only mentions of the cohort's own
        notes.
        """
        return self._store(self.raw_mentions(definition), self.tables.mentions(self.cohort_number(definition)))

    def mentions(self, definition: CohortDefinition) -> DataFrame:
        return self._open(self.tables.mentions(self.cohort_number(definition)))

    def first_treated(self, definition: CohortDefinition) -> DataFrame:
        """``(person_id, first_treated_note_date)`` of members with a Treated mention in their own notes."""
        treated = self.raw_mentions(definition).where(F.col("prone_status") == F.lit(TREATED)).select("person_id", "note_id").distinct()
        notes = self.notes(definition).select("note_id", "person_id", "note_date")
        return notes.join(treated, ["person_id", "note_id"]).groupBy("person_id").agg(
            F.min("note_date").alias("first_treated_note_date"))

    def summarise(self, definition: CohortDefinition) -> DataFrame:
        """Every member's flags, counts and label from the mentions of the cohort's own notes."""
        own = mentions_of_notes(self.mentions(definition), self.notes(definition))
        summary = patient_summary(self.cohort(definition), own, definition.cohort_definition_id)
        return self._store(summary, self.tables.summary(self.cohort_number(definition)))

    def summary(self, definition: CohortDefinition) -> DataFrame:
        return self._open(self.tables.summary(self.cohort_number(definition)))

    # Whole runs -------------------------------------------------------------------------

    def finish_cohort(self, definition: CohortDefinition, export: bool = True) -> None:
        """The steps after a cohort's notes are stored: export, mention load, summary."""
        if export:
            self.export(definition)
        self.load_mentions(definition)
        self.summarise(definition)

    def _each(self, step, parallel: bool, *args) -> None:
        if parallel and len(self.definitions) > 1:
            with ThreadPoolExecutor(max_workers=len(self.definitions)) as pool:
                for done in [pool.submit(step, d, *args) for d in self.definitions]:
                    done.result()
        else:
            for d in self.definitions:
                step(d, *args)

    def run(self, export: bool = True, parallel: bool = True) -> DataFrame:
        """All steps for every cohort; returns the union of the summary tables.

        Cohorts are built side by side (one thread each submitting its Spark jobs), then the
        note subsets of all cohorts come from one pass over the notes, then each cohort's
        export, mention load and summary run side by side again.
        """
        self.write_cohorts(parallel)
        self.write_all_notes()
        self._each(self.finish_cohort, parallel, export)
        return self.summaries()

    def update(self, delivery: dict[str, DataFrame] | None = None, export: bool = True) -> DataFrame:
        """Brings the stored tables up to date with the CDM and returns whose membership or label changed.

        Later records can add members, but also remove them or move their entry. ``delivery`` holds the
        rows that arrived since the last run, by table name. Everything the study computes of a person
        depends on that person's records alone, so only persons with such rows are computed again;
        all other rows are taken over as stored. Without ``delivery``, or after a change of the
        vocabulary, the whole study runs again.
        """
        before = self.summaries()
        if delivery is None or set(delivery) & set(VOCABULARY_TABLES):
            return label_changes(before, self.run(export))
        ensure_checkpoint_dir(self.spark)
        persons = persons_with_records(delivery).checkpoint()
        records = self.cdm.of_persons(persons)
        changed = CohortFamily(records, self.definitions)
        try:
            for d in self.definitions:
                rows = self._kept(self.cohort(d), persons, "subject_id").unionByName(
                    changed[d.cohort_definition_id].cohort.select(*COHORT_COLUMNS))
                self._stored[self._cohort_key(d)] = cohort_replace(rows, self.tables.cohort_table(), d.cohort_definition_id)
        finally:
            changed.release()
        self._each(self._update_cohort, True, records, persons, "nlp_mention" in delivery, export)
        return label_changes(before, self.summaries())

    @staticmethod
    def _kept(stored: DataFrame, persons: DataFrame, column: str = "person_id") -> DataFrame:
        """The stored rows of everybody else."""
        return stored.join(persons.withColumnRenamed("person_id", column), column, "left_anti").select(*stored.columns)

    def _update_cohort(self, definition: CohortDefinition, cdm: Cdm, persons: DataFrame, new_mentions: bool, export: bool) -> None:
        """The notes, mentions and summary of one cohort, computed for ``persons`` only."""
        number, cid = self.cohort_number(definition), definition.cohort_definition_id
        members = self.cohort(definition).join(persons.withColumnRenamed("person_id", "subject_id"), "subject_id", "left_semi")
        notes = cohort_subset(cdm.table("note"), members, "note_date").select(*self.notes(definition).columns)
        self._store(self._kept(self.notes(definition), persons).unionByName(notes), self.tables.notes(number))
        if export:
            self.export(definition)
        if new_mentions:
            self.load_mentions(definition)
        own = self.notes(definition).join(persons, "person_id", "left_semi")
        summary = patient_summary(members, mentions_of_notes(self.mentions(definition), own), cid)
        self._store(self._kept(self.summary(definition), persons).unionByName(summary), self.tables.summary(number))

    def summaries(self) -> DataFrame:
        out = None
        for d in self.definitions:
            s = self.summary(d)
            out = s if out is None else out.unionByName(s)
        return out

    def summaries_from_extracted(self, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
        """Summaries labelled from lexicon-extracted mentions of each cohort's own notes.

        Reads the stored cohorts and writes no table. Note bodies are read and searched once for
        all cohorts; each cohort then picks its mentions by the ids and dates of its notes.
        """
        ensure_checkpoint_dir(self.spark)
        notes = self.cdm.table("note")
        extracted = extract_mentions(cohort_subset(notes, self.cohorts(), "note_date"), lexicon).checkpoint()
        dated = notes.select("person_id", "note_id", "note_date")
        out = None
        for d in self.definitions:
            own = mentions_of_notes(extracted, cohort_subset(dated, self.cohort(d), "note_date"))
            s = patient_summary(self.cohort(d), own, d.cohort_definition_id)
            out = s if out is None else out.unionByName(s)
        return out


def persons_with_records(delivery: dict[str, DataFrame]) -> DataFrame:
    """Everybody whom a delivered row is about; mentions name the person in their file name."""
    found = (parse_mentions(rows) if table == "nlp_mention" else rows for table, rows in delivery.items())
    ids = (rows.select(F.col("person_id").cast("long").alias("person_id")) for rows in found)
    return reduce(DataFrame.unionByName, ids).where("person_id IS NOT NULL").distinct()


def load_mention_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads the annotation tool's CSV output, derives person and note ids from the file names
    and stores the rows as ``table``, replacing an earlier load."""
    return table_replace(parse_mentions(read_mention_csv(spark, path)), table)


def load_mention_folder(spark: SparkSession, path: str | list[str], table: str, missing: str = "NA") -> DataFrame:
    """Like :func:`load_mention_csv` for a folder of files that write NULL as ``missing`` and may
    differ in column order."""
    return table_replace(parse_mentions(read_mention_folder(spark, path, missing)), table)


def run_study(cdm: Cdm, tables: StudyTables = StudyTables(), export_root: str | None = None,
              mention_source: DataFrame | None = None) -> DataFrame:
    """Runs the study for cohorts 141, 142 and 143 and returns every member's summary row."""
    return Study(cdm, tables=tables, export_root=export_root, mention_source=mention_source).run()
