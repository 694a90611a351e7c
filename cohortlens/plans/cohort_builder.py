"""Running a cohort definition over CDM tables.

``CohortBuild`` exposes every stage as a lazy DataFrame: entry (primary) events, the
qualifying criteria, the inclusion-rule mask and the final cohort rows. Code sets are resolved
once per build and size-checked (the only action here); each stage's range joins run on
``criteria_counts``. Stages that later stages read twice are persisted and dropped by
``release``. ``CohortFamily`` builds several definitions and shares what they have in common.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort_steps import (
    EVENT_KEY,
    earliest_end,
    event_ordinal,
    first_per_person,
    inclusion_filter,
    inclusion_mask,
)
from cohortlens.operators.concepts import Codesets, resolve_concept_sets
from cohortlens.operators.eras import era_collapse
from cohortlens.operators.events import DOMAINS, date_range_filter, domain_events
from cohortlens.operators.periods import attach_observation_period
from cohortlens.operators.windows import DEFAULT_BIN_DAYS, criteria_counts, group_pass
from cohortlens.plans.definitions import EXIT_AT_EVENT_END, FIRST, CohortDefinition, EndOfUse
from cohortlens.sources.cdm import Cdm

COHORT_COLUMNS = ("cohort_definition_id", "subject_id", "cohort_start_date", "cohort_end_date")

# Columns of the entry (primary) events.
PRIMARY_COLUMNS = ("person_id", "event_id", "observation_period_id", "start_date", "end_date",
                   "op_start_date", "op_end_date", "visit_occurrence_id")


def resolve_codesets(cdm: Cdm, codeset_ids=None) -> DataFrame:
    return resolve_concept_sets(
        cdm.table("concept"), cdm.table("concept_ancestor"), cdm.table("concept_set_item"), codeset_ids
    )


class CohortBuild:
    """One definition over one CDM. Stages are computed lazily and shared between callers."""

    def __init__(self, cdm: Cdm, definition: CohortDefinition, codesets: Codesets | None = None,
                 bin_days: int = DEFAULT_BIN_DAYS):
        self.cdm = cdm
        self.definition = definition
        self.bin_days = bin_days
        self._codesets = codesets
        self._kept: list[DataFrame] = []
        self._shared_counts: DataFrame | None = None

    @property
    def codesets(self) -> Codesets:
        if self._codesets is None:
            self._codesets = Codesets.materialize(resolve_codesets(self.cdm, sorted(self.definition.codeset_ids())))
        return self._codesets

    @cached_property
    def primary_events(self) -> DataFrame:
        """Entry events with their observation period.

        Columns: person_id, event_id, observation_period_id, start_date, end_date,
        op_start_date, op_end_date, visit_occurrence_id.
        """
        entry = self.definition.entry
        events = domain_events(self.cdm.table(DOMAINS[entry.domain].table), entry.domain, self.codesets,
                               [entry.codeset_id], keep_value=False)
        events = date_range_filter(events, entry.start_from, entry.start_to)
        attached = attach_observation_period(
            events.drop("codeset_id"), self.cdm.table("observation_period"),
            prior_days=entry.prior_days, post_days=entry.post_days,
        )
        out = attached.select(*PRIMARY_COLUMNS)
        if entry.limit == FIRST:
            out = first_per_person(out)
        return self._keep(out)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Persists a stage that later stages read twice (the windowed criteria read their
        index once to explode it and once to carry it through), so each partition is computed
        once. A lost block is recomputed from its lineage."""
        kept = df.persist()
        self._kept.append(kept)
        return kept

    def release(self) -> None:
        """Drops the persisted stages once the cohort has been stored."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def numbered_primary_events(self) -> DataFrame:
        """Primary events numbered per person from 1 by start date, ties by lower id."""
        return event_ordinal(self.primary_events)

    @property
    def entry_dates(self) -> tuple[str | None, str | None]:
        """The first and last start date of entry events."""
        return self.definition.entry.start_from, self.definition.entry.start_to

    def use_shared_counts(self, counts: DataFrame) -> None:
        """Takes the additional-criteria counts from a build over a wider entry date range.

        An entry event's counts do not depend on the date range, so definitions that differ
        only in their range (and take all entry events) can share one evaluation of the
        criteria; each keeps the events of its own range.
        """
        self._shared_counts = counts

    @cached_property
    def additional_counts(self) -> DataFrame:
        """Primary events plus ``_n<k>`` match counts for each additional criterion."""
        group = self.definition.additional
        if group is None or not group.criteria:
            return self.primary_events
        if self._shared_counts is not None:
            entry = self.definition.entry
            return date_range_filter(self._shared_counts, entry.start_from, entry.start_to)
        return criteria_counts(self.primary_events, group.criteria, self.cdm.table, self.codesets,
                               key_cols=EVENT_KEY, bin_days=self.bin_days, index_dates=self.entry_dates)

    def qualifying_events(self) -> DataFrame:
        """Primary events meeting the additional criteria, before the qualified limit."""
        group = self.definition.additional
        if group is None or not group.criteria:
            return self.primary_events
        counted = self.additional_counts
        return counted.where(group_pass(group)).select(*PRIMARY_COLUMNS)

    @cached_property
    def qualified_events(self) -> DataFrame:
        events = self.qualifying_events()
        if self.definition.qualified_limit == FIRST:
            events = first_per_person(events)
        if not self.definition.inclusion_rules:
            return events
        return self._keep(events)

    @cached_property
    def rule_counts(self) -> DataFrame:
        """Qualified events plus ``_n<k>`` counts for every inclusion-rule criterion."""
        criteria = [c for rule in self.definition.inclusion_rules for c in rule.group.criteria]
        if not criteria:
            return self.qualified_events
        return criteria_counts(self.qualified_events, criteria, self.cdm.table, self.codesets,
                               key_cols=EVENT_KEY, bin_days=self.bin_days, index_dates=self.entry_dates)

    def rule_passes(self):
        """One boolean column per inclusion rule."""
        passes, offset = [], 0
        for rule in self.definition.inclusion_rules:
            passes.append(group_pass(rule.group, offset))
            offset += len(rule.group.criteria)
        return passes

    @cached_property
    def masked_events(self) -> DataFrame:
        """Qualified events with ``inclusion_mask`` and one ``rule_<i>`` flag per rule."""
        passes = self.rule_passes()
        out = inclusion_mask(self.rule_counts, passes)
        for i, p in enumerate(passes):
            out = out.withColumn(f"rule_{i}", p)
        return out.select(*self.qualified_events.columns, "inclusion_mask",
                          *[f"rule_{i}" for i in range(len(passes))])

    @cached_property
    def included_events(self) -> DataFrame:
        kept = inclusion_filter(self.masked_events, len(self.definition.inclusion_rules))
        kept = kept.select(*self.qualified_events.columns)
        if self.definition.expression_limit == FIRST:
            kept = first_per_person(kept)
        return kept

    def ended_events(self, exit: str | EndOfUse) -> DataFrame:
        """The included events as ``(person_id, start_date, cohort_end_date)``: the earlier of the observation
        period's end and the date that ``exit`` gives, if that lies on or after the start."""
        events = self.included_events
        if isinstance(exit, EndOfUse):
            used = domain_events(self.cdm.table(DOMAINS["drug"].table), "drug", self.codesets, [exit.codeset_id])
            used = used.select("person_id", "start_date", F.greatest("start_date", "end_date").alias("end_date"))
            eras = era_collapse(used, ["person_id"], exit.gap_days)
            events, other = earliest_end(events, eras.select("person_id", F.col("era_end").alias("end_date"))), F.col("next_end")
        elif exit == EXIT_AT_EVENT_END:
            other = F.when(F.col("end_date") >= F.col("start_date"), F.col("end_date"))
        else:
            other = F.lit(None).cast("date")
        return events.select("person_id", "start_date", F.least("op_end_date", other).alias("cohort_end_date"))

    @cached_property
    def cohort(self) -> DataFrame:
        """Cohort rows: cohort_definition_id, subject_id, cohort_start_date, cohort_end_date."""
        ended = self.ended_events(self.definition.exit)
        if self.definition.one_row_per_person():
            eras = ended.select("person_id", F.col("start_date").alias("era_start"),
                                F.col("cohort_end_date").alias("era_end"))
        else:
            eras = era_collapse(ended, ["person_id"], self.definition.era_pad_days,
                                start_col="start_date", end_col="cohort_end_date")
        return eras.select(
            F.lit(self.definition.cohort_definition_id).cast("int").alias("cohort_definition_id"),
            F.col("person_id").cast("long").alias("subject_id"),
            F.col("era_start").alias("cohort_start_date"),
            F.col("era_end").alias("cohort_end_date"),
        )


class CohortFamily:
    """Builds for several definitions over one CDM, sharing what they can.

    Code sets are resolved once for all definitions. Definitions that take all entry events of
    the same domain, code set and observation requirements and share their additional
    criteria differ only in the entry date range: their criteria are evaluated once, over the
    union of the ranges, persisted, and each build keeps its own range. For the study's
    cohorts this is one range join over the measurement, observation and condition tables
    instead of three.
    """

    def __init__(self, cdm: Cdm, definitions, codesets: Codesets | None = None, bin_days: int = DEFAULT_BIN_DAYS):
        definitions = tuple(definitions)
        self._owns_codesets = codesets is None
        if codesets is None:
            ids = set()
            for d in definitions:
                ids |= d.codeset_ids()
            codesets = Codesets.materialize(resolve_codesets(cdm, sorted(ids)))
        self.codesets = codesets
        self.builds = {d.cohort_definition_id: CohortBuild(cdm, d, codesets, bin_days) for d in definitions}
        self._shared: list[DataFrame] = []
        self._wide_builds: list[CohortBuild] = []
        groups: dict[tuple, list[CohortDefinition]] = {}
        for d in definitions:
            e = d.entry
            if e.limit == FIRST or d.additional is None or not d.additional.criteria:
                continue
            key = (e.domain, e.codeset_id, e.prior_days, e.post_days, d.additional)
            groups.setdefault(key, []).append(d)
        for members in groups.values():
            if len(members) < 2:
                continue
            starts = [m.entry.start_from for m in members]
            ends = [m.entry.start_to for m in members]
            wide_entry = replace(members[0].entry,
                                 start_from=None if None in starts else min(starts),
                                 start_to=None if None in ends else max(ends))
            wide = CohortBuild(cdm, replace(members[0], entry=wide_entry, inclusion_rules=()), codesets, bin_days)
            counts = wide.additional_counts.persist()
            self._shared.append(counts)
            self._wide_builds.append(wide)
            for m in members:
                self.builds[m.cohort_definition_id].use_shared_counts(counts)

    def __getitem__(self, cohort_definition_id: int) -> CohortBuild:
        return self.builds[cohort_definition_id]

    def release(self) -> None:
        """Drops every persisted stage once the cohorts have been stored."""
        for build in self.builds.values():
            build.release()
        for build in self._wide_builds:
            build.release()
        for df in self._shared:
            df.unpersist()
        self._shared.clear()
        if self._owns_codesets:
            self.codesets.release()


def build_cohort(cdm: Cdm, definition: CohortDefinition, codesets: Codesets | None = None) -> DataFrame:
    """The cohort rows of ``definition`` over ``cdm``."""
    return CohortBuild(cdm, definition, codesets).cohort
