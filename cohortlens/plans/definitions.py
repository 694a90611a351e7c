"""Cohort definitions as frozen dataclasses.

A definition says which events enter (domain, code set, date range, required observation
before and after, limit), which criteria must also hold around the entry event, which
inclusion rules are counted and applied, how the cohort ends, and how close intervals merge.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from cohortlens.operators.windows import CriteriaGroup, Criterion

FIRST = "first"
ALL = "all"

EXIT_AT_PERIOD_END = "observation_period_end"
EXIT_AT_EVENT_END = "event_end"


@dataclass(frozen=True)
class EndOfUse:
    """Leave when the exposures to a drug code set stop: no new one starts within ``gap_days`` of the latest end."""

    codeset_id: int
    gap_days: int = 90


@dataclass(frozen=True)
class EntryCriteria:
    """Entry events: ``domain`` rows in ``codeset_id`` starting in [start_from, start_to]."""

    domain: str
    codeset_id: int
    start_from: str | None = None
    start_to: str | None = None
    prior_days: int = 0
    post_days: int = 0
    limit: str = ALL


@dataclass(frozen=True)
class InclusionRule:
    name: str
    group: CriteriaGroup


@dataclass(frozen=True)
class CohortDefinition:
    cohort_definition_id: int
    name: str
    entry: EntryCriteria
    additional: CriteriaGroup | None = None
    qualified_limit: str = FIRST
    inclusion_rules: tuple[InclusionRule, ...] = field(default_factory=tuple)
    expression_limit: str = FIRST
    # Members leave at this date if it lies on or after their entry, and always with their observation period.
    exit: str | EndOfUse = EXIT_AT_PERIOD_END
    era_pad_days: int = 0

    def __post_init__(self):
        if len(self.inclusion_rules) > 62:
            raise ValueError("at most 62 inclusion rules fit in the rule mask")
        if not isinstance(self.exit, EndOfUse) and self.exit not in (EXIT_AT_PERIOD_END, EXIT_AT_EVENT_END):
            raise ValueError(f"unsupported cohort exit {self.exit!r}")
        for limit in (self.entry.limit, self.qualified_limit, self.expression_limit):
            if limit not in (FIRST, ALL):
                raise ValueError(f"unknown limit {limit!r}")

    def criteria(self) -> list[Criterion]:
        out = list(self.additional.criteria) if self.additional else []
        for rule in self.inclusion_rules:
            out.extend(rule.group.criteria)
        return out

    def codeset_ids(self) -> set[int]:
        used = {self.exit.codeset_id} if isinstance(self.exit, EndOfUse) else set()
        return {self.entry.codeset_id} | {c.codeset_id for c in self.criteria()} | used

    def one_row_per_person(self) -> bool:
        """A ``first`` limit after the rules leaves one row per person, so eras need no merge."""
        return FIRST in (self.entry.limit, self.qualified_limit, self.expression_limit)
