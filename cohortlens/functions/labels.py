"""Treatment statuses of a mention and the one label each patient gets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mention statuses written by the annotation tool and by the lexicon extractor, and the
# label for a patient without any usable mention. Matching is exact and case-sensitive.
TREATED = "Treated"
INTENT = "Intent"
NOT_TREATED = "NotTreated"
OTHER = "Other"
NO_DOCUMENTATION = "NoDocumentation"

KNOWN_STATUSES = (TREATED, INTENT, NOT_TREATED, OTHER)
COUNTED_STATUSES = (TREATED, NOT_TREATED, INTENT)
LABELS = (TREATED, INTENT, NOT_TREATED, NO_DOCUMENTATION)


def status_is(status: Column, value: str) -> Column:
    """Whole-string, case-sensitive equality; NULL never matches."""
    return F.coalesce(status == F.lit(value), F.lit(False))


def count_status(status: Column, value: str) -> Column:
    """Aggregate: rows whose status is exactly ``value``."""
    return F.count_if(status_is(status, value))


def status_flag(count: Column) -> Column:
    """1 when the count is at least one, else 0 (also for a NULL count)."""
    return F.when(count >= 1, F.lit(1)).otherwise(F.lit(0))


def treatment_label(treated: Column, intent: Column, not_treated: Column) -> Column:
    """First that applies: Treated, Intent, NotTreated, else NoDocumentation."""
    return (
        F.when(treated == 1, F.lit(TREATED))
        .when(intent == 1, F.lit(INTENT))
        .when(not_treated == 1, F.lit(NOT_TREATED))
        .otherwise(F.lit(NO_DOCUMENTATION))
    )
