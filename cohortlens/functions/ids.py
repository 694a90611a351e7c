"""Note file names and inclusion-rule bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A note file is named "<person_id>_<note_id>.txt". Names written by hand or by other tools
# may carry blanks before either number; anything else is malformed.
DOC_ID_PATTERN = r"^\s*(\d+)_\s*(\d+)\.txt$"


def doc_file_name(person_id: Column, note_id: Column) -> Column:
    """Plain decimal ids, an underscore and ".txt"."""
    return F.concat(person_id.cast("string"), F.lit("_"), note_id.cast("string"), F.lit(".txt"))


def doc_id_parts(doc_id: Column) -> tuple[Column, Column]:
    """(person_id, note_id) parsed from a file name; both NULL unless the name is well formed.

    A number that overflows a long makes the whole name malformed.
    """
    person = F.regexp_extract(doc_id, DOC_ID_PATTERN, 1).try_cast("long")
    note = F.regexp_extract(doc_id, DOC_ID_PATTERN, 2).try_cast("long")
    ok = doc_id.rlike(DOC_ID_PATTERN) & person.isNotNull() & note.isNotNull()
    return F.when(ok, person), F.when(ok, note)


def doc_id_valid(doc_id: Column) -> Column:
    person, _ = doc_id_parts(doc_id)
    return person.isNotNull()


def rule_bit(rule_id: int) -> Column:
    """2^rule_id as a long; rule ids stop at 62 so the mask never changes sign."""
    if not 0 <= rule_id <= 62:
        raise ValueError("inclusion rules are numbered 0 to 62")
    return F.shiftleft(F.lit(1).cast("long"), rule_id)


def full_mask(rule_count: int) -> int:
    return (1 << rule_count) - 1
