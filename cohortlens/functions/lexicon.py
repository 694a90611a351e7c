"""The trigger-and-cue lexicon for positioning mentions in note text.

Trigger words follow the NegEx idea (Chapman et al., 2001): find the trigger in a sentence,
then let cue words in the same sentence decide its status. ``Lexicon`` holds the patterns;
``DEFAULT_LEXICON`` is the study's replaceable default, which has no clinical validation.
Everything compiles to Spark's own regex functions, evaluated inside the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.labels import INTENT, NOT_TREATED, TREATED

# A sentence: a maximal run of characters other than '.', '!', '?' and newline.
SENTENCE_PATTERN = r"[^.!?\n]+"


def whole_words(words) -> str:
    """A pattern matching any of ``words`` as a whole word."""
    return r"\b(?:" + "|".join(words) + r")\b"


@dataclass(frozen=True)
class Lexicon:
    """Patterns of one extraction lexicon, all applied to lower-cased sentences.

    ``trigger`` has one group, the matched word. ``idioms`` are blanked out before triggers are
    searched (but still count for cues). ``stem`` is a plain substring every trigger contains;
    notes and sentences without it are skipped before any regex runs. Cues count for the whole
    sentence, or only for their own clause where ``clause_break`` says what ends one.
    """

    trigger: str
    stem: str
    idioms: tuple[str, ...] = ()
    negation_cues: tuple[str, ...] = ()
    plan_cues: tuple[str, ...] = ()
    clause_break: str | None = None

    def sentences(self, text: Column) -> Column:
        """The note's sentences in order, as an array (NULL for a NULL text)."""
        return F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)

    def triggers(self, lowered: Column) -> Column:
        """Trigger words of a lower-cased sentence, in order, after blanking the idioms."""
        blanked = lowered
        for idiom in self.idioms:
            blanked = F.regexp_replace(blanked, whole_words([idiom]), " " * len(idiom))
        return F.regexp_extract_all(blanked, F.lit(self.trigger), 1)

    def status(self, lowered: Column) -> Column:
        """NotTreated on a negation cue, else Intent on a plan cue, else Treated."""
        branches = []
        if self.negation_cues:
            branches.append((lowered.rlike(whole_words(self.negation_cues)), NOT_TREATED))
        if self.plan_cues:
            branches.append((lowered.rlike(whole_words(self.plan_cues)), INTENT))
        out = None
        for cond, value in branches:
            out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
        return F.lit(TREATED) if out is None else out.otherwise(F.lit(TREATED))

    def judged_triggers(self, lowered: Column) -> Column:
        """The triggers of a lower-cased sentence in order, as structs of ``term`` and ``status``."""
        def judge(clause: Column) -> Column:
            status = self.status(clause)
            return F.transform(self.triggers(clause), lambda term: F.struct(term.alias("term"), status.alias("status")))

        if self.clause_break is None:
            return judge(lowered)
        return F.flatten(F.transform(F.split(lowered, self.clause_break), judge))

    def mentioned(self, text: Column) -> Column:
        """True when the lower-cased text holds a whole-word trigger (idioms included)."""
        return F.lower(text).rlike(self.trigger)


# The study's lexicon. Triggers: prone, proned, proning. The idiom "prone to" (as in "prone to
# falls") is not a positioning mention. Negation cues make a mention NotTreated; plan cues make
# it Intent when no negation cue is present.
DEFAULT_LEXICON = Lexicon(
    trigger=r"\b(pron(?:e|ed|ing))\b",
    stem="pron",
    idioms=("prone to",),
    negation_cues=("no", "not", "declined", "refused", "unable"),
    plan_cues=("plan", "consider", "will", "recommend"),
)

# The same words, judged by the cues of their own clause: "not intubated but proned" is a treatment.
CLAUSE_LEXICON = replace(DEFAULT_LEXICON, clause_break="[,;:]|" + whole_words(("but", "however", "though", "although", "yet")))


def mentions_positioning(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """True when the lower-cased text holds a whole-word trigger (idioms included)."""
    return lexicon.mentioned(text)
