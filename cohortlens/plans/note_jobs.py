"""Note, mention and summary jobs over a CDM location.

Each job takes ``(spark, cdm_location)`` and returns a DataFrame; jobs that the study
stores write their table first and return what was stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import day_span
from cohortlens.functions.lexicon import CLAUSE_LEXICON
from cohortlens.operators.events import codeset_filter
from cohortlens.operators.extract import extract_mentions
from cohortlens.operators.mentions import mention_counts as count_mentions
from cohortlens.functions.labels import INTENT, NOT_TREATED, TREATED
from cohortlens.operators.mentions import parse_mentions, split_quarantine
from cohortlens.operators.notes import cohort_subset, export_notes
from cohortlens.operators.summary import treatment_incidence as incidence
from cohortlens.operators.summary import treatment_incidence_by_month as incidence_by_month
from cohortlens.operators.summary import treatment_incidence_rate as incidence_rate
from cohortlens.plans import presets
from cohortlens.plans.quality_jobs import event_exact_dedup
from cohortlens.plans.study import Study, StudyTables, default_export_root
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.sinks import table_open, table_replace

STUDY_IDS = tuple(d.cohort_definition_id for d in presets.STUDY_COHORTS)


def _study(spark: SparkSession, location: str, **kwargs) -> Study:
    return Study(Cdm(spark, location), **kwargs)


def _hospitalised_notes(spark: SparkSession, location: str) -> tuple[Study, DataFrame]:
    study = _study(spark, location, definitions=(presets.HOSPITALISED,))
    study.write_cohort(presets.HOSPITALISED)
    return study, study.write_notes(presets.HOSPITALISED)


def cohort_note_subset(spark: SparkSession, location: str) -> DataFrame:
    """Cohort 141's notes written within each member's interval, saved as table note_t1."""
    _, notes = _hospitalised_notes(spark, location)
    return notes


def cohort_subset_measurement(spark: SparkSession, location: str, table: str = "measurement_t1") -> DataFrame:
    """Cohort 141 members' measurements dated within their interval, saved as ``table``."""
    study = _study(spark, location, definitions=(presets.HOSPITALISED,))
    cohort = study.write_cohort(presets.HOSPITALISED)
    subset = cohort_subset(study.cdm.table("measurement"), cohort, "measurement_date")
    return table_replace(subset, table)


def note_file_export(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Writes each of cohort 141's interval notes to ``<person_id>_<note_id>.txt``."""
    _, notes = _hospitalised_notes(spark, location)
    target = folder or os.path.join(default_export_root(spark), "cohort_141")
    return export_notes(notes, target)


def mention_csv_load(spark: SparkSession, location: str, table: str = "nlp_mention_t1") -> DataFrame:
    """The tool's mention rows with ids parsed from the file names, saved as the mention table."""
    parsed = parse_mentions(Cdm(spark, location).table("nlp_mention"))
    return table_replace(parsed, table)


def mention_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per person, all mention rows and those of each counted status, over the whole output."""
    return count_mentions(parse_mentions(Cdm(spark, location).table("nlp_mention")))


def mention_quarantine(spark: SparkSession, location: str, quarantine_table: str = "nlp_mention_quarantine",
                       mention_table: str = "nlp_mention_checked") -> DataFrame:
    """Mention rows that cannot be used, with the reason; usable rows go on to the mention table."""
    cdm = Cdm(spark, location)
    good, bad = split_quarantine(parse_mentions(cdm.table("nlp_mention")), cdm.table("note"))
    table_replace(good, mention_table)
    return table_replace(bad, quarantine_table)


def prone_summary(spark: SparkSession, location: str) -> DataFrame:
    """Every cohort 141 member's flags, counts and label, saved as nlp_summary_t1."""
    study, _ = _hospitalised_notes(spark, location)
    study.load_mentions(presets.HOSPITALISED)
    return study.summarise(presets.HOSPITALISED)


def prone_study_run(spark: SparkSession, location: str) -> DataFrame:
    """The whole study for cohorts 141-143; every member's summary row."""
    return _study(spark, location).run()


def checked_study_run(spark: SparkSession, location: str) -> DataFrame:
    """The whole study on cleaned inputs: measurements without repeated rows and the tool's usable mentions.

    The cleaned tables are stored as measurement_checked and nlp_mention_checked, the unusable
    mentions with their reasons as nlp_mention_quarantine.
    """
    measurements = event_exact_dedup(spark, location, table="measurement_checked")
    mention_quarantine(spark, location, mention_table="nlp_mention_checked")
    cdm = Cdm(spark, location).with_table("measurement", measurements)
    return Study(cdm.with_table("nlp_mention", table_open(spark, "nlp_mention_checked"))).run(export=False)


def prone_mention_extract(spark: SparkSession, location: str) -> DataFrame:
    """Positioning mentions found in every note body with the fixed lexicon."""
    return extract_mentions(Cdm(spark, location).table("note"))


def clause_mention_extract(spark: SparkSession, location: str) -> DataFrame:
    """The same mentions, each judged only by the cues in its own clause ("not intubated but proned")."""
    return extract_mentions(Cdm(spark, location).table("note"), CLAUSE_LEXICON)


def prone_summary_from_extracted(spark: SparkSession, location: str) -> DataFrame:
    """Study summaries labelled from the lexicon's mentions instead of the tool's output."""
    study = _study(spark, location, tables=StudyTables(cohort="cohort_extracted"))
    for d in study.definitions:
        study.write_cohort(d)
    study.release()
    return study.summaries_from_extracted()


def time_to_proning(spark: SparkSession, location: str) -> DataFrame:
    """Per member of cohort 141 with a Treated mention in their own notes: days from admission
    (cohort start) to the earliest such note."""
    study, _ = _hospitalised_notes(spark, location)
    first = study.first_treated(presets.HOSPITALISED)
    cohort = study.cohort(presets.HOSPITALISED).select(
        F.col("subject_id").alias("person_id"), "cohort_start_date")
    return cohort.join(first, "person_id").select(
        "person_id", "cohort_start_date", "first_treated_note_date",
        F.datediff("first_treated_note_date", "cohort_start_date").cast("int").alias("days_to_proning"))


def prone_mentions_per_visit(spark: SparkSession, location: str) -> DataFrame:
    """Every inpatient stay of cohort 141's members, labelled by the lexicon's mentions in the notes
    linked to that stay.

    Notes are reduced to those of such stays before their bodies are searched, and both notes and
    mentions are counted per stay before they meet it.
    """
    study = _study(spark, location, definitions=(presets.HOSPITALISED,))
    members = study.write_cohort(presets.HOSPITALISED).select(F.col("subject_id").alias("person_id")).distinct()
    visits = codeset_filter(study.cdm.table("visit_occurrence"), "visit_concept_id", study.codesets, [presets.INPATIENT_VISIT])
    key = ["person_id", "visit_occurrence_id"]
    stays = visits.join(members, "person_id", "left_semi").select(*key, "visit_start_date", "visit_end_date")
    notes = study.cdm.table("note").join(stays, key, "left_semi")
    note_counts = notes.groupBy(*key).agg(F.count("*").alias("notes"))
    mentions = extract_mentions(notes).join(notes.select("note_id", "visit_occurrence_id"), "note_id")
    statuses = {"treated_count": TREATED, "intent_count": INTENT, "not_treated_count": NOT_TREATED}
    mention_counts = mentions.groupBy(*key).agg(
        *(F.count_if(F.col("prone_status") == status).alias(name) for name, status in statuses.items()))
    label = F.lit("NoDocumentation")
    for name, status in reversed(statuses.items()):
        label = F.when(F.col(name) >= 1, status).otherwise(label)
    return stays.join(note_counts, key, "left").join(mention_counts, key, "left").select(
        *key, "visit_start_date", "visit_end_date", F.coalesce("notes", F.lit(0)).cast("long").alias("notes"), *statuses,
        label.alias("prone_treatment"))


def mention_status_by_note_type(spark: SparkSession, location: str) -> DataFrame:
    """Per note type: notes, notes with a lexicon mention of positioning, and mentions of each
    status, to show which kinds of notes document proning.

    Mentions are counted per note before the join, so the join carries one narrow row per
    mentioning note; note bodies are read once, by the extractor.
    """
    notes = Cdm(spark, location).table("note")
    per_note = extract_mentions(notes).groupBy("note_id").agg(
        *[F.count_if(F.col("prone_status") == F.lit(s)).alias(n)
          for s, n in ((TREATED, "_t"), (INTENT, "_i"), (NOT_TREATED, "_n"))])
    typed = notes.select("note_id", "note_type_concept_id").join(per_note, "note_id", "left")
    return typed.groupBy("note_type_concept_id").agg(
        F.count(F.lit(1)).alias("notes"),
        F.count("_t").alias("notes_with_mentions"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("treated_mentions"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("long").alias("intent_mentions"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("not_treated_mentions"),
    )


def normalised_sentence(col):
    """A sentence without surrounding blanks or trailing sentence punctuation."""
    return F.regexp_replace(F.regexp_replace(col, r"^\s+", ""), r"[\s.!?]+$", "")


def extract_vs_tool_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Confusion counts between the tool's and the lexicon's statuses on the same sentences.

    Both sides are first counted per (note, sentence, status), so the join meets at most a
    few rows per sentence and multiplies their counts: a sentence repeated many times never
    turns into all its pairs of rows.
    """
    cdm = Cdm(spark, location)
    tool = parse_mentions(cdm.table("nlp_mention")).where(F.col("note_id").isNotNull()).groupBy(
        "note_id",
        normalised_sentence(F.col("anchored_sentence")).alias("_sentence"),
        F.coalesce(F.col("prone_status"), F.lit("<null>")).alias("tool_status"),
    ).agg(F.count(F.lit(1)).alias("_tool_rows"))
    lexicon = extract_mentions(cdm.table("note")).groupBy(
        "note_id",
        normalised_sentence(F.col("anchored_sentence")).alias("_sentence"),
        F.col("prone_status").alias("lexicon_status"),
    ).agg(F.count(F.lit(1)).alias("_lexicon_rows"))
    paired = tool.join(lexicon, ["note_id", "_sentence"], "left")
    pairs = F.col("_tool_rows") * F.coalesce(F.col("_lexicon_rows"), F.lit(1))
    return paired.groupBy(
        "tool_status", F.coalesce(F.col("lexicon_status"), F.lit("<none>")).alias("lexicon_status")
    ).agg(F.sum(pairs).cast("long").alias("pairs"))


def treatment_incidence(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort and label: persons, cohort size and proportion."""
    return incidence(_study(spark, location).run(export=False), STUDY_IDS)


def treatment_incidence_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort, entry month and label: persons, members entering that month, share."""
    study = _study(spark, location)
    summaries = study.run(export=False)
    return incidence_by_month(summaries, study.cohorts())


def treatment_incidence_rate(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort and label: persons per 1,000 person-years of cohort time."""
    study = _study(spark, location)
    summaries = study.run(export=False)
    return incidence_rate(summaries, study.cohorts(), STUDY_IDS)


def _interval_notes(study: Study, definition) -> DataFrame:
    notes = study.cdm.table("note").select("note_id", "person_id", "note_date", "note_text")
    return cohort_subset(notes, study.cohort(definition), "note_date")


def cohort_notes_per_person(spark: SparkSession, location: str) -> DataFrame:
    """Per member of cohort 141: notes in the interval, NULL bodies, characters of the others."""
    study = _study(spark, location, definitions=(presets.HOSPITALISED,))
    cohort = study.write_cohort(presets.HOSPITALISED)
    per_person = _interval_notes(study, presets.HOSPITALISED).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("notes"),
        F.count_if(F.col("note_text").isNull()).alias("null_texts"),
        F.sum(F.length("note_text")).alias("text_chars"),
    )
    members = cohort.select(F.col("subject_id").alias("person_id")).distinct()
    out = members.join(per_person, "person_id", "left")
    return out.select(
        "person_id",
        F.coalesce("notes", F.lit(0)).cast("long").alias("notes"),
        F.coalesce("null_texts", F.lit(0)).cast("long").alias("null_texts"),
        F.coalesce("text_chars", F.lit(0)).cast("long").alias("text_chars"),
    )


def cohort_overview(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort: members, mean days in the cohort, interval notes, members without one."""
    study = _study(spark, location, tables=StudyTables(cohort="cohort_overview"))
    per_cohort = None
    for d in study.definitions:
        cohort = study.write_cohort(d)
        notes = _interval_notes(study, d).groupBy("person_id").agg(F.count(F.lit(1)).alias("_notes"))
        members = cohort.select(
            F.col("subject_id").alias("person_id"),
            day_span(F.col("cohort_start_date"), F.col("cohort_end_date")).alias("_days"),
        )
        joined = members.join(notes, "person_id", "left").select(
            F.lit(d.cohort_definition_id).alias("cohort_definition_id"), "_days", "_notes"
        )
        per_cohort = joined if per_cohort is None else per_cohort.unionByName(joined)
    stats = per_cohort.groupBy("cohort_definition_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("_days").alias("mean_days"),
        F.sum(F.coalesce("_notes", F.lit(0))).alias("notes"),
        F.count_if(F.col("_notes").isNull()).alias("members_without_notes"),
    )
    study.release()
    ids = spark.createDataFrame([(i,) for i in STUDY_IDS], "cohort_definition_id int")
    out = F.broadcast(ids).join(stats, "cohort_definition_id", "left")
    return out.select(
        F.col("cohort_definition_id").cast("int"),
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.col("mean_days").cast("double"),
        F.coalesce("notes", F.lit(0)).cast("long").alias("notes"),
        F.coalesce("members_without_notes", F.lit(0)).cast("long").alias("members_without_notes"),
    )

