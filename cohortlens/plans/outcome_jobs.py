"""Who was treated: labels by age, gender, earlier records and intensive-care stay.

Each job takes ``(spark, cdm_location)`` and returns a DataFrame. All start from the study's
stored cohort and summary tables, which hold one row per member and cohort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.labels import (
    INTENT, KNOWN_STATUSES, LABELS, NOT_TREATED, TREATED, count_status, status_flag, treatment_label)
from cohortlens.functions.lexicon import CLAUSE_LEXICON, DEFAULT_LEXICON
from cohortlens.operators.concepts import Codesets
from cohortlens.operators.copies import copied_sentences
from cohortlens.operators.eras import era_collapse
from cohortlens.operators.events import DOMAINS, domain_events
from cohortlens.operators.extract import extract_mentions
from cohortlens.operators.mentions import parse_mentions
from cohortlens.operators.notes import cohort_subset
from cohortlens.operators.rates import concept_incidence
from cohortlens.operators.status_model import fit_status_model, predict_status
from cohortlens.operators.survival import cumulative_incidence
from cohortlens.plans import presets
from cohortlens.plans.cohort_builder import resolve_codesets
from cohortlens.plans.study import Study
from cohortlens.sources.cdm import Cdm

INTENSIVE_CARE = 32037
MALE, FEMALE = 8507, 8532
FEATURE_DOMAINS = ("condition", "drug", "procedure", "measurement")
LOOKBACK_DAYS = 365


def _labelled_members(study: Study) -> DataFrame:
    """One row per cohort and member: entry date, label, and age and gender where the person is registered."""
    summaries = study.run(export=False).select("cohort_definition_id", "person_id", "prone_treatment")
    entries = study.cohorts().groupBy(
        "cohort_definition_id", F.col("subject_id").alias("person_id")).agg(F.min("cohort_start_date").alias("entry"))
    persons = study.cdm.table("person").select("person_id", "gender_concept_id", "year_of_birth")
    members = summaries.join(entries, ["cohort_definition_id", "person_id"]).join(persons, "person_id", "left")
    return members.withColumn("age", F.year("entry") - F.col("year_of_birth")).drop("year_of_birth")


def _decade(age: Column) -> Column:
    return (F.floor(age / 10) * 10).cast("long")


def proning_cumulative_incidence(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort, the share of members proned by each day since admission.

    Proning is dated by the first of the member's own notes with a Treated mention. Members are
    followed to the end of their cohort interval, so someone observed for a week doesn't count as
    never proned.
    """
    study = Study(Cdm(spark, location))
    study.write_cohorts()
    study.write_all_notes()
    followed = [
        study.cohort(d).join(study.first_treated(d).withColumnRenamed("person_id", "subject_id"), "subject_id", "left").select(
            "cohort_definition_id", F.datediff("cohort_end_date", "cohort_start_date").alias("last_day"),
            F.datediff("first_treated_note_date", "cohort_start_date").alias("event_day"))
        for d in study.definitions]
    return cumulative_incidence(reduce(DataFrame.unionByName, followed), "cohort_definition_id")


def treatment_incidence_by_age_sex(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort, ten-year age group and gender: members with each label, and their proportion.

    Every stratum with a member has a row for each of the four labels.
    """
    decade = _decade(F.col("age"))
    age_group = F.when(F.col("age") >= 0, F.concat_ws("-", decade, decade + 9)).otherwise("unknown")
    gender = F.when(F.col("gender_concept_id") == MALE, "male").when(
        F.col("gender_concept_id") == FEMALE, "female").otherwise("unknown")
    strata = _labelled_members(Study(Cdm(spark, location))).groupBy(
        "cohort_definition_id", age_group.alias("age_group"), gender.alias("gender")).agg(
        F.count("*").alias("stratum_persons"),
        F.array(*(F.struct(F.lit(label).alias("prone_treatment"), count_status(F.col("prone_treatment"), label).alias("persons"))
                  for label in LABELS)).alias("labels"))
    return strata.select("*", F.inline("labels")).select(
        "cohort_definition_id", "age_group", "gender", "prone_treatment", "persons", "stratum_persons",
        (F.col("persons") / F.col("stratum_persons")).alias("proportion"))


def _baseline_features(study: Study, members: DataFrame) -> DataFrame:
    """``(cohort_definition_id, person_id, treated, domain, value_id)``, each once: the concepts recorded in the
    year before entry, gender, and age by decade.

    Event tables are read between the earliest and latest dates that can matter for any member, and a
    member's repeated records are reduced to one before anything is counted.
    """
    first, last = members.agg(F.min("entry"), F.max("entry")).first()
    who = ["cohort_definition_id", "person_id", "treated"]

    def recorded(name: str) -> DataFrame:
        domain = DOMAINS[name]
        events = study.cdm.table(domain.table).select(
            "person_id", F.col(domain.concept_col).cast("long").alias("value_id"), F.col(domain.start_col).alias("date"))
        events = events.where(F.col("date").between(F.date_sub(F.lit(first), LOOKBACK_DAYS), F.date_sub(F.lit(last), 1)))
        before_entry = F.col("date").between(F.date_sub("entry", LOOKBACK_DAYS), F.date_sub("entry", 1))
        return events.join(members.select(*who, "entry"), "person_id").where(before_entry).select(
            *who, F.lit(name).alias("domain"), "value_id").distinct()

    def personal(name: str, value: Column) -> DataFrame:
        return members.select(*who, F.lit(name).alias("domain"), value.cast("long").alias("value_id")).where("value_id IS NOT NULL")

    return reduce(DataFrame.union, [*map(recorded, FEATURE_DOMAINS), personal("gender", F.col("gender_concept_id")),
                                    personal("age_group", _decade(F.col("age")))])


def cohort_characteristics(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort and feature: members treated in prone position against the others."""
    study = Study(Cdm(spark, location))
    members = _labelled_members(study).withColumn("treated", F.col("prone_treatment") == TREATED).checkpoint()
    features = _baseline_features(study, members)
    treated, other = F.count_if("treated"), F.count_if(~F.col("treated"))
    counted = features.groupBy("cohort_definition_id", "domain", "value_id").agg(
        treated.alias("treated_persons"), other.alias("other_persons"))
    sizes = members.groupBy("cohort_definition_id").agg(treated.alias("all_treated"), other.alias("all_other"))
    shares = counted.join(sizes, "cohort_definition_id").withColumns({
        "treated_share": F.col("treated_persons") / F.nullif("all_treated", F.lit(0)),
        "other_share": F.col("other_persons") / F.nullif("all_other", F.lit(0))})
    t, o = F.col("treated_share"), F.col("other_share")
    spread = F.sqrt((t * (1 - t) + o * (1 - o)) / 2)
    return shares.select("cohort_definition_id", "domain", "value_id", "treated_persons", "other_persons", "treated_share",
                         "other_share", ((t - o) / F.nullif(spread, F.lit(0.0))).alias("std_diff"))


def prone_propensity(spark: SparkSession, location: str) -> DataFrame:
    """How likely each member of cohort 141 was to be proned, judging by the year before entry.

    A logistic regression on all baseline features with a light penalty (0.005 times the sum of squared
    weights, the constant excepted), so that treated members can be matched with similar others.
    """
    study = Study(Cdm(spark, location), definitions=(presets.HOSPITALISED,))
    members = _labelled_members(study).withColumn("treated", F.col("prone_treatment") == TREATED).checkpoint()
    features = _baseline_features(study, members).groupBy("person_id").agg(
        F.collect_set(F.concat_ws("/", "domain", "value_id")).alias("features")).checkpoint()
    known = max(1, features.select(F.explode("features").alias("f")).distinct().count())
    rows = members.join(features, "person_id", "left").select(
        "person_id", "treated", F.col("treated").cast("double").alias("label"),
        F.coalesce("features", F.array().cast("array<string>")).alias("names")).checkpoint()
    if rows.isEmpty():
        return rows.select("person_id", "treated", F.col("label").alias("propensity"))
    model = Pipeline(stages=[
        CountVectorizer(inputCol="names", outputCol="features", vocabSize=known, binary=True),
        LogisticRegression(regParam=0.01, standardization=False, tol=1e-12, maxIter=2_000),
    ]).fit(rows)
    return model.transform(rows).select("person_id", "treated", F.get(vector_to_array("probability"), F.lit(1)).alias("propensity"))


PATHWAY_DAYS = 30


def care_pathways(spark: SparkSession, location: str) -> DataFrame:
    """In which order cohort 141's members first received the study drug, an airway procedure, intensive care
    and prone positioning in the 30 days after admission, with the number of members of each order."""
    study = Study(Cdm(spark, location), definitions=(presets.HOSPITALISED,))
    cohort = study.write_cohort(presets.HOSPITALISED)
    study.write_notes(presets.HOSPITALISED)
    codesets = Codesets.materialize(resolve_codesets(study.cdm, [presets.STUDY_DRUG, presets.AIRWAY_PROCEDURE]))

    def dated(name: str, rows: DataFrame, date: str) -> DataFrame:
        return rows.select(F.col("person_id").alias("subject_id"), F.lit(name).alias("step"), F.col(date).alias("date"))

    def events(name: str, domain: str, codeset_id: int) -> DataFrame:
        return dated(name, domain_events(study.cdm.table(DOMAINS[domain].table), domain, codesets, [codeset_id]), "start_date")

    steps = reduce(DataFrame.union, [
        events("drug", "drug", presets.STUDY_DRUG), events("airway", "procedure", presets.AIRWAY_PROCEDURE),
        dated("icu", study.cdm.table("visit_detail").where(F.col("visit_detail_concept_id") == INTENSIVE_CARE), "visit_detail_start_date"),
        dated("prone", study.first_treated(presets.HOSPITALISED), "first_treated_note_date")])
    until = F.least(F.date_add("cohort_start_date", PATHWAY_DAYS), "cohort_end_date")
    first = cohort.join(steps, "subject_id").where(F.col("date").between(F.col("cohort_start_date"), until)).groupBy(
        "subject_id", "step").agg(F.min("date").alias("date"))
    # A member has at most four steps, so the lists stay short.
    same_day = first.groupBy("subject_id", "date").agg(F.array_join(F.sort_array(F.collect_list("step")), "+").alias("steps"))
    ordered = F.sort_array(F.collect_list(F.struct("date", "steps")))
    pathways = same_day.groupBy("subject_id").agg(F.array_join(ordered.getField("steps"), " > ").alias("pathway"))
    counted = cohort.select("subject_id").distinct().join(pathways, "subject_id", "left").groupBy(
        F.coalesce("pathway", F.lit("none")).alias("pathway")).agg(F.count("*").alias("persons"))
    total = F.sum("persons").over(Window.partitionBy())
    return counted.select("pathway", "persons", (F.col("persons") / total).alias("share"))


def icu_stay_proning(spark: SparkSession, location: str) -> DataFrame:
    """Every intensive-care stay of cohort 141's members, labelled by the mentions in notes written during it.

    Unit segments at most a day apart are one stay. Stays of a person never overlap, so a note
    belongs to one stay at most.
    """
    study = Study(Cdm(spark, location), definitions=(presets.HOSPITALISED,))
    cohort = study.write_cohort(presets.HOSPITALISED)
    start, end = F.col("visit_detail_start_date"), F.coalesce("visit_detail_end_date", "visit_detail_start_date")
    segments = study.cdm.table("visit_detail").where(F.col("visit_detail_concept_id") == INTENSIVE_CARE).select(
        "person_id", start.alias("start_date"), end.alias("end_date")).where("end_date >= start_date")
    segments = segments.join(cohort.select(F.col("subject_id").alias("person_id")), "person_id", "left_semi")
    eras = era_collapse(segments, ["person_id"], pad_days=1, count_col="segments").withColumnsRenamed(
        {"era_start": "icu_start", "era_end": "icu_end"})
    stays = cohort_subset(eras, cohort, "icu_start").checkpoint()

    notes = study.cdm.table("note").select("person_id", "note_id", "note_date")
    during = notes.join(stays, "person_id").where(F.col("note_date").between(F.col("icu_start"), F.col("icu_end")))
    counts = {"treated_count": TREATED, "intent_count": INTENT, "not_treated_count": NOT_TREATED}
    status = F.col("prone_status")
    mentioned = study.raw_mentions().join(during, ["person_id", "note_id"]).groupBy("person_id", "icu_start").agg(
        *(count_status(status, value).alias(name) for name, value in counts.items()),
        F.min(F.when(status == TREATED, F.col("note_date"))).alias("first_treated_date"))
    label = treatment_label(*(status_flag(F.col(name)) for name in counts))
    return stays.join(mentioned, ["person_id", "icu_start"], "left").select(
        "person_id", "icu_start", "icu_end", "segments", *counts, label.alias("prone_treatment"), "first_treated_date")


def mention_status_model(spark: SparkSession, location: str) -> DataFrame:
    """Positioning mentions in notes without tool output, with the status that the tool would most likely give.

    The tool's own sentences and statuses are the training data. Returns note_id, person_id,
    sentence_index, anchored_sentence, prone_status and the probability of that status.
    """
    cdm = Cdm(spark, location)
    tool = parse_mentions(cdm.table("nlp_mention"))
    unseen = cdm.table("note").join(tool.select("person_id", "note_id"), ["person_id", "note_id"], "left_anti")
    sentences = extract_mentions(unseen).where("match_index = 0").select(
        "note_id", "person_id", "sentence_index", "anchored_sentence")
    return predict_status(fit_status_model(tool), sentences)


def condition_incidence(spark: SparkSession, location: str) -> DataFrame:
    """New cases of every condition concept per 1,000 person-years, among persons observed for a year before."""
    cdm = Cdm(spark, location)
    diagnoses = cdm.table("condition_occurrence").select(
        "person_id", F.col("condition_concept_id").alias("concept_id"), F.col("condition_start_date").alias("start_date"))
    rates = concept_incidence(diagnoses, cdm.table("concept_ancestor"), cdm.table("observation_period"), LOOKBACK_DAYS)
    names = cdm.table("concept").select("concept_id", "concept_name")
    return rates.join(names, "concept_id", "left").select("concept_id", "concept_name", "cases", "person_years", "rate")


def note_copy_forward(spark: SparkSession, location: str) -> DataFrame:
    """How much of each note repeats the person's earlier notes, so that copied mentions aren't taken for treatment."""
    return copied_sentences(Cdm(spark, location).table("note"))


def status_review_validation(spark: SparkSession, location: str) -> DataFrame:
    """The status that reviewers gave each sentence, beside those of both lexicons and of the learned model.

    A reviewer's latest judgement of a sentence counts; the reviewed status is the one with more votes
    than any other. The model is fitted on the tool's output alone.
    """
    cdm = Cdm(spark, location)
    sentences = cdm.table("review_sentence").where("sentence_text IS NOT NULL").select("sentence_id", "sentence_text")
    latest = cdm.table("sentence_judgement").groupBy("sentence_id", "reviewer_id").agg(
        F.max(F.struct("judged_at", "judgement_id", "prone_status")).alias("last"))
    status = F.element_at(F.create_map(*(F.lit(x) for s in KNOWN_STATUSES for x in (s.lower(), s))), F.lower(F.trim("last.prone_status")))
    votes = latest.select("sentence_id", status.alias("status")).where("status IS NOT NULL").groupBy("sentence_id", "status").count()
    best = F.sort_array(F.collect_list(F.struct("count", "status")), asc=False)
    reviewed = votes.groupBy("sentence_id").agg(F.sum("count").alias("votes"), best.alias("best")).select(
        "sentence_id", "votes", F.when((F.size("best") == 1) | (F.get("best.count", F.lit(0)) > F.get("best.count", F.lit(1))),
                                       F.get("best.status", F.lit(0))).alias("reviewed_status"))

    bodies = sentences.select(F.col("sentence_id").alias("note_id"), F.lit(0).alias("person_id"), F.col("sentence_text").alias("note_text"))
    out = sentences.join(reviewed, "sentence_id", "left")
    for name, lexicon in (("lexicon_status", DEFAULT_LEXICON), ("clause_status", CLAUSE_LEXICON)):
        rank = F.array_position(F.array(*map(F.lit, (TREATED, INTENT, NOT_TREATED))), F.col("prone_status"))
        found = extract_mentions(bodies, lexicon).groupBy(F.col("note_id").alias("sentence_id")).agg(F.min_by("prone_status", rank).alias(name))
        out = out.join(found, "sentence_id", "left")
    model = fit_status_model(parse_mentions(cdm.table("nlp_mention")))
    judged = predict_status(model, sentences.withColumnRenamed("sentence_text", "anchored_sentence"))
    out = out.join(judged.select("sentence_id", F.col("prone_status").alias("model_status")), "sentence_id")
    other = F.lit("Other")
    return out.select("sentence_id", F.coalesce("votes", F.lit(0)).alias("votes"), "reviewed_status",
                      F.coalesce("lexicon_status", other).alias("lexicon_status"), F.coalesce("clause_status", other).alias("clause_status"),
                      "model_status")
