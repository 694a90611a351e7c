"""Time-windowed criteria: which events of a person fall in a window around an index event.

A criterion names a domain, a code set, optional result values and one or more day windows.
``criteria_counts`` evaluates any number of criteria against an index table with one range
join, planned for skew:

1. Candidate events are cut to the columns the windows need and pre-aggregated to
   ``(criterion, person, start, end) -> rows``. Map-side partial aggregation collapses repeated
   rows and very active persons before the shuffle; a person keeps at most one row per date.
2. Dates are cut into buckets of ``bin_days`` days. Each candidate sits in the one bucket of
   its tested date; each index event is exploded over the buckets its window covers. The join
   key is ``(person, criterion, bucket)``, so one person with a third of all rows still spreads
   over many keys and tasks, and the exact window test runs as a residual on few pairs.
3. Matched rows are summed per index event and criterion in one aggregation.

Every window is also clipped to the index event's observation period: a candidate's start
must lie within it, so a person with a short history can pass a look-back rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.concepts import Codesets
from cohortlens.operators.events import DOMAINS, Domain, codeset_filter, in_ids, select_codesets, tag_codesets

# Width of the date buckets of the range join. Windows of a few weeks touch two or three
# buckets; a one-year look-back touches about thirteen.
DEFAULT_BIN_DAYS = 30


@dataclass(frozen=True)
class Window:
    """Candidate date within [index date + lo, index date + hi], both inclusive.

    A ``None`` bound stands for the edge of the index event's observation period.
    ``index_date`` picks the index event's start or end as the anchor; ``event_date`` picks
    which date of the candidate event is tested.
    """

    lo: int | None
    hi: int | None
    index_date: str = "start"
    event_date: str = "start"


@dataclass(frozen=True)
class Occurrence:
    """How many matching rows a criterion needs: at least, exactly or at most ``count``."""

    op: str = "at_least"
    count: int = 1

    def test(self, n: Column) -> Column:
        if self.op == "at_least":
            return n >= self.count
        if self.op == "exactly":
            return n == self.count
        if self.op == "at_most":
            return n <= self.count
        raise ValueError(self.op)


AT_LEAST_ONE = Occurrence("at_least", 1)
NONE_AT_ALL = Occurrence("exactly", 0)


@dataclass(frozen=True)
class Criterion:
    """Events of ``domain`` in code set ``codeset_id``, optionally with a listed result value,
    inside every one of ``windows``, occurring as ``occurrence`` demands."""

    domain: str
    codeset_id: int
    windows: tuple[Window, ...]
    value_concepts: tuple[int, ...] = ()
    occurrence: Occurrence = AT_LEAST_ONE
    name: str = ""


@dataclass(frozen=True)
class CriteriaGroup:
    """Criteria combined with ``any`` or ``all``."""

    kind: str
    criteria: tuple[Criterion, ...] = field(default_factory=tuple)


# Index tables carry these columns besides their key.
INDEX_COLUMNS = ("person_id", "start_date", "end_date", "op_start_date", "op_end_date")


def _bucket(date: Column, bin_days: int) -> Column:
    return F.floor(F.unix_date(date) / F.lit(bin_days)).cast("int")


def _all_known(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def _date_range(windows: Sequence[Window], event_date: str, clip_to_period: bool) -> tuple[Column, Column] | None:
    """The [lo, hi] range the candidate's ``event_date`` must fall in, per index row.

    NULL when an anchor date is NULL (a visit without an end matches nothing through an
    end-anchored window).
    """
    los: list[Column] = []
    his: list[Column] = []
    if clip_to_period:
        los.append(F.col("op_start_date"))
        his.append(F.col("op_end_date"))
    for w in windows:
        if w.event_date != event_date:
            continue
        anchor = F.col("start_date" if w.index_date == "start" else "end_date")
        los.append(F.col("op_start_date") if w.lo is None else F.date_add(anchor, int(w.lo)))
        his.append(F.col("op_end_date") if w.hi is None else F.date_add(anchor, int(w.hi)))
    if not los:
        return None
    lo = los[0] if len(los) == 1 else F.greatest(*los)
    hi = his[0] if len(his) == 1 else F.least(*his)
    # greatest/least skip NULLs; a NULL anchor must void the range instead.
    return F.when(_all_known(los), lo), F.when(_all_known(his), hi)


def _binned_on(c: Criterion) -> str:
    has_start = any(w.event_date == "start" for w in c.windows)
    has_end = any(w.event_date == "end" for w in c.windows)
    return "end" if (has_end and not has_start) else "start"


IndexDates = tuple[str | None, str | None]
OPEN_DATES: IndexDates = (None, None)


def _within_reach(rows: DataFrame, domain: Domain, criteria: Sequence[Criterion], index_dates: IndexDates) -> DataFrame:
    """``rows`` that can match any of the criteria, given the first and last start of the index events.

    Constant date bounds are pushed into the table scan, which then skips most files of a long
    history. Only windows around an index event's start give bounds, on the candidate's start or on
    an end that always is the day after; where a criterion is open, so is the scan.
    """

    def bound(first: bool) -> date | None:
        day = index_dates[0 if first else 1]
        reach = []
        for c in criteria:
            days = [edge - (w.event_date == "end") for w in c.windows
                    if w.index_date == "start" and (w.event_date == "start" or domain.end_rule == "next_day")
                    and (edge := w.lo if first else w.hi) is not None]
            if day is None or not days:
                return None
            reach.append(max(days) if first else min(days))
        return date.fromisoformat(day) + timedelta(days=min(reach) if first else max(reach))

    earliest, latest = bound(True), bound(False)
    if earliest is not None:
        rows = rows.where(F.col(domain.start_col) >= F.lit(earliest))
    if latest is not None:
        rows = rows.where(F.col(domain.start_col) <= F.lit(latest))
    return rows


def candidate_events(
    table: Callable[[str], DataFrame],
    codesets: DataFrame,
    c: Criterion,
    payload: Sequence[str] = (),
    index_dates: IndexDates = OPEN_DATES,
) -> DataFrame:
    """Rows of the criterion's domain in its code set, with ``_s`` and ``_e`` dates."""
    d = DOMAINS[c.domain]
    rows = _within_reach(table(d.table), d, [c], index_dates)
    rows = codeset_filter(rows, d.concept_col, codesets, [c.codeset_id])
    if c.value_concepts:
        rows = rows.where(in_ids(d.value_col, c.value_concepts))
    uses_end = any(w.event_date == "end" for w in c.windows)
    end = d.end_date(rows) if uses_end else F.lit(None).cast("date")
    return rows.select(
        F.col("person_id").cast("long").alias("person_id"),
        F.col(d.start_col).alias("_s"),
        end.alias("_e"),
        *payload,
    )


def tagged_candidates(
    table: Callable[[str], DataFrame],
    codesets: DataFrame | Codesets,
    criteria: Sequence[Criterion],
    index_dates: IndexDates = OPEN_DATES,
) -> DataFrame:
    """Candidate rows of every criterion, tagged ``_crit`` = the criterion's position.

    Each domain table is scanned once for all criteria on it: a row is kept when it passes any
    criterion's code-set and value test and is repeated once per criterion it passes. Code sets
    held as literal lists are tested in the scan; others are tagged with their criteria and joined.
    """
    literal = isinstance(codesets, Codesets) and codesets.literals is not None
    by_domain: dict[str, list[tuple[int, Criterion]]] = {}
    for k, c in enumerate(criteria):
        by_domain.setdefault(c.domain, []).append((k, c))
    parts = []
    for domain, items in by_domain.items():
        d = DOMAINS[domain]
        rows = _within_reach(table(d.table), d, [c for _, c in items], index_dates)
        values = {k: in_ids(d.value_col, c.value_concepts) for k, c in items if c.value_concepts}
        if literal:
            tests = {k: in_ids(d.concept_col, codesets.ids(c.codeset_id)) for k, c in items}
            rows = tag_codesets(rows, {k: test & values[k] if k in values else test for k, test in tests.items()}, "_crit")
        else:
            sets = tag_codesets(select_codesets(codesets, [c.codeset_id for _, c in items]),
                                {k: F.col("codeset_id") == c.codeset_id for k, c in items}, "_crit")
            sets = sets.select(F.col("concept_id").alias("_concept"), "_crit")
            rows = rows.join(sets, F.col(d.concept_col) == F.col("_concept"))
            for k, test in values.items():
                rows = rows.where((F.col("_crit") != k) | test)
        end_users = [k for k, c in items if any(w.event_date == "end" for w in c.windows)]
        end = F.when(F.col("_crit").isin(end_users), d.end_date(rows)) if end_users else F.lit(None)
        parts.append(rows.select(
            F.col("person_id").cast("long").alias("person_id"),
            F.col(d.start_col).alias("_s"),
            end.cast("date").alias("_e"),
            F.col("_crit"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _index_ranges(index: DataFrame, key_cols: Sequence[str], criteria: Sequence[Criterion], bin_days: int) -> DataFrame:
    """Index rows exploded to one row per (criterion, bucket) their windows cover."""
    specs = []
    for k, c in enumerate(criteria):
        s_range = _date_range(c.windows, "start", clip_to_period=True)
        e_range = _date_range(c.windows, "end", clip_to_period=False)
        b_range = e_range if _binned_on(c) == "end" else s_range
        specs.append(F.struct(
            F.lit(k).alias("_crit"),
            s_range[0].alias("_slo"), s_range[1].alias("_shi"),
            (e_range[0] if e_range else F.lit(None).cast("date")).alias("_elo"),
            (e_range[1] if e_range else F.lit(None).cast("date")).alias("_ehi"),
            F.lit(e_range is not None).alias("_has_e"),
            b_range[0].alias("_blo"), b_range[1].alias("_bhi"),
        ))
    keep = list(dict.fromkeys([*key_cols, "person_id"]))
    exploded = index.select(*keep, F.explode(F.array(*specs)).alias("_w"))
    ranged = exploded.select(*keep, "_w.*").where(F.col("_blo") <= F.col("_bhi"))
    buckets = F.sequence(_bucket(F.col("_blo"), bin_days), _bucket(F.col("_bhi"), bin_days))
    return ranged.select(*keep, "_crit", "_slo", "_shi", "_elo", "_ehi", "_has_e",
                         F.explode(buckets).alias("_bin"))


def _event_buckets(events: DataFrame, criteria: Sequence[Criterion], bin_days: int) -> DataFrame:
    bdate = F.col("_s")
    end_binned = [k for k, c in enumerate(criteria) if _binned_on(c) == "end"]
    if end_binned:
        bdate = F.when(F.col("_crit").isin(end_binned), F.col("_e")).otherwise(F.col("_s"))
    return events.withColumn("_bin", _bucket(bdate, bin_days))


def _residual(ix: DataFrame, ev: DataFrame) -> Column:
    start_ok = (ev["_s"] >= ix["_slo"]) & (ev["_s"] <= ix["_shi"])
    end_ok = (~ix["_has_e"]) | ((ev["_e"] >= ix["_elo"]) & (ev["_e"] <= ix["_ehi"]))
    return start_ok & end_ok


def criteria_counts(
    index: DataFrame,
    criteria: Sequence[Criterion],
    table: Callable[[str], DataFrame],
    codesets: DataFrame | Codesets,
    key_cols: Sequence[str] = ("event_id",),
    bin_days: int = DEFAULT_BIN_DAYS,
    index_dates: IndexDates = OPEN_DATES,
) -> DataFrame:
    """The index table plus ``_n0, _n1, ...``: matching event rows per criterion (0 if none).

    ``index`` needs ``person_id``, the date columns of ``INDEX_COLUMNS`` and ``key_cols``,
    which must identify its rows. ``index_dates`` are the first and last start date it can hold,
    where known; they bound what is read of the event tables. Shuffles: candidates on (criterion, person, start, end) for
    the pre-aggregation, both sides of the range join on (person, criterion, bucket), and one
    aggregation on the key that merges the matches with the index rows.
    """
    key_cols = list(key_cols)
    if not criteria:
        return index
    events = tagged_candidates(table, codesets, criteria, index_dates)
    events = events.groupBy("_crit", "person_id", "_s", "_e").agg(F.count(F.lit(1)).alias("_rows"))
    events = _event_buckets(events, criteria, bin_days)

    ix = _index_ranges(index, key_cols, criteria, bin_days)
    joined = ix.join(
        events,
        (ix["person_id"] == events["person_id"]) & (ix["_crit"] == events["_crit"]) & (ix["_bin"] == events["_bin"])
        & _residual(ix, events),
    )
    # Matched rows and the index rows (with zero counts) meet in one aggregation on the key,
    # instead of aggregating the matches and joining them back to the index.
    counts = [f"_n{k}" for k in range(len(criteria))]
    payload = [c for c in index.columns if c not in key_cols]
    matched = joined.select(
        *[ix[c] for c in key_cols],
        *[F.when(ix["_crit"] == k, events["_rows"]).otherwise(F.lit(0)).cast("long").alias(n)
          for k, n in enumerate(counts)],
        *[F.lit(None).cast(index.schema[c].dataType).alias(c) for c in payload],
    )
    zeros = index.select(*key_cols, *[F.lit(0).cast("long").alias(n) for n in counts], *payload)
    merged = zeros.unionByName(matched).groupBy(*key_cols).agg(
        *[F.sum(n).alias(n) for n in counts],
        *[F.first(c, ignorenulls=True).alias(c) for c in payload],
    )
    return merged.select(*index.columns, *counts)


def criteria_passes(criteria: Sequence[Criterion], offset: int = 0) -> list[Column]:
    """Boolean columns: does each criterion's occurrence test hold on its ``_n`` count."""
    return [c.occurrence.test(F.col(f"_n{offset + k}")) for k, c in enumerate(criteria)]


def group_pass(group: CriteriaGroup, offset: int = 0) -> Column:
    passes = criteria_passes(group.criteria, offset)
    if not passes:
        return F.lit(True)
    out = passes[0]
    for p in passes[1:]:
        out = (out | p) if group.kind == "any" else (out & p)
    return out


def window_pairs(
    index: DataFrame,
    criterion: Criterion,
    table: Callable[[str], DataFrame],
    codesets: DataFrame,
    index_cols: Sequence[str],
    event_cols: Sequence[str],
    bin_days: int = DEFAULT_BIN_DAYS,
    index_dates: IndexDates = OPEN_DATES,
) -> DataFrame:
    """Every (index event, candidate row) pair in the criterion's windows, repeats kept.

    ``index_dates`` bounds the scan as in :func:`criteria_counts`. The pairs are the output itself,
    so nothing is pre-aggregated; the bucketed key still keeps a hot person's rows spread over many tasks.
    """
    key_cols = list(index_cols)
    events = candidate_events(table, codesets, criterion, list(event_cols), index_dates).withColumn("_crit", F.lit(0))
    events = _event_buckets(events, [criterion], bin_days)
    ix = _index_ranges(index, key_cols, [criterion], bin_days)
    joined = ix.join(
        events,
        (ix["person_id"] == events["person_id"]) & (ix["_crit"] == events["_crit"]) & (ix["_bin"] == events["_bin"])
        & _residual(ix, events),
    )
    keep = [c for c in key_cols if c != "person_id"]
    return joined.select(ix["person_id"], *[ix[c] for c in keep], *[events[c] for c in event_cols])
