"""Removing lines that follow a template recurring across documents, with Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import unique_folder

LEADING_TOKENS = 3
FIELDS = 5
TEMPLATE_WORDS = 7  # words without digits that stay the same whichever field varies; fewer prove no template


def _tokens(line: Column) -> Column:
    """White-space tokens of a line."""
    return F.split(F.trim(line), r"\s+")


def _may_vary(line: Column, count: Column) -> Column:
    """Whether a line of ``count`` tokens has words enough to know a template by, even without its longest field."""
    numbers = F.regexp_count(line, F.lit(r"[0-9]\S*"))
    return count - numbers - F.ceil((count - LEADING_TOKENS) / FIELDS) >= TEMPLATE_WORDS


def _fields(tokens: Column, count: Column) -> Column:
    """Hashes of up to ``FIELDS`` equal runs of the tokens after the leading ones; null where a run is empty."""
    rest = F.greatest(count - LEADING_TOKENS, F.lit(0))

    def field(i: int) -> Column:
        start, end = F.floor(rest * i / FIELDS), F.floor(rest * (i + 1) / FIELDS)
        run = F.slice(tokens, (start + LEADING_TOKENS + 1).cast("int"), (end - start).cast("int"))
        return F.when(end > start, F.hash(run))

    return F.array(*(field(i) for i in range(FIELDS)))


def recurring_lines(docs: DataFrame, min_docs: int, min_tokens: int) -> DataFrame:
    """``(doc, line)`` of every line to drop: ``doc`` names the row, ``line`` counts from 0.

    The template tree has a fixed depth: token count, then the leading tokens, digit runs made
    equal. Only leaves that ``min_docs`` documents reach are looked at further. There a field (a run
    of tokens at one place) is constant if as many documents share it, and variable otherwise; a
    line follows a template if at most one of its fields is variable. Lines with too few words for
    that, such as short ones and rows of numbers, are leaves of their own, digits included. All
    counts are plain aggregations, so a line in every document is summed before it is shuffled.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")
    lines = docs.select(doc, F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = lines.withColumn("n", F.size(_tokens(F.col("words")))).where(F.col("n") >= min_tokens)
    varies = _may_vary(F.col("words"), F.col("n"))
    equal = F.when(varies, F.regexp_replace("words", "[0-9]+", "0")).otherwise(F.col("words"))
    lines = lines.select("doc", "line", "n", varies.alias("varies"), _tokens(equal).alias("tokens"))
    leading = F.when(F.col("varies"), F.slice("tokens", 1, LEADING_TOKENS)).otherwise(F.col("tokens"))
    fields = F.when(F.col("varies"), _fields(F.col("tokens"), F.col("n"))).otherwise(F.array(F.lit(None).cast("int")))
    lines = lines.select("doc", "line", F.xxhash64("n", "varies", leading).alias("leaf"), fields.alias("fields")).checkpoint()

    spark, folder = docs.sparkSession, unique_folder(docs.sparkSession, "line-templates")

    def written(found: DataFrame, name: str) -> DataFrame:
        """Gives Spark the size of a table: while it is small, it goes to the lines and a common line stays spread."""
        found.write.parquet(f"{folder}/{name}")
        return spark.read.schema(found.schema).parquet(f"{folder}/{name}")

    def shared(rows: DataFrame, *keys: str) -> DataFrame:
        found = rows.select("doc", *keys).distinct().groupBy(*keys).count().where(F.col("count") >= min_docs).drop("count")
        return written(found, keys[-1])

    reached = lines.join(shared(lines, "leaf"), "leaf")
    fields = reached.select("doc", "line", "leaf", F.posexplode("fields").alias("place", "field"))
    constant = shared(fields.where("field is not null"), "leaf", "place", "field").withColumn("constant", F.lit(True))
    marked = fields.join(constant, ["leaf", "place", "field"], "left")
    # Sets, as the lines of repeated rows are the same lines.
    variable = F.size(F.collect_set(F.when(F.col("field").isNotNull() & F.col("constant").isNull(), F.col("place"))))
    template = F.sort_array(F.collect_set(F.when(F.col("constant"), F.struct("place", "field"))))
    followers = marked.groupBy("doc", "line", "leaf").agg(variable.alias("variable"), template.alias("constants")).where(
        "variable <= 1").select("doc", "line", F.xxhash64("leaf", "constants").alias("template")).checkpoint()
    per_doc = followers.groupBy("template", "doc").agg(F.min("line").alias("line"))
    first = per_doc.groupBy("template").agg(F.count("*").alias("docs"), F.min(F.struct("doc", "line")).alias("first"))
    return followers.join(written(first.where(F.col("docs") >= min_docs), "first"), "template").where(
        F.struct("doc", "line") != F.col("first")).select("doc", "line")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, min_tokens: int = 3) -> DataFrame:
    """``docs`` with recurring lines cut from ``text`` and their number in ``lines_dropped``.

    A line is dropped if its template occurs in at least ``min_docs`` documents, except for the
    template's first occurrence (smallest doc_id, then line), so nothing leaves the corpus
    altogether. Short lines and rows of numbers must match in full. Lines under ``min_tokens`` words
    are kept, since such lines recur by chance. A text that repeated others entirely becomes empty.
    Null and empty texts stay as they are, and so do all other columns, except that a column
    ``lines_dropped`` is replaced. Rows with equal doc_id and text count as one document and are
    treated alike.
    """
    dropped = recurring_lines(docs, min_docs, min_tokens).groupBy("doc").agg(F.collect_set("line").alias("dropped"))
    key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")
    rows = docs.select(F.struct("*").alias("row"), key).join(dropped, "doc", "left")
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    changed = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(text)
    return rows.select(F.col("row").withField("text", changed).withField(
        "lines_dropped", F.coalesce(F.size("dropped"), F.lit(0))).alias("row")).select("row.*")
