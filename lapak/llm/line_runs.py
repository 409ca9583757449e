"""Removal of repeated runs of lines.

Every line with a word gets an id, and every place in a document starts a
suffix of its sequence of ids. The suffixes are named by their first line, then
by their first two, and so on: the name for one line more joins the names of a
place and of the next place. Suffixes with equal names begin with the same
lines; no suffix array is sorted, since only the groups of equal names matter.
A place whose name nobody shares is dropped at once, so each step works on
repeated lines only.

The names end at the number of lines from which any repeated run is removed.
Longer runs are chains of such groups at successive places, and are put
together again from them. Groups of fewer lines count if they hold many words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.joins import splittable_join
from lapak.llm.rows import SPACES, set_aside, text_or_empty
from lapak.session import written

_DOC = ("_id", "_copy")


def _suffixes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """A row for each line with a word: its document, place, line number, id and number of words."""
    body = text_or_empty(text)
    lines = F.filter(
        F.transform(F.split(body, "\n"), lambda line, i: F.when(
            F.trim(line, F.lit(SPACES)) != "", F.struct(
                i.alias("line"), F.xxhash64(line).alias("name"),
                F.size(F.split(F.trim(line, F.lit(SPACES)), r"[ \t-\r]+")).alias("words")))),
        lambda x: x.isNotNull())
    return (docs.select(F.col(key).alias("_id"), F.xxhash64(body).alias("_copy"), F.posexplode(lines).alias("place", "_line"))
            .select(*_DOC, "place", "_line.line", "_line.name", "_line.words"))


def _shared(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose name occurs at more than one place, with the first such place."""
    place = F.struct(F.col("_id").isNull().alias("none"), *_DOC, "place")
    names = (suffixes.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where(F.col("first") != F.col("last")).select("name", "first"))
    return splittable_join(suffixes.drop("first"), names, ["name"])


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_lines: int = 3,
                  min_words: int = 50) -> DataFrame:
    """Maximal runs of at least ``min_lines`` lines or ``min_words`` words that an
    earlier place holds too.

    Lines without a word don't count. "Earlier" goes by key (rows without one
    last), then by place in the text. The result has a row for each run: the
    document (``_id``, and ``_copy``, a hash of its text), and the numbers of
    its first and last line from 0.
    """
    document = Window.partitionBy(*_DOC).orderBy("place")
    here = F.struct(F.col("_id").isNull().alias("none"), *_DOC, "place")

    def later(shared: DataFrame, depth: int) -> DataFrame:
        return shared.where(here > F.col("first")).select(
            *_DOC, "place", "line", "end", (F.col("place") + depth - 1).alias("reach"))

    shared = written(_shared(written(_suffixes(docs, key, text), "line-suffixes")), "line-runs")
    shared = shared.withColumn("end", F.col("line")).withColumn("run_words", F.col("words"))
    found = None
    for depth in range(1, min_lines):
        wordy = later(shared.where(F.col("run_words") >= min_words), depth)
        found = wordy if found is None else found.unionByName(wordy)
        ahead = document.rangeBetween(1, 1)
        longer = (shared.withColumn("_next", F.max("name").over(ahead)).withColumn("end", F.max("end").over(ahead))
                  .withColumn("run_words", F.col("words") + F.max("run_words").over(ahead))
                  .where(F.col("_next").isNotNull()).withColumn("name", F.xxhash64("name", "_next")).drop("_next"))
        shared = written(_shared(written(longer, "line-suffixes")), "line-runs")
    last = later(shared, max(min_lines, 1))
    runs = (last if found is None else found.unionByName(last)).groupBy(*_DOC, "place", "line").agg(
        F.max("end").alias("end"), F.max("reach").alias("reach"))
    # a run goes on where the next interval starts at the next place or before the run's end
    before = document.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.col("place") <= F.greatest(F.max("reach").over(before), F.max("place").over(before) + 1)
    starts = F.when(goes_on, 0).otherwise(1)
    return (runs.withColumn("_starts", starts).withColumn("_chain", F.sum("_starts").over(document))
            .groupBy(*_DOC, "_chain").agg(F.min("line").alias("first_line"), F.max("end").alias("last_line")).drop("_chain"))


def drop_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_lines: int = 3,
                       min_words: int = 50) -> DataFrame:
    """Cut every later copy of a repeated run of lines out of its text.

    A run counts from ``min_lines`` lines or ``min_words`` words on.

    Adds ``n_lines``, ``n_removed`` (lines, before and removed) and leaves the
    rest of each row alone. A null text stays null, with one empty line. Rows
    that repeat another row's key and text count as the same document and get
    the same result. Columns of these names are replaced.
    """
    docs, restored = set_aside(docs.drop("n_lines", "n_removed"), key, text)
    runs = (repeated_runs(docs, key, text, min_lines, min_words).groupBy(*_DOC)
            .agg(F.collect_list(F.struct("first_line", "last_line")).alias("_runs")))
    rows = splittable_join(docs.withColumn("_id", F.col(key)).withColumn("_copy", F.xxhash64(text_or_empty(text))),
                           runs, list(_DOC), "left")
    lines = F.split(text_or_empty(text), "\n")
    kept = F.filter(lines, lambda line, i: ~F.exists(
        F.col("_runs"), lambda r: (r["first_line"] <= i) & (i <= r["last_line"])))
    rows = rows.withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
    return restored(rows.select(
        *[F.when(F.col("_kept").isNull(), F.col(c)).otherwise(F.array_join("_kept", "\n")).alias(c)
          if c == text else F.col(c) for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long").alias("n_removed")))
