"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables)`` and reads ``<tables>/documents.parquet``, or
the table that its docstring names, as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm import (filter_audit, html_text, language, line_runs, mixing, passages, personal_data, quality, simhash, tokens,
                       toxicity)
from lapak.sources.tables import read_table


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Figures and verdict for each document: kept if it is long enough, not
    mostly repetition, and more likely good than not by the rules' votes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, keep_text=False)
    kept = ~F.col("base_failed") & (F.col("quality") >= 0.5)
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "quality")


def repeated_line_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text without later copies of runs of three lines or 50 words or more."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_runs(docs)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus mixed so that no source is repeated more than twice as often
    as another; a row for each time that a document is used."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=2.0).drop("text")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 50 words that a
    document with a smaller id holds too, as a digest."""
    cut = passages.drop_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def _dealt(remainder: int, parts: int) -> Column:
    """True for the documents that the checksum of their id deals to one part."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document. A quarter of the documents is held out: their
    known languages are not learned from, so they can measure the result."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_dealt(2, 4), F.lit(False))
    known = language.learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify("text", known).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.best").alias("lang_pred"), "l.score",
                        F.col("l.lang").isNotNull().alias("clear"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text
    that they decode to."""
    return tokens.round_trip(read_table(spark, tables, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document. A fifth of the documents is held out:
    their labels aren't learned from, so they can measure the result."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(_dealt(0, 5), F.lit(False))
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.learn_toxicity(docs, labels=labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of each web page in ``<tables>/pages.parquet``."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from the documents of each language, at each step of every order of them."""
    counts = filter_audit.failure_counts(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return filter_audit.audit_filters(counts)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Places of personal data in each document: how many of each patterned kind,
    a digest of these, and all of them."""
    found = read_table(spark, tables, "documents").select("doc_id", personal_data.find_personal_data("text").alias("found"))
    patterned = F.filter("found", lambda s: s["kind"].isin(*personal_data.PATTERNED))
    counts = [_number_of(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(_listed(patterned), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), *counts[4:])
