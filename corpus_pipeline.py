"""Preparing a corpus for training, from raw documents to tokens.

``STAGES`` lists the steps in order. Each takes the documents that the step
before kept and returns those that it keeps itself, as a table with the same
columns; the last adds the tokens. ``run`` writes each step's result to the
session's shared folder and goes on from there, so that a lost machine costs
one step's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm import line_runs, mixing, quality, simhash, tokens
from lapak.session import written
from lapak.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are too short, repetitive or likely bad."""
    return quality.good_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut later copies of runs of three lines or 50 words or more. Documents of
    which nothing is left were copies as a whole, and go."""
    cut = line_runs.drop_repeated_runs(docs)
    gone = (F.col("n_removed") > 0) & (F.length(F.regexp_replace("text", r"\s+", "")) == 0)
    left = cut.where(~gone).withColumn("n_chars", F.when(
        F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents of small sources, up to twice as often as those of the largest."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each document's tokens and the text that they decode to."""
    return tokens.encode(docs).withColumn("decoded", tokens.decode(F.col("ids")))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take ``<tables>/documents.parquet`` through all stages."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
