"""Small document tables for the corpus operators' tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """A documents table; texts are numbered from 0, or are (id, text) pairs."""
    rows = [(t if isinstance(t, tuple) else (i, t)) for i, t in enumerate(texts)]
    lang = columns.get("lang", ["en"] * len(rows))
    source = columns.get("source", ["a"] * len(rows))
    return spark.createDataFrame([(i, t, lang[n], source[n], None if t is None else len(t))
                                  for n, (i, t) in enumerate(rows)], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and blank texts, repeated rows and ids."""
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, " \n\t ", None, "b", 4),
            (3, long, "en", None, len(long)), (3, "another text", "en", "a", 12), (None, long, "fr", "a", None),
            (4, "x", "de", "a", 1), (5, "été 漢字 😀 ñ", "fr", "b", 10)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed: int, n: int, words: int = 8, vocabulary: int = 200) -> list[str]:
    """Invented lines of numbered words."""
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words)) for _ in range(n)]
