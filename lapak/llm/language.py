"""Language identification by compression.

Each language gets a dictionary of sample texts. A text compresses best with
the dictionary whose words and endings it repeats, so the language is the one
whose dictionary leaves the fewest bytes. Texts are compressed in blocks, each
against the bare dictionary; otherwise a long text would soon be its own best
dictionary and hardly tell languages apart. Only words count: other characters
are taken for a space, and a word that follows itself is taken once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from itertools import groupby

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.rows import few_by_hash, text_or_empty

UNKNOWN = "und"
BLOCK = 2000
_CLOSE = 0.02
_OTHER = re.compile(r"[\W\d_]+")


def plain_words(text: str) -> str:
    """A text's words in lower case with a space between them, without immediate repeats."""
    return " ".join([word for word, _ in groupby(_OTHER.split(text.lower())) if word])


def learn_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", *, texts: int = 60) -> dict[str, bytes]:
    """A dictionary for each language that ``docs`` names.

    It holds up to ``texts`` distinct texts, whole and picked by hash; the driver
    gets no others. Rows without a language or text are left out.
    """
    sample = docs.select(F.col(lang).alias("lang"), F.col(text).alias("sample"), F.xxhash64(text).alias("place")).where(
        "lang is not null and sample <> ''")
    counts = {r["lang"]: r["n"] for r in sample.groupBy("lang").agg(F.countDistinct("place").alias("n")).collect()}
    sample = sample.where(few_by_hash(F.col("lang"), counts, F.col("place"), texts)).distinct()
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "sample"))
    picked = sample.withColumn("n", first).where(F.col("n") <= texts).select("lang", "sample", "n").collect()
    out: dict[str, list[str]] = {}
    for row in sorted(picked, key=lambda r: (r.lang, r.n)):
        out.setdefault(row.lang, []).append(plain_words(row.sample))
    return {name: " ".join(samples).encode() for name, samples in out.items()}


def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False)


class Languages:
    """Compressors with a dictionary for each language: quick ones, and thorough
    ones for texts with which two languages come close."""

    def __init__(self, dictionaries: Mapping[str, bytes], levels: tuple[int, int] = (6, 12)) -> None:
        self.names = sorted(dictionaries)
        self.quick, self.thorough = ([_compressor(dictionaries[name], level) for name in self.names] for level in levels)

    def ranked(self, text: str, compressors: list[zstandard.ZstdCompressor]) -> list[tuple[int, str]]:
        """Bytes that the words of the whole text take with each dictionary, fewest first."""
        text = plain_words(text)
        blocks = [text[i:i + BLOCK].encode("utf-8", "replace") for i in range(0, len(text), BLOCK)]
        return sorted(zip([sum(len(c.compress(b)) for b in blocks) for c in compressors], self.names, strict=True))

    def guess(self, text: str) -> tuple[str, float, float]:
        """The best language, its score and its margin.

        The margin is the share of bytes that the best dictionary saves over
        the second best; the score, from 0 to 1, weighs all languages by how
        close they come. A text without letters, or without any language to
        choose from, is ``und`` with score and margin 0.
        """
        if not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        ranked = self.ranked(text, self.quick)
        if len(ranked) > 1 and ranked[1][0] - ranked[0][0] < _CLOSE * ranked[1][0]:
            ranked = self.ranked(text, self.thorough)
        best = ranked[0][0]
        score = 1 / sum(math.exp((best - size) / (0.01 * best + 1)) for size, _ in ranked)
        return ranked[0][1], score, (ranked[1][0] - best) / ranked[1][0] if len(ranked) > 1 else 1.0


def identify(text: Column | str, dictionaries: Mapping[str, bytes], least_margin: float = 0.01) -> Column:
    """The language of each whole text as a struct.

    ``best`` is the language whose dictionary fits best, ``lang`` the same or
    null where the margin is below ``least_margin`` and the guess is rejected;
    ``score`` and ``margin`` are those of ``Languages.guess``. Null and empty
    texts are ``und``.
    """
    known = dict(dictionaries)
    ready: list[Languages] = []

    @F.pandas_udf("best string, score double, margin double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        if not ready:
            ready.append(Languages(known))
        return pd.DataFrame([ready[0].guess(t) for t in texts], columns=["best", "score", "margin"])

    found = guess(text_or_empty(text))
    return F.transform(F.array(found), lambda g: F.struct(
        g["best"].alias("best"), F.when((g["margin"] >= least_margin) | (g["best"] == UNKNOWN), g["best"]).alias("lang"),
        g["score"].alias("score"), g["margin"].alias("margin")))[0]
