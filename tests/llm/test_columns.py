"""Columns of the documents come through every operator, whatever their names. All texts are made up."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapak.llm import language, line_runs, mixing, quality, simhash, tokens
from tests.llm.builders import documents, sentences

OPERATORS = {
    "line_runs": line_runs.drop_repeated_runs, "simhash": simhash.one_of_each, "mixing": mixing.mix_sources,
    "quality": quality.score_quality, "good documents": quality.good_documents, "tokens": tokens.encode,
}


def _own_names():
    """Every name beginning with an underscore that the operators' code mentions as text."""
    code = "".join(p.read_text(encoding="utf-8") for folder in ("llm", "functions") for p in (Path(line_runs.__file__).parents[1] / folder).glob("*.py"))
    return sorted(set(re.findall(r'"(_[a-z][a-z_]*)"', code)) - {"_aside"})


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["\n".join(sentences(i % 7, 12, 9, 5000)) for i in range(12)]
    plain = documents(spark, texts, source=["a", "b", "a"] * 4)
    return plain.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in _own_names()])


@pytest.mark.parametrize("name", [*OPERATORS, *[name for name, _ in corpus_pipeline.STAGES]])
def test_extra_columns_are_returned_unchanged(spark, docs, name):
    operator = OPERATORS.get(name) or (lambda d: dict(corpus_pipeline.STAGES)[name](spark, d, ""))
    names = _own_names()
    assert {"_id", "_key", "_source", "_text"} <= set(names)
    result = operator(docs)
    assert result.columns[:len(docs.columns)] == docs.columns
    rows = result.select("doc_id", *names).collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_only_letters_make_a_language():
    known = language.Languages({"aa": b"lorka minto vesal", "bb": b"schrem wulft knarz"})
    assert {known.guess(text)[0] for text in ("", "½ ² ①", "12 _ 3", "😀 ...")} == {"und"}
    assert known.guess("minto vesal")[0] == "aa"
