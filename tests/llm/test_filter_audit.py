"""The filter audit against filters that are applied one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from lapak.llm.filter_audit import FILTERS, audit_filters, failure_counts
from tests.llm.builders import documents, odd_documents, sentences

LABELS = "doc_id long, quality int, toxic int"


def _failed(text, seen_before):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             re.search(r"[#$%&*|]", text) is not None, seen_before)
    return {name for name, fail in zip(FILTERS, fails, strict=True) if fail}


def _step_by_step(rows, labels):
    """Every order applied to a list of (id, text, part), in plain Python."""
    failed = {i: _failed(text or "", any(j < i and (t or "") == (text or "") for j, t, _ in rows)) for i, text, _ in rows}
    out = set()
    for part in {p or "" for _, _, p in rows}:
        ids = [i for i, _, p in rows if (p or "") == part]
        removed_in = {}
        for order in permutations(FILTERS):
            left = ids
            for name in order:
                removed_in[order, name] = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
        for order in permutations(FILTERS):
            kept = len(ids)
            for step, name in enumerate(order, 1):
                gone = removed_in[order, name]
                kept -= len(gone)
                out.add((part, "".join(order), step, kept, len(gone), sum(name in failed[i] for i in ids) - len(gone),
                         sum(failed[i] == {name} for i in ids), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                         sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                         sum(len(r) for (_, n), r in removed_in.items() if n == name)))
    return out


def test_equals_filters_applied_in_every_order(spark):
    good = " ".join(f"word{i}" for i in range(120))
    texts = [good, good, good + " #", "", None, "A B C", good.upper(), " ".join(sentences(1, 20)), "short & sweet", good + " end", "A B C"]
    langs = ["en", "fr", "en", "en", None, "", "fr", "en", "fr", "fr", "en"]
    labels = {0: (1, 0), 1: (1, 1), 2: (1, 0), 5: (0, 1), 10: (0, 1), 7: (None, None)}
    docs = documents(spark, texts, lang=langs)
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS)
    got = audit_filters(failure_counts(docs, table))
    assert got.count() == 3 * 120 * 5
    assert {tuple(r) for r in got.collect()} == _step_by_step(list(zip(range(len(texts)), texts, langs, strict=True)), labels)


def test_odd_rows_count_once_each(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (None, 1, 1)], LABELS)
    counts = failure_counts(odd_documents(spark).withColumnRenamed("source", "digest"), labels)
    assert counts.agg({"docs": "sum"}).first()[0] == 9
    # six rows without a text or with one that came before
    rows = {(r.part, r.failed): r.docs for r in counts.where("docs > 0").collect()}
    assert sum(n for (_, failed), n in rows.items() if failed & 16) == 3
    assert audit_filters(failure_counts(odd_documents(spark).limit(0), labels)).count() == 0
