"""Anchored search for personal data against plain patterns. All values are made up."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lapak.llm.jobs import personal_data_spans
from lapak.llm.personal_data import PATTERNED, Finder, find_personal_data, mask
from tests.llm.builders import documents, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = st.sampled_from([
    "a", "b.", "-", "@", "x@y.zz", "1", "23", "256", ".", "10.0.0.1", " ", "+", "(", "4111 1111 1111 1111", "+49 30 1234567",
    "é", "İ", "ß", "\n", "4012-8888-8888-1881"])


def _right(kind, found):
    digits = [int(c) for c in found if "0" <= c <= "9"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _by_pattern(text):
    spans = [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _right(kind, m[0])]
    return sorted(spans, key=lambda s: (s[1], PATTERNED.index(s[0])))


@settings(max_examples=2000, deadline=None)
@given(st.lists(PIECES, max_size=25).map("".join))
def test_anchors_find_what_the_patterns_find(text):
    assert [s for s in FINDER.find(text) if s[0] in PATTERNED] == _by_pattern(text)


FINDER = Finder()


def _found(text):
    return [(kind, text[start:end]) for kind, start, end in FINDER.find(text)]


def test_cues_and_schemes_announce_identifiers():
    assert _found('API_KEY = "9f8e7d6c5b4a3210ffee"') == [("account", "9f8e7d6c5b4a3210ffee")]
    assert _found("Account number: 12345678.") == [("account", "12345678")]
    assert _found("IBAN DE89 3704 0044 0532 0130 00") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert _found("IBAN DE88 3704 0044 0532 0130 00") == []  # wrong check digits
    assert _found("mailto:jane%40example.org, tel:030-1234567") == [("url", "mailto:jane%40example.org"), ("url", "tel:030-1234567")]
    assert _found("https://example.org/a@b") == []
    assert _found("an account of 1984, accounts 12345678, a token gesture") == []
    # the pattern's span already covers it
    assert _found("mailto:jane@example.org") == [("url", "mailto:jane@example.org"), ("email", "jane@example.org")]
    assert _found("token: 4111111111111111") == [("card", "4111111111111111")]


def test_mask_and_odd_texts(spark):
    text = "Call +49 30 1234567 or write to jo@example.org"
    assert mask(text, FINDER.find(text)) == "Call <phone> or write to <email>"
    rows = odd_documents(spark).select("text", find_personal_data("text").alias("found")).collect()
    assert len(rows) == 9 and all(r.found == [] for r in rows)
    made = spark.createDataFrame([("😀 jo@example.org",)], "text string").select(find_personal_data("text").alias("f")).first().f
    assert [(s.kind, s.start, s.end) for s in made] == [("email", 2, 16)]


def test_very_long_texts_take_seconds():
    for piece in ("1.", "1 ", "@", "a.", "+1 ", "http://", "account ", "a@b.c ", "1.2.3.4 "):
        FINDER.find(piece * 50_000)


def test_job_lists_and_digests_spans(spark, tmp_path):
    texts = ["token: 99887766554433 of jo@example.org, 10.0.0.1 and 10.0.0.2", None, "+49 30 1234567"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = _by_pattern(text or "")
        assert [got[i][f"n_{kind}"] for kind in PATTERNED] == [sum(s[0] == kind for s in spans) for kind in PATTERNED]
        assert got[i].base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
    assert got[0].spans.startswith("account:7:21,email:25:39,ip:") and got[0].n_account == 1 and got[1].spans == ""
