"""Document sketches that keep every shingle hash below a fixed threshold.

The threshold is the same for all documents, so a sketch grows with its text
and two sketches always hold the same part of the hash range. That makes them
mergeable, and it lets the share of one document that another contains be
estimated even if one is a page and the other a book.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapak.llm.rows import text_or_empty, words_of

SHARE = 3 / 8


def _shingles(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; a shorter text is one run."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    return (F.when(F.size(words) >= length, F.transform(
        starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])))
        .when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))


def sketch(text: Column | str, *, length: int = 5, share: float = SHARE) -> Column:
    """The distinct shingle hashes of a whole text that lie in the lowest ``share``
    of the hash range, ascending.

    The smallest hash of a text is kept wherever it lies, so only texts without
    words (and null ones) have an empty sketch. Equal texts have equal sketches.
    """
    highest = F.lit(int(-(1 << 63) + share * (1 << 64)) if share < 1 else (1 << 63) - 1)
    # each step reads the one before through a lambda's variable, so none is computed twice
    one = F.transform(F.array(words_of(text_or_empty(text))), lambda w: _shingles(w, length))
    low = F.transform(one, lambda hashes: F.transform(F.array(F.array_min(hashes)), lambda least: F.filter(
        hashes, lambda h: (h <= highest) | (h == least)))[0])
    return F.sort_array(F.array_distinct(low[0]))


def merge(a: Column | str, b: Column | str) -> Column:
    """The sketch of two documents taken together."""
    return F.sort_array(F.array_union(a, b))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, from 0 to 1.

    1 if both sketches are empty, 0 if only one is.
    """
    both = F.size(F.array_intersect(a, b)) / F.when(F.size(a) > 0, F.size(a))
    return F.coalesce(both, (F.size(b) == 0).cast("double"))


def as_text(hashes: Column | str) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
