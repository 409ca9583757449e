"""Near-duplicate detection with SimHash fingerprints.

A fingerprint's 64 bits are read as 32 segments of two bits, and the number of
ones in each segment makes it a point in a grid. Changing one bit moves the
point by one step, so the Manhattan distance between two points never exceeds
the number of differing bits. Points within four steps of each other are found
by a join on cells of the grid: the segments form six groups or more, four steps
disturb at most four groups, and so two such points agree in all others. The
more fingerprints there are, the more groups there are and the more of them have
to agree, so that cells stay small. Within a cell, points in range of each
other's total count are compared by Manhattan distance, and those near enough by
their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.joins import splittable_join
from lapak.llm.components import components
from lapak.llm.rows import set_aside, text_or_empty
from lapak.session import written

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_SEED = 42
_BIG_CELL = 512


def text_fingerprint(text: str, words: int = 4) -> int:
    """SimHash of a text's shingles of ``words`` words, as an unsigned number.

    Only A to Z are lower-cased. A shingle counts as often as it occurs. A text
    with fewer words is one shingle; one without words gives 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """``text_fingerprint`` of a column as a signed 64-bit number; null counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))
    return of(text_or_empty(text))


def _segment_counts(x: np.ndarray) -> np.ndarray:
    """The number of ones in each segment of two bits, in its place."""
    low = np.uint64(_LOW_BITS)
    return (x & low) + ((x >> np.uint64(1)) & low)


def _near(a: np.ndarray, b: np.ndarray | np.uint64, counts_a: np.ndarray, counts_b: np.ndarray | np.uint64, bits: int) -> np.ndarray:
    """Places at which ``a`` and ``b`` differ in at most ``bits`` bits.

    The Manhattan distance of the segments' counts rules most pairs out. Where
    two counts differ by one, their lower bits differ; by two, only the upper ones do.
    """
    apart, low = counts_a ^ counts_b, np.uint64(_LOW_BITS)
    by_one = apart & low
    by_two = (apart >> np.uint64(1)) & ~apart & low
    near = np.flatnonzero(np.bitwise_count(by_one) + 2 * np.bitwise_count(by_two) <= bits)
    return near[np.bitwise_count(a[near] ^ (b[near] if np.ndim(b) else b)) <= bits]


def _number_of_groups(prints: int, bits: int) -> int:
    """Into how many groups to part the segments for a number of fingerprints.

    Each is copied into one cell for every choice of ``bits`` groups that may
    differ. A segment's count tells apart 2 ** 1.5 cases, so a cell holds
    about ``prints / 2 ** (48 * agreeing / groups)`` others. Comparing 64 of
    these takes about as long as moving one copy. The result is the same for any number.
    """
    def effort(groups: int) -> float:
        return comb(groups, bits) * (1 + prints / 2 ** (1.5 * _SEGMENTS * (groups - bits) / groups) / 64)
    return min(range(bits + 2, bits + 9), key=effort)


def _cells(prints: DataFrame, bits: int, n_groups: int) -> DataFrame:
    """Each fingerprint once in every cell: ``grid``, ``cell``, ``ones`` and ``x``."""
    x, next_bit = F.col("x"), F.shiftrightunsigned("x", 1)
    two = x.bitwiseAND(next_bit).bitwiseAND(F.lit(_LOW_BITS))
    one = x.bitwiseXOR(next_bit).bitwiseAND(F.lit(_LOW_BITS))
    groups = [sum(3 << 2 * s for s in range(g, _SEGMENTS, n_groups)) for g in range(n_groups)]
    masks = [sum(agreeing) for agreeing in combinations(groups, n_groups - bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("_counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(signed)])
    return (prints.withColumn("_counts", F.shiftleft(two, 1).bitwiseOR(one))
            .select("x", F.bit_count("x").alias("ones"), F.explode(cells).alias("c"))
            .select("c.grid", "c.cell", "ones", "x"))


class _Sets:
    """Disjoint sets of the numbers below n, each known by its smallest member."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up


def _link_cell(x: np.ndarray, ones: np.ndarray, bits: int) -> np.ndarray:
    """Roots of the members of one large cell, ordered by ``ones``.

    Members near an earlier centre aren't centres themselves. Afterwards all
    but the largest set look for links to every other member: of two linked
    members in different sets, one at least is outside the largest.
    """
    sets, asked, near_centre = _Sets(len(x)), np.zeros(len(x), bool), np.zeros(len(x), bool)
    first, last = np.searchsorted(ones, ones - bits), np.searchsorted(ones, ones + bits, "right")
    counts = _segment_counts(x)

    def ask(i: int) -> None:
        near = first[i] + _near(x[first[i]:last[i]], x[i], counts[first[i]:last[i]], counts[i], bits)
        asked[i], near_centre[near] = True, True
        if len(near) > 1:
            sets.join(near, np.full(len(near), i))

    for i in range(len(x)):
        if not near_centre[i]:
            ask(i)
    largest = np.bincount(sets.root).argmax()
    for i in np.flatnonzero(~asked & (sets.root != largest)):
        ask(i)
    return sets.root


def _link_cells(grid: np.ndarray, cell: np.ndarray, ones: np.ndarray, x: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is linked within whole cells, one at most for each member."""
    starts = np.flatnonzero(np.r_[True, (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])])
    sizes = np.diff(np.r_[starts, len(x)])
    sets = _Sets(len(x))
    for s, n in zip(starts[sizes > _BIG_CELL], sizes[sizes > _BIG_CELL], strict=True):
        roots = _link_cell(x[s:s + n], ones[s:s + n], bits)
        sets.root[s:s + n] = s + roots
    ends = np.repeat(np.where(sizes > _BIG_CELL, 0, starts + sizes), sizes)
    i, ahead, counts = np.arange(len(x)), 1, _segment_counts(x)
    while len(i := i[i + ahead < ends[i]]):
        i = i[ones[i + ahead] - ones[i] <= bits]
        near = i[_near(x[i], x[i + ahead], counts[i], counts[i + ahead], bits)]
        if len(near):
            sets.join(near, near + ahead)
        ahead += 1
    linked = np.flatnonzero(sets.root != np.arange(len(x)))
    return x[linked], x[sets.root[linked]]


def fingerprint_links(prints: DataFrame, bits: int = 4, groups: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``x`` within ``bits`` bits of
    each other, directly or by way of others that are just as near. ``prints``
    has each fingerprint once, and is counted unless the number of ``groups`` is given."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, t) for t in (np.int32, np.int64, np.int32, np.uint64)]

        def found(columns: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _link_cells(*columns, bits)
            return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in (a, b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            got = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            held = [np.concatenate([h, g.view(h.dtype) if h.dtype == np.uint64 else g]) for h, g in zip(held, got, strict=True)]
            same = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
            whole = len(same) - int(same.sum())  # the last cell may go on in the next batch
            if whole:
                yield found([h[:whole] for h in held])
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield found(held)

    cells = _cells(prints, bits, groups or _number_of_groups(prints.count(), bits)).repartition("grid", "cell").sortWithinPartitions("grid", "cell", "ones", "x")
    return cells.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, words: int = 4,
                    bits: int = 4) -> DataFrame:
    """The fingerprint and component of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    texts without words have fingerprint 0 and are linked like any other.
    Returns a row for each row of ``docs``: the key, ``text_hash``,
    ``fingerprint`` (signed) and ``component_id``, the smallest key that can be
    reached. Rows without a key take part; a component of such rows only has
    no id.
    """
    prints = written(docs.select(F.col(key), F.xxhash64(text_or_empty(text)).alias("text_hash"),
                                 fingerprint(F.col(text), words).alias("fingerprint")), "simhash-fingerprints")
    firsts = written(prints.groupBy(F.col("fingerprint").alias("x")).agg(F.min(key).alias("first")), "simhash-distinct")
    roots = components(fingerprint_links(firsts.select("x"), bits)).withColumnRenamed("node", "x")
    rooted = splittable_join(firsts, roots, ["x"], "left").withColumn("root", F.coalesce("root", "x"))
    rooted = written(rooted, "simhash-roots")
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = written(splittable_join(rooted, ids, ["root"]).select(F.col("x").alias("fingerprint"), "root", "component_id"),
                       "simhash-components")
    return splittable_join(prints, by_print, ["fingerprint"])


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", *, words: int = 4, bits: int = 4) -> DataFrame:
    """The document with the smallest key of every component, with all its columns.

    Of rows that repeat a key and text, one stays. Rows without a key come last.
    """
    docs, restored = set_aside(docs, key, text)
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("_key"), F.col("text_hash").alias("_hash"))
    stay = (near_duplicates(docs, key, text, words=words, bits=bits).groupBy("root")
            .agg(F.min(order).alias("_stay")).select("_stay._key", "_stay._hash"))
    rows = docs.withColumn("_key", F.col(key)).withColumn("_hash", F.xxhash64(text_or_empty(text)))
    on = F.col("l._key").eqNullSafe(F.col("r._key")) & (F.col("l._hash") == F.col("r._hash"))
    kept = rows.alias("l").join(stay.alias("r"), on, "left_semi")
    return restored(kept.dropDuplicates(["_key", "_hash"]).select(*docs.columns))
