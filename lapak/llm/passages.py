"""Removal of passages that an earlier document holds too.

A passage is a window of consecutive words. Hashing every window of every
document would move several times the corpus, so documents are compared at
anchors first: short windows that start where the place modulo a period is in a
difference cover. For any two places there is a shift below the period that
takes both into the cover, so two equal long windows always share an anchor,
wherever they stand. Around shared anchors only, whole windows are hashed and
compared.

Rows with equal hashes meet in one task. A passage that a large part of all
documents holds would overload it, so such hashes are found in a sample first
and settled apart, with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.rows import text_or_empty
from lapak.session import written

# Period and difference cover: every difference modulo the period occurs once.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
# A hash is common if it makes up at least this part of a sample's hashes, so there are 100,000 at most.
_COMMON = 1 / 100_000
_SAMPLED = 64  # the sample has one key in so many


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` words: a polynomial modulo 2^64, mixed."""
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers(_BASE, n), dtype=np.uint64)]
    found = (sums[width:] - sums[:-width]) * _powers(pow(_BASE, -1, 1 << 64), n - width + 1)
    found ^= found >> np.uint64(32)
    found *= _MIX
    return found ^ (found >> np.uint64(29))


def _anchors(hashes: np.ndarray, window: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a document's anchors."""
    short = _window_hashes(hashes, window - period + 1)
    places = np.arange(len(short))
    places = places[np.isin(places % period, COVERS[period])]
    return places, short[places]


def _near_anchors(hashes: np.ndarray, shared: np.ndarray, window: int, period: int) -> np.ndarray:
    """Hashes of the whole windows that hold a shared anchor."""
    whole = _window_hashes(hashes, window)
    places, anchors = _anchors(hashes, window, period)
    places = places[np.isin(anchors, shared)]
    change = np.zeros(len(hashes) + 2, np.int64)
    np.add.at(change, np.maximum(places - period + 1, 0), 1)
    np.add.at(change, places + 1, -1)
    return whole[np.cumsum(change)[:len(whole)] > 0]


def _without(words: list[bytes], repeated: np.ndarray, window: int) -> list[bytes]:
    """The words outside all windows whose hash is in ``repeated``."""
    starts = np.flatnonzero(np.isin(_window_hashes(_word_hashes(words), window), repeated))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    covered = np.cumsum(change)[:len(words)] > 0
    return [w for w, c in zip(words, covered.tolist(), strict=True) if not c]


def _for_each(make: Callable[[bytes, np.ndarray | None], np.ndarray], name: str):
    """A function for ``mapInArrow`` that gives a row for each key and distinct hash.

    It reads the columns ``key``, ``text`` and, if there is a third, ``hashes``.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for low in range(0, batch.num_rows, 256):
                found = []
                for i in range(low, min(low + 256, batch.num_rows)):
                    known = batch.column(2)[i].values.to_numpy() if batch.num_columns > 2 else None
                    found.append(np.unique(make(texts[i].as_py(), known)))
                keys = batch.column(0).take(pa.array(np.repeat(np.arange(low, low + len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.concatenate(found).view(np.int64))], ["key", name])
    return rows


def _common(sample: DataFrame, make: Callable[[bytes, np.ndarray | None], np.ndarray]) -> np.ndarray:
    """The common hashes among those that ``make`` gives for a sample's texts, ascending.

    Each stands in at least four of the texts, under different keys.
    """
    kind = sample.schema["key"].dataType.simpleString()
    rows = sample.mapInArrow(_for_each(make, "hash"), f"key {kind}, hash long")
    least = max(4, _COMMON * rows.count())
    found = (rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("a"), F.max("key").alias("b"))
             .where((F.col("n") >= least) & (F.col("a") != F.col("b"))).select("hash").collect())
    return np.sort(np.array([r.hash for r in found], np.int64).view(np.uint64))


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Those of ``hashes`` that the ascending ``known`` holds."""
    if not len(known):
        return hashes[:0]
    return hashes[known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes]


def _first_keys(texts: DataFrame, make: Callable[[bytes, np.ndarray | None], np.ndarray], known: np.ndarray) -> DataFrame:
    """The smallest key under which each of the ``known`` hashes stands: ``hash`` and ``common``."""
    kind = texts.schema["key"].dataType.simpleString()
    rows = (texts if len(known) else texts.limit(0)).mapInArrow(
        _for_each(lambda t, _: _among(make(t, None), known), "hash"), f"key {kind}, hash long")
    return written(rows.groupBy("hash").agg(F.min("key").alias("common")), "common-passages")


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", *, window: int = 50) -> DataFrame:
    """For every document with such windows, the hashes of those that also stand
    in a document with a smaller key: ``key`` and ``windows``.

    Documents without a key come after all others and aren't compared with
    each other.
    """
    period = max(p for p in COVERS if p <= max(1, 2 * window // 3))
    texts = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()

    def anchors_of(text: bytes, _: np.ndarray | None) -> np.ndarray:
        return _anchors(_word_hashes(text.split()), window, period)[1]

    def windows_of(text: bytes, _: np.ndarray | None) -> np.ndarray:
        return _window_hashes(_word_hashes(text.split()), window)

    def near_shared(text: bytes, anchors: np.ndarray) -> np.ndarray:
        return _near_anchors(_word_hashes(text.split()), anchors.view(np.uint64), window, period)

    sample = written(texts.where(F.pmod(F.xxhash64("key"), F.lit(_SAMPLED)) == 0), "passages-sample")
    known = docs.sparkSession.createDataFrame(
        [(int(h),) for h in _common(sample, anchors_of).view(np.int64)], "anchor long").withColumn("common", F.lit(True))

    # rows of a common hash are settled already, and spread by key
    anchors = (texts.mapInArrow(_for_each(anchors_of, "anchor"), f"key {kind}, anchor long")
               .join(F.broadcast(known), "anchor", "left"))
    same = Window.partitionBy("anchor", F.when(F.col("common"), F.xxhash64("key")))
    most, least, missing = F.max("key").over(same), F.min("key").over(same), F.max(F.col("key").isNull()).over(same)
    apart = F.col("common").isNotNull() | (least != most) | (missing & least.isNotNull())
    shared = (anchors.withColumn("_apart", apart).where("_apart")
              .groupBy("key").agg(F.collect_set("anchor").alias("hashes")))

    near = texts.alias("t").join(shared.alias("s"), F.col("t.key").eqNullSafe(F.col("s.key"))).select("t.key", "text", "hashes")
    firsts = _first_keys(texts, windows_of, _common(sample, windows_of)).withColumnRenamed("hash", "window")
    windows = (near.mapInArrow(_for_each(near_shared, "window"), f"key {kind}, window long")
               .join(F.broadcast(firsts), "window", "left"))
    same = Window.partitionBy("window", F.when(F.col("common").isNotNull(), F.xxhash64("key")))
    first = F.coalesce("common", F.min("key").over(same))
    later = (first < F.col("key")) | (F.col("key").isNull() & first.isNotNull())
    return (windows.withColumn("_later", later).where("_later").groupBy("key")
            .agg(F.collect_set("window").alias("windows")))


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", *, window: int = 50) -> DataFrame:
    """Cut each word that stands in a window of ``window`` words which a document
    with a smaller key holds too.

    All windows are judged on the texts as they came. Returns the key, ``text``
    (the words that are left, joined by single spaces), ``n_words`` and
    ``n_removed``. A null text has no words. Rows that share a key are never
    compared with each other; each is judged against smaller keys.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, windows = batch.column(1).cast(pa.large_binary()), batch.column(2)
            kept, counts = [], []
            for i in range(batch.num_rows):
                words = left = texts[i].as_py().split()
                if windows[i].is_valid:
                    left = _without(words, windows[i].values.to_numpy().view(np.uint64), window)
                kept.append(b" ".join(left))
                counts.append((len(words), len(words) - len(left)))
            n, removed = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n), pa.array(removed)],
                [key, "text", "n_words", "n_removed"])

    texts = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    found = repeated_windows(docs, key, text, window=window)
    rows = (texts.alias("t").join(found.alias("f"), F.col("t.key").eqNullSafe(F.col("f.key")), "left")
            .select("t.key", "text", "windows"))
    kind = texts.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{key}` {kind}, text string, n_words long, n_removed long")
