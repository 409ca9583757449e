"""A trie of conversations that begin alike.

Every beginning of a conversation has a digest. A count-min sketch counts all
digests; it may count too high but never too low, so an estimate of one proves
that no other conversation begins that way. From there on a conversation is a
chain of nodes of its own, which is written out at once. Only beginnings that
may be shared are grouped exactly.

What a node holds below it is not summed level by level. The smallest
conversation of a node owns it, and hands what it owns to all of its own
beginnings, so one running sum in each conversation and one grouping do it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.joins import splittable_join
from lapak.functions.ordering import ranked
from lapak.llm.rows import text_or_empty
from lapak.session import written

NODE = ("a", "b")  # the two halves of a beginning's digest
_STRETCH = 4096
_ROWS = 3
_SLICE = 1 << 16
MOST_CELLS = 1 << 23
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _along(rows: DataFrame, sums: dict[str, tuple[Callable[[Column], Column], Column, Callable[[Column, Column], Column]]],
           *, backwards: bool = False) -> DataFrame:
    """Add running totals along each conversation, by ``depth``.

    A conversation is cut into stretches, so that a very long one is dealt to
    many tasks; each stretch then takes over the total of those before it.
    ``sums`` has an aggregate, its column and what adds two totals.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col("depth") / _STRETCH))
    step = (lambda c: F.col(c).desc()) if backwards else F.col
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(step("depth")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy(step("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "_stretch").agg(*[total(value).alias(f"_{c}") for c, (total, value, _) in sums.items()])
    taken = totals.select("conv_id", "_stretch", *[total(F.col(f"_{c}")).over(earlier).alias(f"_{c}")
                                                   for c, (total, _, _) in sums.items()]).where(F.col(f"_{next(iter(sums))}").isNotNull())
    summed = rows.withColumns({c: total(value).over(inside) for c, (total, value, _) in sums.items()})
    joined = summed.join(taken, ["conv_id", "_stretch"], "left")
    return joined.withColumns({c: F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(add(F.col(c), F.col(f"_{c}")))
                               for c, (_, _, add) in sums.items()}).drop("_stretch", *[f"_{c}" for c in sums])


def _beginnings(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """A row for each turn: ``conv_id``, ``depth``, the digest of all turns up to it, that
    of those before it (``up_a``, ``up_b``) and the turn's bytes."""
    said = text_or_empty(role), text_or_empty(text)
    small = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("x"),
        F.xxhash64(F.lit("second"), *said).alias("y"), F.octet_length(said[1]).cast("long").alias("bytes"))
    placed = ranked(small, [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")], position="depth", partition_by=["conv_id"])
    # a turn's hash depends on its depth, so that order counts though the sum doesn't know it
    placed = placed.withColumn("x", F.xxhash64("depth", "x", "y")).withColumn("y", F.xxhash64("depth", "y", "x"))

    def both(p: Column, q: Column) -> Column:
        return p.bitwiseXOR(q)

    found = _along(placed, {"a": (F.bit_xor, F.col("x"), both), "b": (F.bit_xor, F.col("y"), both)})
    return found.select("conv_id", "depth", "a", "b", both(F.col("a"), F.col("x")).alias("up_a"),
                        both(F.col("b"), F.col("y")).alias("up_b"), "bytes")


def _buckets(a: np.ndarray, b: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each digest in every row of the sketch."""
    return [(v & (cells - 1)).astype(np.int64) for v in (a, a >> 32, b)]


def count_sketch(digests: DataFrame, cells: int) -> list[np.ndarray]:
    """The count-min sketch of ``digests``, with counts up to two: for each row, which cells hold more than one.

    Each task counts its digests on its own and sends two bits for each cell,
    which are added slice by slice. The driver gets one bit for each cell.
    """
    slices, size = -(-cells // _SLICE), min(cells, _SLICE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = (np.zeros((_ROWS, cells), bool) for _ in range(2))
        for batch in batches:
            a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            for row, cell in enumerate(_buckets(a, b, cells)):
                hit, times = np.unique(cell, return_counts=True)
                more[row, hit] |= once[row, hit] | (times > 1)
                once[row, hit] = True
        for no in range(_ROWS * slices):
            part = (no // slices, slice(no % slices * size, (no % slices + 1) * size))
            if once[part].any():
                yield pa.RecordBatch.from_pydict({"no": pa.array([no], pa.int32()), "once": [np.packbits(once[part]).tobytes()],
                                                  "more": [np.packbits(more[part]).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for no, *bits in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                once, more = (np.frombuffer(b, np.uint8) for b in bits)
                o, m = sums.get(no, (np.zeros_like(once), np.zeros_like(more)))
                sums[no] = o | once, m | more | (o & once)
        for no, (_, more) in sums.items():
            yield pa.RecordBatch.from_pydict({"no": pa.array([no], pa.int32()), "more": [more.tobytes()]})

    parts = digests.select(*NODE).mapInArrow(count, "no int, once binary, more binary").repartition("no")
    sketch = np.zeros((_ROWS, cells), bool)
    for row in parts.mapInArrow(add, "no int, more binary").toLocalIterator():
        at = row.no % slices * size
        sketch[row.no // slices, at:at + size] = np.unpackbits(np.frombuffer(row.more, np.uint8))[:size]
    return list(sketch)


def _may_be_shared(begun: DataFrame, cells: int | None) -> DataFrame:
    """Add ``shared``: false where the sketch proves that no other conversation begins like this."""
    if cells is None:  # four cells for each beginning, as a power of two
        cells = min(MOST_CELLS, 1 << max(10, (4 * begun.count()).bit_length()))
    sketch = begun.sparkSession.sparkContext.broadcast([np.packbits(row) for row in count_sketch(begun, cells)])

    @F.pandas_udf("boolean")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        found = np.ones(len(a), bool)
        for bits, cell in zip(sketch.value, _buckets(a.to_numpy(), b.to_numpy(), cells), strict=True):
            found &= (bits[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
        return pd.Series(found)

    return begun.withColumn("shared", shared(*NODE))


def _joined_ids(ends: DataFrame) -> DataFrame:
    """The digest of each node's conversation numbers, ascending and joined by commas.

    A node with very many is put together from pieces, which are joined while
    the digest is taken, so no task holds all of them.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, conv = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(v[starts]) for v in (a, b, conv)]
                + [pa.array([",".join(map(str, part)) for part in np.split(conv, starts[1:])], pa.string())], ["a", "b", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def result(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                              ["a", "b", "ends_sha256"])

        for batch in batches:
            found = []
            for a, b, _, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield result(found)
        if node:
            yield result([(*node, digest.hexdigest())])

    order = (*NODE, "conv_id")
    parts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pieces, "a long, b long, first long, ids string")
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digests, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", *, cells: int | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, the root (no turns) included.

    Turns are ordered by ``turn``, null first; turns with the same number are
    put in an order that depends on what they say, and repeated rows are turns
    of their own. A null role or text counts as empty. ``conversations`` may
    list further conversations, without turns. Conversations are whole
    numbers; rows without one are left out. Without any there is no root.

    ``conv_id`` is the smallest conversation that begins this way and
    ``parent_conv_id`` that of the node above. ``n_convs`` counts such
    conversations, ``n_children`` the nodes right below and ``n_leaves`` those
    without children in the subtree. ``saved_tokens`` sums over the subtree the bytes
    of a node's last text times its conversations but one: what need not be processed
    again. ``ends_sha256`` digests the conversations that end here.

    The sketch has ``cells`` cells in each row. By default that is at least four for each beginning
    up to ``MOST_CELLS`` (1 MB a row); with fewer, more beginnings are grouped exactly.
    """
    begun = written(_beginnings(turns, conv, turn, role, text), "conversation-beginnings")
    screened = written(_may_be_shared(begun, cells), "conversation-screened")
    everyone = turns.select(F.col(conv).alias("conv_id"))
    if conversations is not None:
        everyone = everyone.union(conversations.select(conv))
    lengths = screened.groupBy("conv_id").agg(F.max("depth").alias("length"), F.min(F.when(~F.col("shared"), F.col("depth"))).alias("own"))
    lengths = written(everyone.where("conv_id is not null").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.coalesce("length", F.lit(0)).cast("long").alias("length"), "own"), "conversation-lengths")

    # the root is a beginning of every conversation
    root = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b")],
                          *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], F.lit(0).cast("long").alias("bytes"), "length", "own")
    rows = splittable_join(screened.drop("shared"), lengths, ["conv_id"])
    single = F.coalesce(F.col("depth") >= F.col("own"), F.lit(False))
    chains = rows.where(F.col("depth") > F.col("own")).select("conv_id", "depth", "length")
    # the first node of each chain hangs on one that others may share
    rows = written(rows.where(~F.coalesce(F.col("depth") > F.col("own"), F.lit(False))).union(root).withColumn("single", single),
                   "conversation-shared")
    grouped, heads = rows.where(~F.col("single")), rows.where("single")

    nodes = written(grouped.groupBy(*NODE).agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("bytes").alias("bytes"),
        (F.max("length") == F.min("depth")).alias("childless")), "conversation-nodes")
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saves"), F.col("childless").cast("long").alias("leaf"))
    handed = rows.join(owned, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", *NODE, "single", F.coalesce("saves", F.lit(0)).alias("saves"),
        F.coalesce("leaf", F.col("single").cast("long")).alias("leaf"))

    def both(p: Column, q: Column) -> Column:
        return p + q

    handed = _along(handed, {"saved_tokens": (F.sum, F.col("saves"), both), "n_leaves": (F.sum, F.col("leaf"), both)}, backwards=True)
    children = nodes.select("up_a", "up_b").union(heads.select("up_a", "up_b")).where("up_a is not null")
    below = (handed.where(~F.col("single")).select(*NODE, "saved_tokens", "n_leaves", F.lit(0).cast("long").alias("n_children"))
             .union(children.select("up_a", "up_b", *[F.lit(n).cast("long") for n in (0, 0, 1)]))
             .groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in ("saved_tokens", "n_leaves", "n_children")]))
    ends = _joined_ids(grouped.where("depth = length"))
    above = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))

    def number(conv_ids: Column) -> Column:
        return F.sha2(conv_ids.cast("string"), 256)

    result = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    shared = splittable_join(nodes.drop("bytes", "childless"), above, ["up_a", "up_b"], "left")
    shared = shared.join(below, [*NODE]).join(ends, [*NODE], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    first = splittable_join(heads, above, ["up_a", "up_b"], "left").select("conv_id", "depth", "length", "parent_conv_id")
    alone = first.union(chains.select("conv_id", "depth", "length", "conv_id")).select(
        "conv_id", "depth", "parent_conv_id", F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("length"), number(F.col("conv_id"))).otherwise(F.lit(_NO_ENDS)).alias("ends_sha256"))
    return shared.select(*result).union(alone.select(*result))
