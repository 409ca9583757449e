"""Byte-pair encoding and decoding of whole texts.

A long text is cut into pieces of equal length, which are encoded in parallel,
and the pieces' tokens are then put together pairwise, like a tree. At each
join the tokens around the cut are decoded and encoded again, in a window that
grows until its outer tokens on both sides are those that the pieces had
already. Whether tokens belong next to each other depends on nothing further
away, so the result is that of encoding the text in one go.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.joins import splittable_join

# How GPT-2's byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECE = 1 << 15


class BytePairs:
    """A byte-level vocabulary: a rank file with a base64 token and its id in each
    line, and ``<|endoftext|>`` as the id after the last."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.coding = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.bytes = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])] + [END_OF_TEXT.encode()]

    def encode(self, text: str) -> list[int]:
        return self.coding.encode(text, allowed_special="all", disallowed_special=())

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def join(self, left: list[int], right: list[int], agree: int = 4) -> list[int]:
        """The tokens of two texts' concatenation, from the tokens of each.

        The window takes 16 tokens from both sides at first, and twice as many
        each time that its first or last ``agree`` tokens differ from those
        that were there. A side that the window takes whole has nothing left
        to agree with.
        """
        width = 16
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a > 0 and not _starts_character(self.bytes[left[a]]):
                a -= 1
            while b < len(right) and not _starts_character(self.bytes[right[b]]):
                b += 1
            again = self.encode(self.decode(left[a:] + right[:b]))
            if ((a == 0 or again[:agree] == left[a:a + agree])
                    and (b == len(right) or again[-agree:] == right[b - agree:b])):
                return left[:a] + again + right[b:]
            width *= 2

    def join_all(self, pieces: list[list[int]]) -> list[int]:
        while len(pieces) > 1:
            odd = pieces[-1:] if len(pieces) % 2 else []
            pieces = [self.join(a, b) for a, b in zip(pieces[::2], pieces[1::2], strict=False)] + odd
        return pieces[0] if pieces else []


def _starts_character(token: bytes) -> bool:
    return token[0] & 0xC0 != 0x80


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> BytePairs:
    """One vocabulary for each worker process and file."""
    return BytePairs(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *rows]).astype(np.int32)))


Results = Callable[[BytePairs, list[list[int]]], list[pa.Array]]


def _coded(docs: DataFrame, text: str, path: str, piece: int, results: Results, schema: str, keep_text: bool) -> DataFrame:
    """Add the columns of ``schema``, which ``results`` makes from the tokens of several texts.

    Each text goes to Python once, beside the other columns, and comes back only if it is kept.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    others = [F.col(c) for c in docs.columns if c != text]
    rows = docs.select(F.struct(*(others or [F.lit(0)])).alias("_row"), F.col(text).alias("_text"))
    size = F.coalesce(F.length("_text"), F.lit(0))
    passed = ["_row", "_text"] if keep_text else ["_row"]
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in passed)

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(path)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [words.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(passed)], *results(words, ids)], names=[*passed, *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(path)
        for batch in batches:
            for low in range(batch.num_rows):
                part = batch.slice(low, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], _lists([words.encode(part.column(2)[0].as_py())])], names=["_hash", "no", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(path)
        for batch in batches:
            for low in range(batch.num_rows):
                ids = words.join_all(batch.column(1)[low].as_py())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, 1), *results(words, [ids])], names=["_hash", *names])

    long = rows.where(size > piece).withColumn("_hash", F.sha2("_text", 256))
    cuts = F.transform(F.sequence(F.lit(0), F.floor((F.length("_text") - 1) / piece).cast("int")),
                       lambda i: F.substring(F.col("_text"), i * piece + 1, F.lit(piece)))
    pieces = long.select("_hash", F.posexplode(cuts).alias("no", "_text")).distinct().mapInArrow(cut, "_hash string, no int, ids array<int>")
    joined = (pieces.groupBy("_hash").agg(F.array_sort(F.collect_list(F.struct("no", "ids"))).alias("parts"))
              .select("_hash", F.col("parts.ids").alias("parts")).mapInArrow(join, f"_hash string, {schema}"))
    found = rows.where(size <= piece).mapInArrow(short, f"{kinds}, {schema}").unionByName(
        splittable_join(long.select("_hash", *passed), joined, ["_hash"]).drop("_hash"))
    kept = [F.col("_text").alias(c) if c == text else F.col("_row").getField(c).alias(c)
            for c in docs.columns if keep_text or c != text]
    return found.select(*kept, *names)


def encode(docs: DataFrame, text: str = "text", *, vocabulary: str | None = None, piece: int = PIECE) -> DataFrame:
    """Add ``ids``, the tokens of each row's whole text; a null text has none.

    Texts of more than ``piece`` characters are cut into pieces that different
    tasks encode; equal ones are encoded once. ``<|endoftext|>`` in a text is
    the token of that name. A column named ``ids`` is replaced. Rows are
    encoded one by one, so repeated rows get equal results.
    """
    return _coded(docs.drop("ids"), text, vocabulary or default_vocabulary(), piece,
                  lambda _, rows: [_lists(rows)], "ids array<int>", True)


def _digests(words: BytePairs, rows: list[list[int]]) -> list[pa.Array]:
    return [pa.array([len(r) for r in rows], pa.int64()),
            pa.array([hashlib.sha256(",".join(map(str, r)).encode()).hexdigest() for r in rows], pa.string()),
            pa.array([hashlib.sha256(words.decode(r).encode()).hexdigest() for r in rows], pa.string())]


def round_trip(docs: DataFrame, text: str = "text", *, vocabulary: str | None = None, piece: int = PIECE) -> DataFrame:
    """Replace each row's text by figures of its way to tokens and back.

    ``n_tokens`` counts them, ``ids_sha256`` digests their numbers, joined by
    commas, and ``decoded_sha256`` the text that they decode to. Texts are taken as
    by ``encode``, but neither they nor their tokens leave the task that encodes
    them. Columns of these names are replaced.
    """
    return _coded(docs.drop("n_tokens", "ids_sha256", "decoded_sha256"), text, vocabulary or default_vocabulary(), piece,
                  _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", False)


def decode(ids: Column, *, vocabulary: str | None = None) -> Column:
    """The text of a column of tokens; null where the tokens are."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        words = _vocabulary(path)
        return pd.Series([None if r is None else words.decode(r.tolist()) for r in rows], dtype=object)
    return text(ids)
