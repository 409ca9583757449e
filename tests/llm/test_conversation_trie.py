"""The conversation trie against one that is built in memory. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lapak.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string"


def _in_memory(turns, extra=()):
    """The same rows from a dictionary of all beginnings."""
    said = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        said[conv].append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(node))
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(below[node]), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _invented(seed, n=60):
    """Conversations over few phrases, so that many begin alike; some are copies."""
    rng = random.Random(seed)
    return [(conv, turn, "user" if turn % 2 == 0 else "bot", rng.choice(["hi", "yes", "no", "è", None]))
            for conv in range(n) for turn in range(rng.randrange(1, 7))]


@pytest.mark.parametrize(("cells", "stretch"), [(None, 4096), (1, 4096), (8, 2), (1 << 17, 3)])
def test_equals_a_trie_in_memory(spark, monkeypatch, cells, stretch):
    """With a sketch too small to tell beginnings apart, and conversations cut into short stretches, too."""
    monkeypatch.setattr(trie, "_STRETCH", stretch)
    turns = _invented(stretch)
    got = trie.conversation_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(99,), (3,)], "conv_id long"), cells=cells)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _in_memory(turns, [99])


def test_odd_rows_and_empty_tables(spark):
    turns = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 0, "user", "a"), (3, 5, "user", "a"), (3, 5, "user", "a"),
             (4, 1, "u", "ser"), (5, 1, "us", "er"), (-7, 1, "u", "ser")]
    got = trie.conversation_trie(spark.createDataFrame([*turns, (None, 1, "user", "a")], SCHEMA).withColumn("a", trie.F.lit("x")))
    assert {tuple(r) for r in got.collect()} == _in_memory(turns)
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_sketch_never_counts_too_low(spark):
    digests = spark.range(3000).selectExpr("xxhash64(id % 2000) as a", "xxhash64(id % 2000, 1) as b")
    sketch = trie.count_sketch(digests.repartition(5), 1 << 12)
    for row in digests.groupBy("a", "b").count().where("count > 1").collect():
        cells = trie._buckets(*[trie.np.array([v]) for v in (row.a, row.b)], 1 << 12)
        assert all(more[cell[0]] for more, cell in zip(sketch, cells, strict=True))
