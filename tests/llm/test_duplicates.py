"""Near-duplicates, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import random
from math import comb

import numpy as np
import pytest
import xxhash

from lapak.llm import line_runs, passages, simhash
from lapak.llm.components import components
from tests.llm.builders import documents, odd_documents, sentences


def _roots(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    want = _roots(links, linked)
    assert got == want


def test_fingerprint_counts_every_shingle():
    text = "The cat sat on the mat the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text) == want
    assert simhash.text_fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.text_fingerprint(" \n ") == 0


def _near_prints(n, seed):
    """Invented fingerprints: some random, most a few bits from a few centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    out = {rng.getrandbits(64) for _ in range(n // 4)}
    while len(out) < n:
        x = rng.choice(centres)
        for _ in range(rng.randrange(9)):
            x ^= 1 << rng.randrange(64)
        out.add(x)
    return sorted(out)


@pytest.mark.parametrize(("big_cell", "groups"), [(4, 6), (10_000, 6), (4, 8), (10_000, 7)])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, big_cell, groups):
    # within one process, so that both ways to search a cell are taken
    monkeypatch.setattr(simhash, "_BIG_CELL", big_cell)
    x = np.array(_near_prints(500, big_cell), np.uint64)
    prints = spark.createDataFrame([(int(v),) for v in x.view(np.int64)], "x long")
    cells = simhash._cells(prints, 4, groups).orderBy("grid", "cell", "ones", "x").toPandas()
    a, b = simhash._link_cells(cells.grid.to_numpy(), cells.cell.to_numpy(), cells.ones.to_numpy(),
                               cells.x.to_numpy().view(np.uint64), 4)
    near = np.argwhere(np.triu(np.bitwise_count(x[:, None] ^ x[None, :]) <= 4, 1))
    want = _roots([(x[i], x[j]) for i, j in near], list(x))
    assert _roots(list(zip(a, b, strict=True)), list(x)) == want
    assert len(near) > 1000 and len(a) <= comb(groups, 4) * len(x)


def test_segment_counts_bound_the_differing_bits():
    a, b = (np.array(_near_prints(400, seed), np.uint64) for seed in (1, 2))
    b[::2] = a[::2] ^ np.uint64(0b1101 << 20)

    def steps(x, y):
        return sum(abs((int(x) >> s & 3).bit_count() - (int(y) >> s & 3).bit_count()) for s in range(0, 64, 2))

    counts = simhash._segment_counts(a), simhash._segment_counts(b)
    for bits in (2, 3, 30):
        want = [i for i in range(len(a)) if (int(a[i]) ^ int(b[i])).bit_count() <= bits]
        assert simhash._near(a, b, *counts, bits).tolist() == want
        assert all(steps(a[i], b[i]) <= bits for i in want)


def test_more_fingerprints_get_a_finer_grid():
    groups = [simhash._number_of_groups(10 ** n, 4) for n in range(2, 12)]
    assert groups == sorted(groups) and groups[0] == 6 and groups[-1] > 8


def test_near_duplicate_groups(spark):
    base = sentences(1, 30)
    near = [*base[:29], base[29].replace("w", "v", 1)]
    texts = [" ".join(sentences(2, 30)), " ".join(base), " ".join(base).upper(), "", " ".join(near), None]
    docs = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.text_fingerprint(t or "") for t in texts]
    want = _roots([(i, j) for i in range(6) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4], range(6))
    assert got == want
    assert {r.doc_id for r in simhash.one_of_each(docs).collect()} == set(want.values())


def _cut_lines(texts, least):
    """Brute force: cut a line if it is in a run of ``least`` lines that began
    earlier, and blank lines between such runs that follow each other."""
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if line.strip()]
        gone, before = set(), None
        for p in range(len(worded) - least + 1):
            run = tuple(lines[i] for i in worded[p:p + least])
            if run in seen:
                gone |= set(range(worded[p - (before == p - 1)], worded[p + least - 1] + 1))
                before = p
            seen.add(run)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


@pytest.mark.parametrize("least", [1, 2, 3, 4])
def test_repeated_line_runs(spark, least):
    rng, pool = random.Random(least), [*sentences(5, 6, 3), "", " "]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 14))) for _ in range(40)]
    texts = list(dict.fromkeys(texts))
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(documents(spark, texts), min_lines=least).collect()}
    assert [got[i] for i in range(len(texts))] == _cut_lines(texts, least)


def test_long_passages_of_few_lines(spark):
    long, half, other = sentences(11, 1, 50)[0], sentences(12, 2, 25), sentences(13, 8, 10)
    texts = ["\n".join([long, other[0], *half]), f"{other[1]}\n\n{long}\n{other[2]}", "\n".join([other[3], half[0], " ", half[1]]),
             f"{half[1]}\n{half[0]}", long, f"{long}\n{other[0]}\n{other[4]}", f"{other[5]}\n{other[0]}"]
    want = [texts[0], f"{other[1]}\n\n{other[2]}", other[3], texts[3], "", other[4], texts[6]]
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def _cut_passages(texts, width):
    seen, out = {}, []
    for i, text in enumerate(texts):
        words = text.split()
        for p in range(len(words) - width + 1):
            seen.setdefault(tuple(words[p:p + width]), i)
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        for p in range(len(words) - width + 1):
            if seen[tuple(words[p:p + width])] < i:
                gone |= set(range(p, p + width))
        out.append((" ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    return out


@pytest.mark.parametrize("width", [1, 5, 20, 50])
def test_repeated_passages(spark, width):
    rng, pool = random.Random(width), sentences(9, 12, width + 7, 50)
    texts = [" ".join(w for _ in range(rng.randrange(5)) for w in rng.choice(pool).split()[rng.randrange(9):]) for _ in range(30)]
    texts += ["", texts[3], texts[3] + " end", "w1 " * 120, "w1 " * 90]
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in
           passages.drop_repeated_passages(documents(spark, texts), window=width).collect()}
    assert [got[i] for i in range(len(texts))] == _cut_passages(texts, width)


def test_passage_that_most_documents_hold(spark, monkeypatch):
    monkeypatch.setattr(passages, "_SAMPLED", 2)
    common, own = sentences(3, 1, 60, 5000)[0], sentences(4, 60, 12, 5000)
    texts = [f"{a} {common} {a}" if i % 3 else a for i, a in enumerate(own)]
    sample = documents(spark, texts).selectExpr("doc_id as key", "text")
    assert len(passages._common(sample, lambda t, _: passages._window_hashes(passages._word_hashes(t.split()), 50))) == 11
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in
           passages.drop_repeated_passages(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _cut_passages(texts, 50)


def test_difference_covers_take_any_two_places_to_a_common_anchor():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    clashing = docs.withColumns({c: docs.doc_id for c in ("component_id", "fingerprint", "name", "place", "_x", "n_removed")})
    assert simhash.near_duplicates(clashing).count() == docs.count()
    assert simhash.one_of_each(clashing).columns == clashing.columns
    assert line_runs.drop_repeated_runs(clashing).count() == docs.count()
    assert passages.drop_repeated_passages(clashing).count() == docs.count()
    none = docs.limit(0)
    assert simhash.one_of_each(none).count() == 0
    assert line_runs.drop_repeated_runs(none).count() == 0
    assert passages.drop_repeated_passages(none).count() == 0
