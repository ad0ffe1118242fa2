"""Codes of vectors against comparison with every entry of every codebook."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from vitrine.llm import jobs
from vitrine.llm.vector_codes import SplitPointTree, encode_vectors
from vitrine.sources.tables import read_table


def plain_nearest(book, part):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes and error of each vector, and the codebooks, one step after the other."""
    whole = {k: [math.floor(4096 * x) for x in v] for k, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = defaultdict(list)
            for v in cut.values():
                near[plain_nearest(book, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*near[k])] if k in near else entry for k, entry in enumerate(book)]
    found = {k: [plain_nearest(books[p], v[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: ([c for _, c in f], sum(e for e, _ in f)) for k, f in found.items()}, books


def test_tree_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 16, 40):
        for spread in (2, 5, 1000, 1 << 26):  # small numbers give many ties and equal entries
            book, points = (rng.integers(-spread, spread, (n, 3)) for n in (size, 200))
            found, best = SplitPointTree(book).nearest(points)
            assert [(e, c) for c, e in zip(found.tolist(), best.tolist())] == [plain_nearest(book.tolist(), p) for p in points.tolist()]


def test_most_entries_are_ruled_out_unseen():
    rng = np.random.default_rng(2)
    centres = rng.integers(-10 ** 6, 10 ** 6, (64, 4))
    tree = SplitPointTree(centres)
    tree.nearest(centres[rng.integers(0, 64, 500)] + rng.integers(-50, 50, (500, 4)))
    assert tree.compared < 0.5 * 500 * 64


def test_codes_match_plain_version_on_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=16).astype(np.float32).tolist()) for k in range(60)]
    rows += [(100 + k, rows[0][1]) for k in range(30)]
    bad = [(200, None), (201, [None] + [1.0] * 15), (202, [math.nan] * 16), (203, [math.inf] + [0.0] * 15), (204, []), (205, [1.0] * 3)]
    table = spark.createDataFrame([(k, v, "old", "x") for k, v in rows + bad], "vec_id long, embedding array<float>, codes string, part string").repartition(5)
    coded, books = encode_vectors(table)
    expected, expected_books = plain_codes(rows)
    assert coded.columns == ["vec_id", "part", "codes", "code_error"]
    assert {r.vec_id: (r.codes, r.code_error) for r in coded.collect()} == expected
    assert [book.tolist() for book in books] == expected_books


@pytest.mark.parametrize("rows", [[], [(None, [1.0, 2.0])] * 2, [(1, [1e38, -1e38] * 4), (2, [0.0] * 8), (2, [0.5] * 8)]])
def test_few_and_extreme_vectors(spark, rows):
    coded, _ = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), entries=4)
    assert [(r.vec_id, r.code_error) for r in coded.collect()] == [(k, 0) for k, _ in rows]


def test_stored_vectors_match_plain_version(spark, odd):
    rows = [tuple(r) for r in read_table(spark, odd, "embeddings").select("vec_id", "embedding", "label").collect() if r.embedding]
    expected, books = plain_codes([(k, v) for k, v, _ in rows])
    of_label = defaultdict(int)
    for k, _, label in rows:
        of_label[label] += expected[k][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {tuple(r) for r in jobs.compressed_vectors(spark, odd).collect()} == {
        (k, "".join(f"{c:02x}" for c in expected[k][0]), expected[k][1], of_label[label], digest) for k, _, label in rows}
