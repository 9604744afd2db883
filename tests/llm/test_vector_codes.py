"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.vector_codes import BoxTree, compress_vectors, nearest_spans


def nearest(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 700), st.integers(1, 256), st.integers(1, 9), st.sampled_from([1, 3, 1000]), st.booleans())
def test_walking_both_trees_finds_the_nearest_entries(seed, n, k, width, size, copies):
    draw = np.random.default_rng(seed)
    points, entries = draw.integers(-size, size + 1, (n, width)), draw.integers(-size, size + 1, (k, width))
    if copies:
        points[: n // 2], entries[: k // 2] = points[0], entries[0]
    tree = BoxTree(points, 8)
    first, end, entry = nearest_spans(tree, BoxTree(entries, 1))
    assert first[0] == 0 and end[-1] == n and (first[1:] == end[:-1]).all()
    assert (np.repeat(entry, end - first) == nearest(points[tree.order], entries)).all()
    assert (tree.sums[end] - tree.sums[first]).sum(axis=0).tolist() == points.sum(axis=0).tolist()


def test_codes_equal_lloyd_rounds_over_all_pairs(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-50, 50, (400, 8))
    vectors[100:250] = vectors[100]  # many copies
    rows = [(i, v.tolist(), "x", i) for i, v in enumerate(vectors)]
    found, codebooks = compress_vectors(spark.createDataFrame(rows[::-1], "vec_id long, vector array<long>, code string, n long"), entries=16)
    parts = vectors.reshape(-1, 4, 2)
    books = parts[:16].transpose(1, 0, 2).copy()
    for _ in range(4):
        for p in range(4):
            entry = nearest(parts[:, p], books[p])
            for k in set(entry.tolist()):
                own = parts[entry == k, p]
                books[p, k] = own.sum(axis=0) // len(own)
    assert (codebooks == books).all()
    codes = np.stack([nearest(parts[:, p], books[p]) for p in range(4)], axis=1)
    error = sum(((parts[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(4))
    assert sorted(found.columns) == ["code", "error", "n", "vec_id", "vector"]
    got = {r["vec_id"]: (list(r["code"]), r["error"]) for r in found.collect()}
    assert got == {i: (codes[i].tolist(), int(error[i])) for i in range(400)}


def test_short_repeated_and_missing_vectors(spark):
    kinds = "vec_id long, vector array<long>"
    found, codebooks = compress_vectors(spark.createDataFrame([(1, [1, 2, 3, 4, 5]), (1, [1, 2, 3, 4, 5]), (2, []), (None, [9])], kinds))
    assert codebooks.shape == (4, 4, 2)
    assert sorted((len(r["vector"]), r["error"]) for r in found.collect()) == [(8, 0)] * 4
    found, codebooks = compress_vectors(spark.createDataFrame([], kinds))
    assert found.count() == 0 and codebooks.size == 0
