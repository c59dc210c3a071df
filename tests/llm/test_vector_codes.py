"""Vector codes against a plain version in Python integers; vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from rfmlens.llm import vector_codes


def plain(rows, n_parts=4, n_entries=256, rounds=4):
    """vec_id, code, error and label_error of every usable row, and the codebooks' digest."""
    kept = [(i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    whole = [[math.floor(1024 * x) for x in v] for _, v, _ in kept]
    width = len(whole[0]) // n_parts
    cut = [[v[p * width:(p + 1) * width] for p in range(n_parts)] for v in whole]
    first = sorted(range(len(kept)), key=lambda k: kept[k][:2])[:n_entries]
    books = [[cut[k][p] for k in first] for p in range(n_parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min(range(len(first)), key=lambda e: (far(v[p], books[p][e]), e)) for p in range(n_parts)] for v in cut]
    for _ in range(rounds):
        codes = assign()
        for p in range(n_parts):
            members = defaultdict(list)
            for v, code in zip(cut, codes):
                members[code[p]].append(v[p])
            for e, own in members.items():
                books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    codes, by_label = assign(), defaultdict(int)
    errors = [sum(far(v[p], books[p][c[p]]) for p in range(n_parts)) for v, c in zip(cut, codes)]
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, bytes(c), e, by_label[label]) for (i, _, label), c, e in zip(kept, codes, errors)), digest


def got(spark, rows, **how):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    coded, books = vector_codes.compress(vectors, **how)
    found = vector_codes.with_group_error(coded).select("vec_id", "code", "error", "label_error").collect()
    return sorted((i, bytes(c), e, s) for i, c, e, s in found), books.digest()


def made_up(n, width=16):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, width))
    rows = [(int(i), (centres[i % 12] + draw.normal(size=width) * 0.1).round(3).tolist(), int(i % 5) or None) for i in draw.permutation(n)]
    return rows + [(n + k, rows[0][1], 9) for k in range(n // 3)]


@pytest.mark.parametrize("how", [{}, {"n_entries": 20}, {"n_entries": 7, "rounds": 1}])
def test_codes_equal_a_plain_version(spark, how):
    rows = made_up(600)
    odd = [None, [], [None] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15]
    assert got(spark, rows + [(9000 + i, v, 1) for i, v in enumerate(odd)], **how) == plain(rows, **how)


def test_few_equal_and_large_vectors(spark):
    same = [(i, [1.0, -2.0, 0.0, 3.5], None) for i in range(5)]
    assert got(spark, same) == plain(same)
    large = [(1, [5e4, 0.0, 1.0, -6e4], 1), (2, [5e4, 1.0, 1.0, -6.1e4], 1), (3, [0.0, 0.1, -0.1, 4.0], 2), (4, [0.0, 0.1, -0.2, 4.0], 2)]
    assert got(spark, large, n_entries=2) == plain(large, n_entries=2)


def test_rings_find_what_all_distances_find():
    draw = np.random.default_rng(3)
    entries, parts = draw.integers(-50, 50, (40, 3)), draw.integers(-60, 60, (3000, 3))
    own = draw.integers(0, 40, 3000)
    reach = np.array([((parts[own == e] - entries[e]) ** 2).sum(axis=1).max() ** 0.5 for e in range(40)])
    assert (vector_codes.reassign(parts, own, entries, np.ceil(reach)) == vector_codes.nearest(parts, entries)).all()


def test_no_rows_other_columns_and_other_lengths(spark):
    assert got(spark, [])[0] == []
    kind = "vec_id long, embedding array<double>, code string, `a.b` int, row int, parts int"
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], "x", 7, 8, 9), (2, [1.0, 2.0], "y", 7, 8, 9), (None, [1.0, 2.0, 3.0, 4.0, 6.0], "z", 1, 2, 3)]
    coded, _ = vector_codes.compress(spark.createDataFrame(rows, kind))
    assert coded.columns == ["vec_id", "a.b", "row", "parts", "code", "error"]
    assert sorted((r["vec_id"] or 0, r["a.b"], r["row"], r["parts"], r["error"]) for r in coded.collect()) == [(0, 1, 2, 3, 512 ** 2), (1, 7, 8, 9, 512 ** 2)]
