"""Links and components of embeddings against all cosines at once; vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from rfmlens.llm import embedding_dedup


def plain(rows, threshold=0.95):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links, component = {i: set() for i, _ in rows}, {i: i for i, _ in rows}
    for i, v in usable:
        for j, w in usable:
            if i != j and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
    changed = True
    while changed:
        changed = False
        for i in links:
            least = min([component[i], *(component[j] for j in links[i])])
            changed |= least < component[i]
            component[i] = least
    return sorted((i, len(links[i]), component[i], component[i] == i) for i, _ in rows)


def made_up(n_groups=25, width=24):
    draw = np.random.default_rng(1)
    rows = []
    for group in range(n_groups):
        centre = draw.normal(size=width)
        for _ in range(group + 1):
            rows.append((len(rows), (centre + draw.normal(size=width) * 0.25).tolist()))
    rows += [(1000 + i, rows[40][1]) for i in range(20)]
    odd = [None, [], [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] + [1.0] * (width - 1), [1.0, 1.0], [1.0, 1.01], [-1.0, -1.0]]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)] + [rows[3], rows[3]]


def linked(spark, rows):
    got = embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    return sorted(map(tuple, got.collect()))


def test_links_equal_all_cosines(spark, monkeypatch):
    rows = made_up()
    assert linked(spark, rows) == plain(rows)
    monkeypatch.setattr(embedding_dedup, "TILE", 15)
    assert linked(spark, rows) == plain(rows)


def test_tiles_are_sent_in_turns_of_limited_size(spark, monkeypatch):
    rows, sent, compare = made_up(), [], embedding_dedup._compare

    def counted(tiles, *args):
        sent.append(tiles.count())
        return compare(tiles, *args)

    for name, value in {"TILE": 30, "BLOCK": 7, "TURN": 10, "_compare": counted}.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    assert linked(spark, rows) == plain(rows)
    assert len(sent) > 2 and max(sent) < 4 * len(rows) < sum(sent)


def test_negative_zeros_equal_zeros(spark):
    rows = [(1, [0.0, 1.0, 2.0]), (2, [-0.0, 1.0, 2.0]), (3, [-0.0, 1.0, 2.001]), (4, [5.0, -0.0, -0.0])]
    assert linked(spark, rows) == plain(rows) == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)]


def test_no_rows_and_no_id(spark):
    assert linked(spark, []) == []
    assert linked(spark, [(None, [1.0, 2.0])]) == [(None, 0, None, True)]


def test_report_over_a_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_dedup.embedding_link_report(spark, sf001).collect())) == plain(rows)
