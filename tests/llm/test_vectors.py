"""Near-duplicate embeddings against all exact cosines of built vectors."""

from __future__ import annotations

import numpy as np

from dealbook.llm.vectors import near_duplicates


def exact(rows, least):
    ids, label, unit = [], [], []
    for i, v, k in rows:
        x = np.array([np.nan if c is None else c for c in v or [0]], float)
        if k is not None and np.isfinite(x).all() and x.any():
            x = x / np.abs(x).max()
            ids.append(i), label.append(k), unit.append(np.r_[x / np.linalg.norm(x), np.zeros(16 - len(x))])
    links = {i: 0 for i, _, _ in rows}
    group = {i: i for i in links}
    x, label = np.stack(unit), np.array(label)
    near = (x @ x.T >= least) & (label[:, None] == label[None, :])
    for a in range(len(ids)):
        links[ids[a]] = int(near[a].sum()) - 1
        old = {group[ids[b]] for b in np.flatnonzero(near[a])}
        group = {k: min(old) if g in old else g for k, g in group.items()}
    return links, group


def test_links_and_groups(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((60, 16))
    rows = []
    for i in range(900):
        v = centres[i % 60] + rng.standard_normal(16) * (0.05 if i % 2 else 1.0)
        rows.append((i, v.tolist(), int(i % 3)))
    rows += [(1000 + i, rows[1][1], 1) for i in range(80)]  # copies
    rows += [(1100, [2 * c for c in rows[1][1]], 1), (1101, [1e-200, 0.0], 2), (1102, [1e200, -0.0], 2)]
    rows += [(1200, None, 1), (1201, [], 1), (1202, [0.0] * 16, 1), (1203, [None, 1.0], 1),
             (1204, [float("nan"), 1.0], 1), (1205, [float("inf"), 1.0], 1), (1206, rows[1][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    links, group = exact(rows, 0.98)
    assert sum(links.values()) > 5_000
    for leaf_rows, recall in ((10_000, 1.0), (60, 0.9)):
        got = near_duplicates(table, leaf_rows=leaf_rows).collect()
        assert len(got) == len(rows)
        assert all(r.n_links <= links[r.vec_id] for r in got)
        assert sum(r.n_links for r in got) >= recall * sum(links.values())
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
        if recall == 1.0:
            assert {r.vec_id: r.component_id for r in got} == group


def test_large_groups_of_close_directions(spark):
    base = np.linspace(1, 2, 8)
    for step, groups in ((1e-4, 1), (1e-9, 8)):
        rows = [(i, (base + step * i).tolist(), 0) for i in range(300)]
        table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
        got = near_duplicates(table, leaf_rows=50, trees=2).collect()
        assert len(got) == 300 and len({r.component_id for r in got}) <= groups


def test_all_links_of_many_unequal_near_copies(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((6_000, 64))
    x[:5_000] = x[0] + 0.08 * x[:5_000]  # every two of them link
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(1) - 1
    assert expected[:5_000].min() == 4_999
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x.tolist())],
                                  "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicates(table).collect()}
    assert [got[i].n_links for i in range(6_000)] == expected.tolist()
    assert {got[i].component_id for i in range(5_000)} == {0}


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert near_duplicates(table).collect() == []
