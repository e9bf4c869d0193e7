"""The grid over vectors: recall at the threshold, how little is visited, and counts of links across cells."""

import numpy as np
import pytest

from coverlens.llm import vector_groups as vg


def _unit(x):
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    first, second = rng.random(6), rng.random(5)
    cells = list(vg.nearest_cells(first, second))
    assert sorted((i, j) for _, i, j in cells) == [(i, j) for i in range(6) for j in range(5)]
    assert [far for far, _, _ in cells] == sorted(first[i] + second[j] for i in range(6) for j in range(5))


def test_few_cells_hold_most_partners_and_their_share_falls():
    rng = np.random.default_rng(2)
    x = _unit(rng.normal(size=(6000, 32)))
    shares = []
    for cells in (25, 400):
        grid = vg.fit_grid(x[:3000], cells, threshold=0.93)
        aside = rng.normal(size=(3000, 32))
        aside = _unit(aside - (aside * x[3000:]).sum(1, keepdims=True) * x[3000:])
        visited, homes = grid.cells(x[3000:]), grid.cells(0.93 * x[3000:] + (1 - 0.93**2) ** 0.5 * aside)
        assert np.mean([home[0] in seen for home, seen in zip(homes, visited, strict=True)]) >= 0.9
        shares.append(np.mean([len(seen) for seen in visited]) / cells)
    assert shares[0] < 0.4 and shares[1] < shares[0] / 3


@pytest.mark.parametrize("part", [2048, 50])
def test_links_across_cells_and_lengths(spark, monkeypatch, part):
    monkeypatch.setattr(vg, "PART", part)
    monkeypatch.setattr(vg, "PER_CELL", 20)
    rng = np.random.default_rng(3)
    base = _unit(rng.normal(size=(500, 16)))
    near = _unit(base[:150] + rng.normal(size=(150, 16)) * 0.06)
    crowd = _unit(base[:1] + rng.normal(size=(160, 16)) * 0.05)
    short = rng.normal(size=(90, 3))
    vectors = [*base, *near, *crowd, *short, *short[:10]]
    # Floats as Spark stores them, so that both sides compare the same numbers.
    vectors = [np.float32(v).astype(float) for v in vectors]
    table = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int, node string")
    got = {r.vec_id: r for r in vg.group_vectors(table, 0.93).collect()}
    assert sorted(got) == list(range(len(vectors)))
    links = np.zeros((len(vectors), len(vectors)), bool)
    for at in (slice(0, 810), slice(810, None)):
        x = _unit(np.stack(vectors[at]))
        links[at, at] = x @ x.T >= 0.93
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links.sum(1)).all() and found.sum() >= 0.95 * links.sum() and found.sum() % 2 == 0
    assert all(got[i].component_id <= i and got[i].kept == (got[i].component_id == i) for i in got)
    assert {got[i].component_id for i in range(650, 810)} == {got[0].component_id}
