"""Clusters and hard negatives against plain versions on small made-up vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from stancegrid.llm import centroids, hard_negatives

SCHEMA = "vec_id long, label int, vector array<bigint>, block string, cluster int"


def made_up(seed, n, size, ids=None):
    """Vectors in a few loose groups, with exact copies and ties."""
    draw = random.Random(seed)
    middles = [[draw.randint(-40, 40) for _ in range(size)] for _ in range(4)]
    rows = [(i, draw.randrange(3), [m + draw.randint(-9, 9) for m in draw.choice(middles)]) for i in range(n)]
    return rows + [(n + i, draw.randrange(3), rows[0][2]) for i in range(n // 4)]


def test_points_next_to_each_other_on_the_curve_are_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = [bytes(key) for key in hard_negatives.hilbert_keys(grid, bits)]
        assert len(set(keys)) == len(grid)
        path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, anchor_ids, positives, negatives, least, most):
    found = []
    for a, label, vector in rows:
        if a in anchor_ids:
            scored = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a]
            best = sorted((s, i) for s, i, other in scored if other == label)[:positives]
            for p, positive in best:
                inside = sorted((s, i) for s, i, other in scored if other != label and least * -p <= 100 * -s <= most * -p)
                found += [(a, positive, r + 1, i, -p, -s) for r, (s, i) in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_hard_negatives_equal_a_plain_search(spark, block_rows):
    rows = made_up(3, 160, 6)
    table = spark.createDataFrame([(*r, "b", 0) for r in rows], SCHEMA)
    odd = spark.createDataFrame([(None, 1, [1] * 6, "", 0), (900, None, [1] * 6, "", 0), (901, 1, None, "", 0)], SCHEMA)
    anchors = table.where("vec_id % 5 = 0")
    found = hard_negatives.mine_hard_negatives(
        table.union(odd), anchors.union(anchors).union(odd), positives=4, negatives=2, block_rows=block_rows
    )
    want = plain_negatives(rows, {r[0] for r in rows if r[0] % 5 == 0}, 4, 2, 50, 95)
    assert want and sorted(tuple(r) for r in found.collect()) == want


def test_shorter_vectors_lack_only_zeros(spark):
    rows = [(0, 1, [3, 4]), (1, 1, [2]), (2, 2, [1, 0, 9]), (3, 1, [3, 4, 0])]
    table = spark.createDataFrame([(*r, "b", 0) for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 6, 3)]


def test_blocks_out_of_reach_are_not_read(spark):
    far = [(i, 1, [100 + i % 3, 0]) for i in range(64)] + [(100 + i, 2, [0, 100 + i % 3]) for i in range(64)]
    table = spark.createDataFrame(far, "vec_id long, label int, vector array<bigint>")
    blocks = hard_negatives.in_blocks(table, 16)
    window = {"least": hard_negatives.F.array(hard_negatives.F.lit(9000)), "most": hard_negatives.F.array(hard_negatives.F.lit(20000))}
    anchors = hard_negatives.in_blocks(table.where("vec_id = 0").withColumns(window), 16, ("least", "most"))
    assert hard_negatives.block_reads(anchors, blocks, same_label=False).count() == 0
    assert 4 <= hard_negatives.block_reads(anchors, blocks, same_label=True).count() < blocks.count()


def plain_clusters(rows, clusters, rounds):
    vectors = np.array([v for _, _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centres = vectors[order[:clusters]]
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        if left:
            centres = np.array([vectors[best == c].sum(axis=0) // max(1, (best == c).sum()) if (best == c).any() else centres[c] for c in range(len(centres))])
    return {rows[i][0]: (int(best[i]), int(distances[i, best[i]])) for i in range(len(rows))}, centres.tolist()


@pytest.mark.parametrize("width, clusters", [(64, 5), (4, 5), (3, 40)])
def test_clusters_equal_plain_lloyd(spark, width, clusters):
    rows = made_up(7, 120, 10)
    table = spark.createDataFrame([(*r, "b", 0) for r in rows], SCHEMA)
    odd = spark.createDataFrame([(None, 1, [1] * 10, "", 0), (900, 1, None, "", 0), (901, 1, [1], "", 0)], SCHEMA)
    found, centres = centroids.cluster_vectors(table.union(odd), clusters, 2, 10, width)
    want, want_centres = plain_clusters(rows, clusters, 2)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
    parts = {(r["cluster"], r["block"]): r["part"] for r in centres.collect()}
    blocks = -(-10 // width)
    assert [sum((parts[c, b] for b in range(blocks)), []) for c in range(len(want_centres))] == want_centres


def test_empty_tables_and_few_vectors(spark):
    table = spark.createDataFrame([(1, 1, [1, 2], "", 0), (2, 1, [1, 2], "", 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, table).count() == 0
    assert centroids.cluster_vectors(table.limit(0), dimensions=2)[0].count() == 0
    found = centroids.cluster_vectors(table, dimensions=2)[0].collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == [(1, 0, 0), (2, 0, 0)]
