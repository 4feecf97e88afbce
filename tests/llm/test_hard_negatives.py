from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from runrate.llm.hard_negatives import (
    mine_hard_negatives,
    rescore_overlapping,
    build_spanning_tree,
)
from tests.llm.corpora import rows_of

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)
INVALID_ROWS = [
    (None, 0, [1.0]),
    (-1, None, [1.0]),
    (-2, 0, None),
    (-3, 0, [1.0, None]),
    (-4, 1, [nan]),
    (-5, 1, [-inf]),
]


def make_embeddings(spark, rows):
    table = pa.table([*map(list, zip(*rows, *INVALID_ROWS))], schema=SCHEMA)
    extra_cols = (
        lit("extra").alias(name)
        for name in ("rank", "vector", "row", "is_anchor", "x", "a.b")
    )
    return spark.createDataFrame(table).repartition(3).select("*", *extra_cols)


def brute_force_negatives(rows):
    rows = [
        (vec_id, label, [floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    for anchor_id, anchor_label, anchor in (row for row in rows if row[0] % 5 == 0):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for pos_id, pos_score in positives[:5]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ]
            for rank, (vec_id, score) in enumerate(hard_negatives[:5], 1):
                yield anchor_id, pos_id, rank, vec_id, pos_score, score


def make_clustered_vectors(count, noise_std, seed):
    centroids = np.random.default_rng(0).normal(size=(8, 12))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(8, size=count)] + noise_std * rng.normal(
        size=(count, 12)
    )


@pytest.mark.parametrize(
    "size", [0.004, 30, 500_000], ids=["ties", "double", "integer"]
)
def test_negatives_match_brute_force_across_blocks_and_magnitudes(spark, size):
    rows = [
        (n, n % 3, vector)
        for n, vector in enumerate(
            (make_clustered_vectors(200, 0.1, 1) * size).tolist()
        )
    ]
    # Edge cases: duplicate, empty and short vectors, a single-row label, and a label with two opposite vectors.
    rows += [(200, 1, rows[0][2]), (205, 0, []), (210, 2, [size]), (215, 7, rows[1][2])]
    rows += [(220, 8, rows[2][2]), (221, 8, [-x for x in rows[2][2]])]
    embeddings_df = make_embeddings(spark, [*rows, *rows[:20], (3, 9, [0.0])])
    negatives_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 5 == 0, block_anchors=20, block_rows=64
    )
    assert rows_of(negatives_df) == sorted(brute_force_negatives(rows)) != []


def test_spanning_tree_weight_matches_kruskal():
    points = np.vstack([make_clustered_vectors(40, 0.3, 2)] * 2)
    tree = build_spanning_tree(points)
    components = np.arange(len(points))
    mst_weight = 0
    for distance, a, b in sorted(
        (np.linalg.norm(points[a] - points[b]), a, b)
        for a in range(80)
        for b in range(a)
    ):
        if components[a] != components[b]:
            components[components == components[a]], mst_weight = (
                components[b],
                mst_weight + distance,
            )
    assert tree.edge.sum() == pytest.approx(mst_weight)
    assert tree.edge[1:] == pytest.approx(
        np.linalg.norm(points - points[tree.parent], axis=1)[1:]
    )


def test_bounds_prune_most_dot_products_for_nearby_anchors_without_losing_recall():
    anchors, candidates = (
        np.floor(256 * make_clustered_vectors(count, 0.03, count))
        for count in (200, 1000)
    )
    exact_scores = anchors @ candidates.T
    windows = [
        [(int(0.8 * max_score), int(max_score))]
        for max_score in exact_scores.max(axis=1)
    ]
    results = list(
        rescore_overlapping(anchors, build_spanning_tree(anchors), windows, candidates)
    )
    assert sorted(anchor for anchor, _, _ in results) == list(range(200))
    for anchor, rescored, scores in results:
        assert (scores == exact_scores[anchor, rescored]).all()
        assert set(
            np.flatnonzero(exact_scores[anchor] >= windows[anchor][0][0])
        ) <= set(rescored)
    assert sum(len(rescored) for _, rescored, _ in results) < 0.25 * exact_scores.size


def test_invalid_rows_yield_no_negatives_and_potential_score_overflow_raises(spark):
    assert mine_hard_negatives(make_embeddings(spark, []), lit(True)).isEmpty()
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(make_embeddings(spark, [(0, 0, [1e30])]), lit(True))
