"""Exact hard negative mining that uses spanning-tree bounds to prune most inner products for similar anchors.

The anchors in a block are connected by a minimum spanning tree. By Cauchy-Schwarz, a candidate's scores for an anchor
and for its parent differ by at most the edge length times the candidate's norm. During traversal, a candidate is
rescored only if that interval overlaps one of the anchor's score windows; otherwise it propagates to the children.

Anchors and candidates are partitioned into blocks regardless of label. Each pair of blocks (a tile) is one group of
bounded size that returns only its top-k rows.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from runrate.llm.arrays import positions_in_row, row_indices
from runrate.llm.skew import shuffle_partitions
from runrate.operators.selection import sort_with_row_numbers
from runrate.storage.workspace import materialise

_TILE_KEYS = ("anchor_block", "row_block")
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")
# Widen bounds by this fraction of the maximum possible score, which far exceeds any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


class SpanningTree(NamedTuple):
    """A tree stored as each anchor's `parent` index (-1 for the root) and the length of the `edge` to that parent."""

    parent: np.ndarray
    edge: np.ndarray


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_anchors: int = 4096,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the top-scoring negatives for each (anchor, positive) pair, within a window below the positive's score.

    `embeddings` has `vec_id`, `embedding` and `label`, and `is_anchor` is a predicate on its columns. Each component x
    is quantised to floor(`scale` * x), and a score is the exact inner product with the anchor. Rows are ranked by
    descending score, breaking ties by smallest id. An anchor's positives are the top-ranked other rows with the same
    label. A negative has a different label and scores within the `window_percent` range of the positive's score, so a
    positive that scores below 0 has no negatives.
    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the smallest (label, vector). Other columns are
    ignored, and empty input returns no rows. Raises `ValueError` if norms are so large that a score could reach 2^62.
    """
    if not 0 <= window_percent[0] < window_percent[1] <= 100:
        raise ValueError("the window must be a range within 0 to 100 percent")
    valid_df = materialise(_filter_valid_embeddings(embeddings, is_anchor, scale))
    stat_exprs = (
        "count(*)",
        "count_if(is_anchor)",
        "coalesce(max(size(vector)), 0)",
        "coalesce(max(square), 0)",
    )
    n_rows, n_anchors, dimensions, max_squared_norm = valid_df.selectExpr(
        *stat_exprs
    ).first()
    if max_squared_norm >= 2**62:
        raise ValueError(f"at scale {scale}, scores may not fit into 64 bits")
    # No partial sum of an inner product exceeds the largest squared norm, so this dtype represents them all exactly.
    exact_dtype = (
        np.float32
        if max_squared_norm < 2**23
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )

    def get_vectors(block: pa.Table) -> np.ndarray:
        return _to_matrix(block["vector"].combine_chunks(), dimensions, exact_dtype)

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        return pa.table(
            {
                "vec_id": block["vec_id"],
                **build_spanning_tree(get_vectors(block))._asdict(),
            }
        )

    def find_positives(anchors: pa.Table, block: pa.Table) -> Iterator[tuple]:
        ids = block["vec_id"].to_numpy()
        labels = block["label"].to_numpy()
        anchor_ids = anchors["vec_id"].to_numpy()
        anchor_labels = anchors["label"].to_numpy()
        vectors = get_vectors(block)
        queries = get_vectors(anchors)
        for label in np.intersect1d(anchor_labels, labels):
            candidate_ids = ids[labels == label]
            candidate_vectors = vectors[labels == label]
            for anchor in np.flatnonzero(anchor_labels == label):
                scores = (candidate_vectors @ queries[anchor]).astype(np.int64)
                top_k = _top_k_indices(
                    scores, candidate_ids != anchor_ids[anchor], n_positives
                )
                yield anchor_ids[anchor], candidate_ids[top_k], scores[top_k]

    def find_negatives(anchors: pa.Table, block: pa.Table) -> Iterator[tuple]:
        ids = block["vec_id"].to_numpy()
        labels = block["label"].to_numpy()
        anchor_ids, anchor_labels, positives = (
            anchors[name].to_pylist() for name in ("vec_id", "label", "positives")
        )
        windows = [
            [
                _score_window(positive["score"], *window_percent)
                for positive in group or ()
            ]
            for group in positives
        ]
        tree = SpanningTree(anchors["parent"].to_numpy(), anchors["edge"].to_numpy())
        for anchor, rescored, scores in rescore_overlapping(
            get_vectors(anchors), tree, windows, get_vectors(block)
        ):
            label_differs = labels[rescored] != anchor_labels[anchor]
            for positive, (min_score, max_score) in zip(
                positives[anchor] or (), windows[anchor]
            ):
                top_k = _top_k_indices(
                    scores,
                    label_differs & (scores >= min_score) & (scores <= max_score),
                    n_negatives,
                )
                yield anchor_ids[anchor], positive["id"], positive["score"], ids[
                    rescored[top_k]
                ], scores[top_k]

    # Sorting by label tends to put similar anchors in the same block, which keeps the tree edges short.
    anchors = sort_with_row_numbers(valid_df.where("is_anchor"), ["label", "vec_id"])
    anchors = anchors.selectExpr(
        "vec_id",
        "label",
        "vector",
        f"int((row_no - 1) DIV {block_anchors}) AS anchor_block",
    )
    tiles = _TileGrid(
        valid_df, n_anchors // block_anchors + 1, n_rows // block_rows + 1
    )
    top_positives = _top_k_per_group(
        tiles.search(anchors, find_positives, _POSITIVE_COLUMNS),
        ["anchor_id"],
        "positive",
        n_positives,
    )
    positives_agg = expr(
        "collect_list(struct(positive_id AS id, positive_score AS score)) AS positives"
    )
    enriched_anchors = anchors.join(
        top_positives.groupBy(col("anchor_id").alias("vec_id")).agg(positives_agg),
        "vec_id",
        "left",
    ).join(
        anchors.groupBy("anchor_block").applyInArrow(
            build_tree, "vec_id long, parent long, edge double"
        ),
        "vec_id",
    )
    top_negatives = _top_k_per_group(
        tiles.search(materialise(enriched_anchors), find_negatives, _NEGATIVE_COLUMNS),
        _POSITIVE_COLUMNS,
        "negative",
        n_negatives,
    )
    return top_negatives.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def build_spanning_tree(anchors: np.ndarray) -> SpanningTree:
    """Build a minimum spanning tree with Prim's algorithm, rooted at the first vector."""
    parent = np.full(len(anchors), -1)
    min_distance = np.full(len(anchors), np.inf)
    unvisited, current = np.arange(1, len(anchors)), 0
    while len(unvisited):
        distances = np.linalg.norm(
            (anchors[unvisited] - anchors[current]).astype(float), axis=1
        )
        is_closer = distances < min_distance[unvisited]
        parent[unvisited[is_closer]], min_distance[unvisited[is_closer]] = (
            current,
            distances[is_closer],
        )
        current = unvisited[min_distance[unvisited].argmin()]
        unvisited = unvisited[unvisited != current]
    return SpanningTree(parent, np.where(parent < 0, 0, min_distance))


def rescore_overlapping(
    anchors: np.ndarray,
    tree: SpanningTree,
    windows: list[list[tuple[int, int]]],
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor with the indices and exact scores of candidates whose bounds overlap one of its windows.

    The largest subtree is visited last, so the stack holds the bounds of only O(log n) anchors at a time.
    """
    norms = np.linalg.norm(candidates.astype(float), axis=1)
    tolerance = _BOUND_TOLERANCE * np.linalg.norm(anchors.astype(float), axis=1).max()
    children = _children_by_subtree_size(tree.parent)
    unbounded = np.full(len(candidates), np.inf)
    stack = [(0, -unbounded, unbounded)]
    while stack:
        anchor, lower, upper = stack.pop()
        max_delta = (tree.edge[anchor] + tolerance) * norms
        lower, upper, overlaps = (
            lower - max_delta,
            upper + max_delta,
            np.zeros(len(candidates), bool),
        )
        for min_score, max_score in windows[anchor]:
            if min_score <= max_score:
                overlaps |= (lower <= max_score) & (upper >= min_score)
        rescored = np.flatnonzero(overlaps)
        lower[rescored] = upper[rescored] = scores = (
            candidates.take(rescored, 0) @ anchors[anchor]
        ).astype(np.int64)
        yield anchor, rescored, scores
        stack += [(child, lower, upper) for child in children[anchor]]


class _TileGrid(NamedTuple):
    """The cross product of `anchor_blocks` and `row_blocks`, with rows hash-partitioned into blocks by id."""

    rows: DataFrame
    anchor_blocks: int
    row_blocks: int

    def search(
        self,
        anchors: DataFrame,
        search_func: Callable[[pa.Table, pa.Table], Iterator[tuple]],
        columns: tuple[str, ...],
    ) -> DataFrame:
        """Apply `search_func` to each tile, with both sides sorted by id. It yields tuples of ints or int arrays."""

        def explode_block_ids(n_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(n_blocks - 1)))

        def search_tile(tile_anchors: pa.Table, block: pa.Table) -> pa.Table:
            results = [np.zeros((len(columns), 0), np.int64)]
            if len(tile_anchors) and len(block):
                matches = search_func(
                    tile_anchors.sort_by("vec_id"), block.sort_by("vec_id")
                )
                results += [np.stack(np.broadcast_arrays(*match)) for match in matches]
            return pa.table([*np.hstack(results)], list(columns))

        row_block = (
            pmod(xxhash64("vec_id"), lit(self.row_blocks))
            .cast("int")
            .alias("row_block")
        )
        anchor_block = explode_block_ids(self.anchor_blocks).alias("anchor_block")
        candidates = self.rows.select(
            "vec_id", "label", "vector", row_block, anchor_block
        )
        # Set the partition count explicitly: tiles are compute-heavy for their size, which AQE coalescing ignores.
        n_partitions = min(
            4 * self.anchor_blocks * self.row_blocks, shuffle_partitions(candidates)
        )
        sides = (
            anchors.withColumn("row_block", explode_block_ids(self.row_blocks)),
            candidates,
        )
        left, right = (
            side.repartition(n_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in columns)
        )


def _filter_valid_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    return (
        embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .where("forall(embedding, x -> abs(double(x)) < double('Infinity'))")
        .select(
            col("vec_id").cast("long"),
            struct(
                "label",
                expr(
                    f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
                ),
            ).alias("row"),
            is_anchor.alias("is_anchor"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"), bool_or("is_anchor").alias("is_anchor"))
        .selectExpr(
            "vec_id",
            "row.*",
            "is_anchor",
            "aggregate(row.vector, 0D, (sum, x) -> sum + pow(x, 2)) AS square",
        )
    )


def _score_window(score: int, low_percent: int, high_percent: int) -> tuple[int, int]:
    """Return the inclusive integer bounds of the range between two percentages of `score`."""
    return -(-low_percent * score // 100), high_percent * score // 100


def _top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], prefix: str, k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(f"{prefix}_score"), f"{prefix}_id")
    )
    return df.withColumn("rank", rank).where(col("rank") <= k)


def _to_matrix(vectors: pa.ListArray, dimensions: int, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[row_indices(lengths), positions_in_row(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _top_k_indices(scores: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores where `mask` is true, breaking ties by lowest index."""
    indices = np.flatnonzero(mask)
    if len(indices) > k > 0:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _children_by_subtree_size(parents: np.ndarray) -> list[list[int]]:
    """Return each anchor's children, sorted by descending subtree size."""
    children = [[] for _ in parents]
    sizes = np.ones(len(parents), int)
    bfs_order = [0]
    for child, parent in enumerate(parents[1:], 1):
        children[parent].append(child)
    for anchor in bfs_order:
        bfs_order += children[anchor]
    for anchor in bfs_order[:0:-1]:
        sizes[parents[anchor]] += sizes[anchor]
    return [sorted(siblings, key=lambda child: -sizes[child]) for siblings in children]
