"""Packs documents into sequences of fixed capacity by best-fit decreasing (Ding et al., ICML 2024).

Pieces of equal length are interchangeable, and there are at most `capacity` distinct lengths, so best fit runs once
on the length histogram, updating whole ranges of equally filled sequences at a time. The resulting plan maps the
n-th piece of each length to a sequence, and Spark applies it with a join. The result matches a single sequential pass
over the corpus, with no waste at partition boundaries, and the plan's size depends only on the capacity.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from runrate.llm.arrays import counts_to_offsets, positions_in_row, to_binary_array
from runrate.llm.corpus import Columns, column, map_texts, select_texts
from runrate.llm.skew import salted_row_number
from runrate.llm.tokenizing import broadcast_encoder
from runrate.operators.joins import apply_join_hint
from runrate.storage.workspace import materialise

_SLICE_BYTES = 4 << 20


class Placement(NamedTuple):
    """Assigns the pieces of one length with ranks in [`first_rank`, `end_rank`) to consecutive sequences.

    Starting with `first_sequence`, every sequence receives `each` pieces, beginning at token offset `filled`.
    """

    piece_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    filled: int


class OpenSequences:
    """Sequence ranges indexed by free space, using a segment tree that tracks the maximum free space under each node."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        """Register a range of sequences that can each hold `free_space` more tokens."""
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting `(free_space, sequences)` for `length` in logarithmic time, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    A sequence that just received a piece remains the best fit for the next piece of that length while it has space.
    Each length adds at most two sequence ranges, so the running time does not grow with the piece counts.
    """
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    plan = []
    for length in sorted(length_counts, reverse=True):
        rank = 0
        while n_remaining := length_counts[length] - rank:
            free_space, sequences = open_sequences.take_tightest(length) or (
                capacity,
                None,
            )
            per_seq = min(free_space // length, n_remaining)
            if sequences is None:
                sequences = range(
                    n_sequences, n_sequences := n_sequences + n_remaining // per_seq
                )
            used = sequences[: n_remaining // per_seq]
            plan.append(
                Placement(
                    length,
                    rank,
                    rank := rank + per_seq * len(used),
                    used[0],
                    per_seq,
                    capacity - free_space,
                )
            )
            open_sequences.add(free_space, sequences[len(used) :])
            open_sequences.add(free_space - per_seq * length, used)
    return plan


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_dtype: str = "<u4"
) -> DataFrame:
    """Tokenize each text, append end-of-text id 0, and split texts over `capacity` into full pieces plus a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as raw
    integers of the NumPy type `id_dtype`, which must be wide enough for every id. A null or empty text yields one
    piece with only the end-of-text id. Rows are not deduplicated. Rows with a null id and extra columns are dropped.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_encoder().encode(batch["text"])
        if ids.max() > np.iinfo(id_dtype).max:
            raise ValueError(f"id {ids.max()} does not fit into {id_dtype}")
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        piece_idx = positions_in_row(piece_counts)
        lengths = np.minimum(
            np.repeat(token_counts, piece_counts) - piece_idx * capacity, capacity
        )
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(
                ids.astype(id_dtype, copy=False), counts_to_offsets(lengths)
            ),
        }

    return map_texts(
        select_texts(docs),
        encode_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns, such as `ids`, are passed through; existing
    `sequence_id` and `offset` columns are replaced. Ties between pieces of equal length are broken by a hash of the id,
    so input order does not matter. The input is materialised once, and ranking is salted so that a skewed length, such
    as one shared by a third of the pieces, is spread across many tasks.
    """
    payload_cols = pieces.drop("sequence_id", "offset").columns
    pieces = materialise(
        pieces.select(
            "doc_id", "piece", "length", struct(*map(column, payload_cols)).alias("row")
        )
    )
    plan = plan_best_fit(dict(pieces.groupBy("length").count().collect()), capacity)
    plan_arrays = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = apply_join_hint(
        pieces.sparkSession.createDataFrame(
            pa.table([*plan_arrays], Placement._fields)
        ),
        len(plan),
    )
    return (
        salted_row_number(pieces, "length", ["doc_id", "piece"], "rank")
        .join(
            placements,
            expr("length = piece_length AND rank >= first_rank AND rank < end_rank"),
        )
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "filled + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded `ids`, `n_tokens`, and its pieces' `doc_ids`, `starts` and `offsets`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "ids"))
    ).alias("pieces")
    # Repartition first: map-side aggregation does not shrink collect_list data and would only add another sort of all ids.
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.start").alias("starts"),
            col("pieces.offset").alias("offsets"),
        )
    )
