"""Near-duplicate detection using SimHash (Charikar, 2002) and the pigeonring filter (Qin and Xiao, VLDB 2018).

The bits of a fingerprint are split into a ring of m segments. If two fingerprints are within Hamming distance t,
there is a start segment from which every chain of l consecutive segments differs in at most l * t / m bits. Short
chains, whose threshold is below one bit, must match exactly and serve as the shuffle key. Longer chains prune the
candidate pairs in a bucket before the full Hamming distance is computed.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    posexplode,
    struct,
)
from xxhash import xxh64_intdigest

from runrate.llm.arrays import positions_in_row, row_indices
from runrate.llm.components import connected_components, local_connected_components
from runrate.llm.corpus import Columns, split_batch_by_size, map_texts, select_texts
from runrate.llm.skew import salted_join
from runrate.storage.workspace import materialise

SHINGLE_SEED = 42

_ALL_BITS_MASK = -1
_SINGLE_BIT_MASKS = np.int64(1) << np.arange(64)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class PigeonRing:
    """Pigeonring filter with `segments` segments, for fingerprints within Hamming distance `max_distance`."""

    max_distance: int
    segments: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= 64:
            raise ValueError(
                "a ring needs more segments than bits that may differ, and at most 64"
            )

    @property
    def budgets(self) -> list[int]:
        """Hamming distance thresholds for chains of 1, 2, ... segments; the last equals `max_distance`."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.segments + 1)
        ]

    def chains(self, free_mask: int) -> list[list[int]]:
        """Return the bitmasks of chains of 1, 2, ... segments for each start segment of a ring over `free_mask`.

        Bits are assigned round-robin, so that adjacent high-variance bits are spread across all segments.
        """
        bits = _SINGLE_BIT_MASKS[_SINGLE_BIT_MASKS & free_mask != 0]
        masks = [
            int(bits[segment :: self.segments].sum())
            for segment in range(self.segments)
        ]
        return [
            list(accumulate(masks[start:] + masks[:start], or_))
            for start in range(self.segments)
        ]

    def rests(self, free_mask: int) -> list[int]:
        """Return the bits of `free_mask` outside the longest exact-match chain, for each start segment."""
        return [
            free_mask & ~chain[self.budgets.count(0) - 1]
            for chain in self.chains(free_mask)
        ]


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the signed 64-bit SimHash `fingerprint` of each text.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half the shingles, including duplicates. A text shorter than `shingle_words` words forms a
    single shingle; a text with no words has fingerprint 0.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        return np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes = [
            hash_shingles(text)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "fingerprint": _majority_bits(hashes)}

    return map_texts(
        select_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = 2,
    segments: int | None = None,
    max_bucket: int = 1024,
) -> DataFrame:
    """Link fingerprints within `max_distance` bits and add `component_id`, the smallest `doc_id` in each component.

    Fingerprints are deduplicated before the search. A bucket with more than `max_bucket` distinct fingerprints is
    split by a new ring over the bits outside its key before comparison, so no edge is lost and no task holds a
    large group. `segments` and `max_bucket` affect performance only.
    """
    ring = PigeonRing(max_distance, segments or 2 * max_distance + 1)
    df = materialise(df.select("doc_id", "fingerprint"))
    nodes = materialise(df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    parents = connected_components(
        _build_edges(_build_candidate_buckets(nodes, ring, max_bucket), ring)
    )
    components = nodes.join(parents, "node", "left").selectExpr(
        "fingerprint", "coalesce(parent, node) AS component_id"
    )
    return salted_join(df, components, ["fingerprint"], by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row, shuffling fingerprints but never texts.

    Null texts and texts with no words have fingerprint 0 and are grouped like any other. Duplicate rows are
    preserved, and different texts that share a `doc_id` have their groups merged. Rows with a null id and all
    other columns are dropped.
    """
    return group_fingerprints(fingerprint_texts(docs, shingle_words), max_distance)


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the bits set in more than half of each array's hashes, counting byte values rather than single bits."""
    counts = np.array([len(row) for row in hashes])
    bin_offsets = 256 * row_indices(counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_column, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_column in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _build_candidate_buckets(
    nodes: DataFrame, ring: PigeonRing, max_bucket: int
) -> DataFrame:
    """Group fingerprints into small buckets whose `members` match on the chain at `start` of a ring over `free`.

    Every near-duplicate pair shares at least one bucket.
    """
    bucket_keys = ["free", "start", "shared"]
    needs_split = (col("count") > max_bucket) & (bit_count("rest") >= ring.segments)
    pending, free_masks = nodes.withColumn("free", lit(_ALL_BITS_MASK).cast("long")), [
        _ALL_BITS_MASK
    ]
    levels = []
    while free_masks:
        # The masks depend only on the ring: each level has `segments` times as many, each covering fewer bits.
        masks_json = lit(
            json.dumps({free_mask: ring.rests(free_mask) for free_mask in free_masks})
        )
        remaining_masks = from_json(masks_json, "map<string, array<long>>")[
            col("free").cast("string")
        ]
        bucketed = pending.select(
            "*", posexplode(remaining_masks).alias("start", "rest")
        )
        bucketed = bucketed.withColumn("shared", expr("fingerprint & ~rest"))
        bucket_sizes = bucketed.groupBy(*bucket_keys).count().where("count > 1")
        bucketed = materialise(
            salted_join(bucketed, bucket_sizes, bucket_keys, by="fingerprint")
        )
        members = collect_list(struct("fingerprint", "node")).alias("members")
        levels.append(bucketed.where(~needs_split).groupBy(*bucket_keys).agg(members))
        pending = (
            bucketed.where(needs_split)
            .selectExpr("fingerprint", "node", "rest AS free")
            .distinct()
        )
        free_masks = [
            row.rest
            for row in bucketed.where(needs_split).select("rest").distinct().collect()
        ]
    return reduce(DataFrame.union, levels).drop("shared")


def _build_edges(buckets: DataFrame, ring: PigeonRing) -> DataFrame:
    """Return edges that connect the near-duplicates in each bucket, with at most one edge per member."""

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch_by_size(
                batch, batch["members"].value_lengths().to_numpy(), 1 << 15
            ):
                yield pa.record_batch(
                    [*local_connected_components(*_find_close_pairs(part, ring))],
                    ["node", "parent"],
                )

    return buckets.mapInArrow(emit_edges, "node long, parent long")


def _find_close_pairs(
    buckets: pa.RecordBatch, ring: PigeonRing
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs in each bucket that are within the ring's maximum Hamming distance.

    Each member is compared with those 1, 2, ... positions after it, filtering on longer chains up to the full ring.
    """
    sizes = buckets["members"].value_lengths().to_numpy()
    fingerprints, nodes = (
        field.to_numpy() for field in buckets["members"].flatten().flatten()
    )
    get_chains = cache(ring.chains)
    chain_keys = zip(buckets["free"].to_pylist(), buckets["start"].to_pylist())
    chain_masks = np.repeat(
        [get_chains(free_mask)[start] for free_mask, start in chain_keys], sizes, axis=0
    ).T
    remaining_in_bucket = np.repeat(sizes - 1, sizes) - positions_in_row(sizes)
    active = np.arange(len(fingerprints))
    left = []
    right = []
    for offset in range(1, sizes.max()):
        candidates = active = active[remaining_in_bucket[active] >= offset]
        for masks, threshold in zip(chain_masks, ring.budgets):
            if threshold:
                diff_bits = (
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                ) & masks[candidates]
                candidates = candidates[
                    np.bitwise_count(diff_bits.view(np.uint64)) <= threshold
                ]
        left.append(nodes[candidates])
        right.append(nodes[candidates + offset])
    return np.concatenate(left), np.concatenate(right)
