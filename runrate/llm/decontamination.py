"""Detects benchmark contamination in a corpus by approximate matching with spaced seeds (Ma et al., 2002).

Window positions are assigned round-robin to s + 2 groups, and each mask selects two groups. With at most s
substitutions, at least two groups are unchanged, so matching windows share the hash of at least one mask. Windows
are joined on these seed hashes, and each candidate pair is then verified word by word.

Almost all corpus seeds have no match. A Bloom filter of the benchmark seeds drops them map-side, so only hits are
shuffled. The filter size is capped; a benchmark that saturates it sends more false positives to the join, but the
result is unchanged.

Windows that share a seed are never cross-joined. A seed shared by several benchmark windows is split on the positions
where they differ, using refined masks that ignore at most s of those positions. One representative window per refined
hash is enough, because the closest item is also the closest under the mask that ignores exactly its substitutions.
Each distinct corpus window is therefore verified once, against a bounded number of rows.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from runrate.llm.arrays import from_binary_array, mix64
from runrate.llm.corpus import iter_text_slices, select_texts
from runrate.llm.words import Words
from runrate.operators.joins import Lookup
from runrate.storage.workspace import materialise

_WINDOW_SCHEMA = "first_word long, words array<long>, seeds array<long>"
_BLOOM_PROBES = 3
_MAX_FILTER_POWER = 28
_MAX_BROADCAST_SEEDS = 200_000
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


class _SeedMasks(NamedTuple):
    """Spaced-seed masks for a window. Items shorter than the window allow proportionally fewer substitutions."""

    window: int
    substitutions: int

    def allowed(self, length: str) -> str:
        return f"{self.substitutions} * ({length}) DIV {self.window}"

    def seeds(self, words: Words, starts: np.ndarray, length: int) -> list[np.ndarray]:
        groups = position_groups(length, self.substitutions * length // self.window)
        return [
            a + b
            for a, b in combinations(
                [words.gram_hashes(starts, group, length) for group in groups], 2
            )
        ]

    def refined(self, rows: DataFrame) -> DataFrame:
        """Explode each row by the subsets of `differing` positions it may ignore, adding the refined hash as `key`."""
        extendable_subsets = (
            f"filter(sets, some -> size(some) < {self.allowed('size(words)')})"
        )
        ignored_subsets = f"""
            explode(aggregate(differing, array(CAST(array() AS array<int>)),
                (sets, place) -> concat(sets, transform({extendable_subsets}, some -> array_append(some, place)))))"""
        join_key = "xxhash64(seed, ignored, transform(array_except(differing, ignored), place -> get(words, place)))"
        return rows.withColumn("ignored", expr(ignored_subsets)).withColumn(
            "key", expr(join_key)
        )


def position_groups(length: int, substitutions: int) -> list[range]:
    """Assign positions round-robin to `substitutions + 2` groups. Each mask selects two of them."""
    return [
        range(start, length, substitutions + 2) for start in range(substitutions + 2)
    ]


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_substitutions: int = 2
) -> DataFrame:
    """Find every n-gram of `window` words that matches a benchmark n-gram with at most `max_substitutions` mismatches.

    `benchmark` has an integer `item_id` and a `text`. Case and punctuation are ignored, and each character of an
    unspaced script counts as a word. An item shorter than the window, down to one word, is matched in full, with
    proportionally fewer substitutions. Returns `doc_id`, `first_word`, `end_word`, and the `substitutions` and
    `item_id` of the closest item, breaking ties by smallest id. Items with a null id are still matched.
    """
    matches = _match_windows(
        docs, benchmark, _SeedMasks(window, max_substitutions), max_sharing=2**62
    )
    return matches.select(
        "doc_id", "first_word", "end_word", "closest.substitutions", "closest.item_id"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_substitutions: int = 2,
    min_words: int = 5,
    max_sharing: int = 20,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_leaked_words` and `leaks` for each document, merging overlapping matches.

    A leak has `first_word`, `n_words` and the `item_id` of its closest window; see `find_matching_windows` for the
    matching rules. `item_share` is the highest ratio of leak length to item length, capped at 1. Two kinds of match
    would cause false positives and are reported separately: `n_short_hits` counts matches of items under `min_words`
    words, and `n_shared_words` counts words that match only boilerplate shared by more than `max_sharing` distinct
    items, such as an instruction line. An item of at least `min_words` words quoted in full is always a leak.

    Null and empty texts are never contaminated, and an empty benchmark flags nothing. Rows with duplicate ids are all
    returned with the same results. Rows with a null id are dropped, as are all other input columns.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    prev_max_end = F.max("long_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    leak = expr(
        "if(telling IS NULL, NULL, struct(first_word, n_words, telling.item_id AS item_id))"
    )
    doc_stats = (
        _match_windows(
            docs, benchmark, _SeedMasks(window, max_substitutions), max_sharing
        )
        .withColumn("is_short", expr("end_word - first_word") < min(min_words, window))
        .withColumn("long_end", expr("if(is_short, NULL, end_word)"))
        .withColumn("apart", col("first_word") >= prev_max_end)
        .withColumn("span", count_if("apart").over(doc_window))
        .groupBy("doc_id", "span", "is_short")
        .agg(
            expr("min(first_word) AS first_word"),
            expr("max(long_end) - min(first_word) AS n_words"),
            expr("min(if(is_short, NULL, telling)) AS telling"),
            expr("count_if(is_short) AS n_short_hits"),
        )
        .groupBy("doc_id")
        .agg(
            F.sum(leak["n_words"]).alias("n_leaked_words"),
            array_sort(collect_list(leak)).alias("leaks"),
            expr(
                "max(least(n_words, telling.item_words) / telling.item_words) AS item_share"
            ),
            expr("sum(if(telling IS NULL, n_words, 0)) AS n_shared_words"),
            expr("sum(n_short_hits) AS n_short_hits"),
        )
    )
    return (
        select_texts(docs)
        .select("doc_id")
        .join(doc_stats, "doc_id", "left")
        .fillna(0)
        .withColumn("leaks", coalesce("leaks", array()))
        .selectExpr("doc_id", "n_leaked_words > 0 AS contaminated", "* EXCEPT (doc_id)")
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, masks: _SeedMasks, max_sharing: int
) -> DataFrame:
    """Return each matching window with its `closest` item and its closest non-boilerplate match (`telling`), if any."""
    if not 0 <= masks.substitutions <= masks.window - 2:
        raise ValueError("a window needs two words more than substitutions")
    item_seeds = _build_benchmark_windows(benchmark, masks, max_sharing).withColumn(
        "seed", explode("seeds")
    )
    diff_exprs = (
        f"if(min(get(words, {pos})) < max(get(words, {pos})), {pos}, NULL)"
        for pos in range(masks.window)
    )
    seeds = _build_lookup(
        item_seeds.groupBy("seed").agg(
            expr(f"array_compact(array({', '.join(diff_exprs)})) AS differing")
        )
    )
    representatives = (
        masks.refined(seeds.attach_to(item_seeds, ["seed"]))
        .groupBy("key", "is_telling")
        .agg(F.min("item"))
    )
    lengths = item_seeds.select(collect_set(size("words"))).first()[0]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds.table, seeds.most_rows)
    )

    def extract_candidate_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = _split_words(batch["text"])
            for length in lengths:
                starts = words.window_starts(length)
                indices = [
                    _query_bloom_filter(bloom.value, hashes)
                    for hashes in masks.seeds(words, starts, length)
                ]
                if len(hit_starts := starts[np.unique(np.concatenate(indices))]):
                    yield _build_window_batch(batch, words, hit_starts, length, masks)

    hits = materialise(
        select_texts(docs).mapInArrow(
            extract_candidate_windows, f"doc_id long, {_WINDOW_SCHEMA}"
        )
    )
    candidates = (
        hits.select("words", "seeds")
        .distinct()
        .select("words", explode("seeds").alias("seed"))
    )
    candidates = masks.refined(seeds.attach_to(candidates, ["seed"], "inner")).select(
        "words", "key"
    )
    mismatches = "filter(sequence(0, size(words) - 1), place -> NOT words[place] <=> get(item.words, place))"
    n_unshared_mismatches = "size(filter(changed, place -> place >= item.own_from AND place < item.own_from + item.own_words))"
    verified = (
        _build_lookup(representatives.toDF("key", "is_telling", "item"))
        .attach_to(candidates, ["key"], "inner")
        .withColumn("changed", expr(mismatches))
        .where(f"size(changed) <= {masks.allowed('size(words)')}")
        .withColumn(
            "match",
            struct(
                size("changed").alias("substitutions"),
                "item.item_id",
                "item.item_words",
            ),
        )
        .withColumn(
            "is_telling",
            expr(
                f"is_telling AND {n_unshared_mismatches} <= {masks.allowed('item.own_words')}"
            ),
        )
        .groupBy(xxhash64("words").alias("wording"))
        .agg(
            expr("min(match) AS closest"),
            expr("min(if(is_telling, match, NULL)) AS telling"),
        )
    )
    occurrences = hits.selectExpr(
        "doc_id",
        "first_word",
        "first_word + size(words) AS end_word",
        "xxhash64(words) AS wording",
    )
    return (
        _build_lookup(verified)
        .attach_to(occurrences, ["wording"], "inner")
        .groupBy("doc_id", "first_word", "end_word")
        .agg(F.min("closest").alias("closest"), F.min("telling").alias("telling"))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, masks: _SeedMasks, max_sharing: int
) -> DataFrame:
    """Build the windows of all distinct items. `is_telling` marks each item's windows with the least boilerplate."""

    def extract_item_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = _split_words(batch["text"])
            lengths = np.minimum(words.counts, masks.window)
            with_counts = batch.append_column("n", pa.array(words.counts))
            for length in np.unique(lengths[lengths > 0]).tolist():
                starts = words.window_starts(length)
                yield _build_window_batch(
                    with_counts,
                    words,
                    starts[lengths[words.text[starts]] == length],
                    length,
                    masks,
                )

    by_text = benchmark.groupBy(expr("coalesce(string(text), '') AS text"))
    items = by_text.agg(expr("min(bigint(item_id)) AS item_id")).withColumn(
        "text_hash", xxhash64("text")
    )
    windows = materialise(
        items.mapInArrow(
            extract_item_windows,
            f"item_id long, text_hash long, n long, {_WINDOW_SCHEMA}",
        )
    )
    windows = windows.withColumn("wording", xxhash64("words"))
    item_counts = windows.groupBy("wording").agg(
        count_distinct("text_hash").alias("items")
    )
    item_window = Window.partitionBy("text_hash")
    shared_start = expr("if(items IS NULL, NULL, first_word)")
    # Boilerplate windows have the same length as the current window, so they can only overlap its prefix or suffix.
    prev_shared_offset = F.max(shared_start).over(
        item_window.orderBy("first_word")
    ) - col("first_word")
    next_shared_offset = F.min(shared_start).over(
        item_window.orderBy(desc("first_word"))
    ) - col("first_word")
    return materialise(
        _build_lookup(item_counts.where(col("items") > max_sharing))
        .attach_to(windows, ["wording"])
        .withColumn("own_from", greatest(prev_shared_offset + size("words"), lit(0)))
        .withColumn(
            "own_words",
            greatest(
                least(next_shared_offset, size("words")) - col("own_from"), lit(0)
            ),
        )
        .select(
            "words",
            "seeds",
            (col("own_words") == F.max("own_words").over(item_window)).alias(
                "is_telling"
            ),
            expr(
                "struct(item_id, n AS item_words, own_from, own_words, words) AS item"
            ),
        )
    )


def _build_lookup(table: DataFrame) -> Lookup:
    table = materialise(table)
    return Lookup(table, table.count(), _MAX_BROADCAST_SEEDS)


def _split_words(texts: pa.Array) -> Words:
    """Tokenise texts, skipping the regexes if the UTF-8 lead bytes rule out non-ASCII punctuation and unspaced scripts."""
    utf8_bytes, _ = from_binary_array(texts, np.uint8)
    if ((utf8_bytes >= 0xCD) | (utf8_bytes == 0xC2)).any():
        texts = pc.replace_substring_regex(
            texts, r"[^\P{P}[:ascii:]]|[^\P{Z}[:ascii:]]", " "
        )
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return Words.folded(texts)


def _build_window_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    length: int,
    masks: _SeedMasks,
) -> pa.RecordBatch:
    def to_list_array(rows: np.ndarray) -> pa.Array:
        offsets = np.arange(0, rows.size + 1, rows.shape[1], np.int32)
        return pa.ListArray.from_arrays(offsets, rows.ravel().view(np.int64))

    return (
        batch.drop_columns("text")
        .take(words.text[starts])
        .append_column("first_word", pa.array(words.place[starts]))
        .append_column(
            "words", to_list_array(words.hashes[starts[:, None] + np.arange(length)])
        )
        .append_column(
            "seeds", to_list_array(np.stack(masks.seeds(words, starts, length), axis=1))
        )
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB over the `seed` column, computing its 64-bit blocks on the executors."""
    n_blocks = 1 << min(n_seeds.bit_length(), _MAX_FILTER_POWER - 6)

    def emit_bit_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["seed"].to_numpy().view(np.uint64)
            for _ in range(_BLOOM_PROBES):
                block_indices, bit_masks = _bloom_bit_positions(keys, n_blocks)
                yield pa.record_batch(
                    {"cell": block_indices, "bits": bit_masks.view(np.int64)}
                )
                keys = mix64(keys)

    bits = seeds.select("seed").mapInArrow(emit_bit_masks, "cell long, bits long")
    blocks = bits.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(n_blocks, np.int64)
    bloom[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _query_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    indices = np.arange(len(keys))
    for _ in range(_BLOOM_PROBES):
        block_indices, bit_masks = _bloom_bit_positions(keys, len(bloom))
        hits = np.flatnonzero(bloom[block_indices] & bit_masks != 0)
        indices, keys = indices[hits], mix64(keys[hits])
    return indices


def _bloom_bit_positions(
    keys: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32 & n_blocks - 1).view(np.int64), np.uint64(1) << (keys >> 58)
