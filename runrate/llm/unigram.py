"""Score texts with a smoothed unigram model, as a baseline for other language models.

All training words are counted, with no minimum frequency. A bounded number of the most frequent are broadcast, so
only occurrences of the remaining words need a join to look up their counts.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from runrate.llm.arrays import counts_to_offsets, count_flags_per_row
from runrate.llm.corpus import Columns, map_texts, iter_text_slices, select_texts
from runrate.llm.words import Words
from runrate.operators.joins import join_salted
from runrate.storage.workspace import materialise

_END_TOKEN_HASH = 0
_TOKENS_PER_BATCH = 1 << 22


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    max_broadcast: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_tokens`, `n_known`, `train_tokens` and `score` (log10 probability) per row.

    Each text is tokenised into ASCII-lowercased words, identified by 64-bit hashes, plus one end token. A token that
    occurs c times in `train_docs` has probability (c + s) / (N + s * (V + 1)), where N is the total token count, V
    the vocabulary size and s is `smoothing`. It counts as known if c > 0. `max_broadcast` affects only performance.

    A null or empty text has only the end token. Duplicate rows are counted and scored separately. Rows with a null id
    are dropped, as are all other columns. If `train_docs` is empty, no token is known and every score is 0.
    """
    counts = materialise(count_tokens(train_docs))
    histogram = counts.groupBy(length(F.bin("count")).alias("bits")).agg(
        count("*"), F.sum("count")
    )
    buckets = sorted(histogram.collect(), reverse=True)
    vocab_size = sum(b[1] for b in buckets)
    total_tokens = sum(b[2] for b in buckets)
    bits_over_limit = (
        b.bits
        for b, size in zip(buckets, accumulate(b[1] for b in buckets))
        if size > max_broadcast
    )
    is_frequent = col("count") >= 2 ** next(bits_over_limit, 0)
    frequent = counts.where(is_frequent).toArrow()
    # Log-probability gain of each frequent token over an unseen token. The last entry is the default for lookup misses.
    gains = np.log10(1 + np.append(frequent["count"], 0) / smoothing)
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent["token"].to_numpy()), gains)
    )

    def score_frequent(batch: pa.RecordBatch) -> Columns:
        (index, gains), (tokens, offsets) = lookup_bc.value, _hash_tokens(batch["text"])
        positions = index.get_indexer(tokens)
        rare_offsets = counts_to_offsets(
            count_flags_per_row(positions < 0, offsets)
        ).astype(np.int32)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_tokens": np.diff(offsets),
            "gain": np.add.reduceat(gains[positions], offsets[:-1]),
            "rare": pa.ListArray.from_arrays(rare_offsets, tokens[positions < 0]),
        }

    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    rows = map_texts(
        texts,
        score_frequent,
        "doc_id long, text_hash long, n_tokens long, gain double, rare array<long>",
    )
    rows = materialise(rows.withColumn("row", monotonically_increasing_id()))
    rare_tokens = rows.select("row", explode("rare").alias("token"))
    rare_scores = (
        join_salted(rare_tokens, counts.where(~is_frequent), ["token"], "inner")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(F.log10(1 + col("count") / smoothing)).alias("rare_gain"),
        )
    )
    oov_log_prob = log10(smoothing / (total_tokens + smoothing * (vocab_size + 1)))
    return (
        rows.join(rare_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            "doc_id",
            "text_hash",
            "n_tokens",
            expr("n_tokens - size(rare) + rare_known AS n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (col("n_tokens") * oov_log_prob + col("gain") + col("rare_gain")).alias(
                "score"
            ),
        )
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the `count` per `token` hash. Tasks pre-aggregate a few million tokens at a time before the shuffle."""

    def aggregate_chunks(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            [*np.unique(np.concatenate(chunks), return_counts=True)], ["token", "count"]
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in iter_text_slices(batches):
            chunks.append(_hash_tokens(batch["text"])[0])
            if sum(map(len, chunks)) >= _TOKENS_PER_BATCH:
                yield aggregate_chunks(chunks)
                chunks = []
        if chunks:
            yield aggregate_chunks(chunks)

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "token long, count long")
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN_HASH
    ), counts_to_offsets(words.counts + 1)
