"""Builds a bounded, deterministic sample of labelled documents for classifier training."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, octet_length, xxhash64

from runrate.llm.corpus import select_texts
from runrate.operators.joins import apply_join_hint
from runrate.storage.workspace import materialise


def is_held_out(folds: int = 5) -> Column:
    """Return whether `doc_id` falls in the fold held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_examples` whole documents totalling at most `max_bytes` of text.

    Returns `text`, `label` and `draw`, a hash of the id that determines the sampling order. `labels` must have
    `doc_id` and `label`. Labels other than 0 and 1 are ignored, and 1 takes precedence if a document has both.

    Examples are deduplicated by text and label so that a heavily duplicated text cannot dominate training.
    Selection uses only hashes and sizes, so only the sampled texts are shuffled or stored.
    """
    texts = select_texts(docs).withColumns(
        {"text_hash": xxhash64("text"), "size": octet_length("text")}
    )
    labelled = materialise(
        labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "try_cast(label AS INT) AS label"
        )
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    # Prefilter before sorting: hashes are uniform, so the lowest `max_examples` almost certainly fall below the cutoff.
    fraction = min(1, (2 * max_examples + 1000) / max(labelled.count(), 1))
    sampled_ids = (
        labelled.where(col("draw") <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy("draw")
        .limit(max_examples)
    )
    candidates = texts.where(col("size") <= max_bytes).join(
        apply_join_hint(sampled_ids, max_examples), "doc_id"
    )
    deduped = materialise(
        candidates.groupBy("text_hash", "size", "label").agg(
            F.min("draw").alias("draw")
        )
    )
    draw_stats = sorted(
        deduped.groupBy("draw")
        .agg(F.sum("size").alias("size"), count("*").alias("texts"))
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in draw_stats)
    cutoff_draw = next(
        (
            row.draw
            for row, total in zip(draw_stats, cumulative_bytes)
            if total > max_bytes
        ),
        None,
    )
    selected = (
        deduped if cutoff_draw is None else deduped.where(col("draw") < cutoff_draw)
    )
    selected = apply_join_hint(selected, sum(row.texts for row in draw_stats))
    sample = texts.withColumn("draw", xxhash64("doc_id")).join(
        selected, ["draw", "text_hash", "size"]
    )
    return materialise(sample.select("text", "label", "draw").distinct())
