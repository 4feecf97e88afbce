"""Queries that run each operator with production settings on a full table, usually a data directory's `documents`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from runrate.llm.corpus import broadcast_if_small, read_table
from runrate.llm.decontamination import find_contamination
from runrate.llm.labelled import is_held_out
from runrate.llm.language_model import encode_texts, fit_language_model, score_texts
from runrate.llm.license_templates import BASE_PHRASES
from runrate.llm.licenses import scan_licenses
from runrate.llm.packing import split_into_pieces, pack_pieces
from runrate.llm.prefix_trie import PrefixTrie, compute_end_digests
from runrate.llm.quality_classifier import fit_quality, score_quality
from runrate.llm.quality_rules import apply_quality_rules, fit_log_ratios
from runrate.llm.sharding import write_shards
from runrate.llm.simhash import find_near_duplicate_groups
from runrate.llm.substrings import remove_repeated_passages
from runrate.llm.token_store import write_token_store
from runrate.llm.tokenizing import resolve_tokenizer_path
from runrate.llm.toxicity import fit_toxicity, score_toxicity
from runrate.llm.unigram import compute_unigram_scores
from runrate.storage.workspace import output_folder

STORE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
MODEL_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 24

# DuckDB equivalent of `repeated_passages`, comparing every window's text instead of using anchors and hashes.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# The unigram baseline columns of `text_probabilities`. DuckDB has no CRC-32, so `documents` must include `held_out`.
BASE_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
GROUP BY doc_id, held_out, n
"""


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as a token store, then read every document back through the index and checksum its ids."""
    store_dir = output_folder(spark, output_dir, "token_store")
    tokenizer_path = resolve_tokenizer_path(STORE_VOCABULARY, tokenizer_dir)
    store = write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, tokenizer_path
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, docs: DataFrame | None = None
) -> DataFrame:
    """Apply the quality rules to every document, with those labelled good outside the held-out fold as the target.

    If given, `docs` replaces the documents in `data_dir` as the raw corpus.
    """
    stored_docs = read_table(spark, data_dir, "documents")
    docs = stored_docs if docs is None else docs
    positive_ids = (
        _read_training_labels(spark, data_dir, "quality")
        .where("label = 1")
        .select("doc_id")
    )
    trusted = stored_docs.join(broadcast_if_small(positive_ids), "doc_id", "left_semi")
    return apply_quality_rules(docs, fit_log_ratios(docs, trusted))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group, at a Hamming distance of up to 2."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    )
    return scores.select(
        *_prediction_columns(0.5), size("passages").alias("n_passages")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack pieces into 2,048-token sequences and return each piece's position with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a passage from the `benchmark` table, and how much is contaminated."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.withColumn("leaks", size("leaks")).withColumnRenamed(
        "leaks", "n_leaks"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as 24 shards of nearly equal byte size, and list where each document was stored."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"),
        output_folder(spark, output_dir, "shards"),
        SHARDS,
    )
    return sharded_docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the positions of the three base phrases."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(
        docs, fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    )
    return scores.select(
        *_prediction_columns(0.3), size("passages").alias("n_passages")
    )


def text_probabilities(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a subword self-attention model and a unigram baseline.

    The baseline is reported as `base_score`. Both models are trained on all documents except a held-out 10%.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=10)
    texts = encode_texts(docs, resolve_tokenizer_path(MODEL_VOCABULARY, tokenizer_dir))
    scores = score_texts(texts, fit_language_model(texts.where(~held_out)))
    baseline = compute_unigram_scores(docs, docs.where(~held_out)).withColumnRenamed(
        "score", "base_score"
    )
    return scores.join(
        baseline.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"]
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def trie_nodes(
    conversations: DataFrame, empty_convs: DataFrame | None = None, block_turns: int = 4
) -> DataFrame:
    """Return the nodes of the conversation prefix trie, each with a digest of the conversations that end there."""
    trie = PrefixTrie(conversations, empty_convs, block_turns)
    nodes = (
        trie.nodes()
        .drop("n_words")
        .join(compute_end_digests(trie.ends()), ["conv_id", "depth"], "left")
    )
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
