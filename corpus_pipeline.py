"""Turn raw documents into packed training sequences: quality filtering, deduplication, decontamination and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and `benchmark` tables, and
processes the full output of the previous stage. All but the last preserve the input columns, regardless of their
names. Every stage drops rows with a null `doc_id` and returns an empty result for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, row_number, struct, when

from runrate.llm.corpus import broadcast_if_small, column, read_table
from runrate.llm.decontamination import find_contamination
from runrate.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from runrate.llm.queries import PACKING_VOCABULARY, SEQUENCE_TOKENS, quality_verdicts
from runrate.llm.simhash import find_near_duplicate_groups
from runrate.llm.substrings import remove_repeated_passages
from runrate.llm.tokenizing import resolve_tokenizer_path
from runrate.sources.files import TableFiles
from runrate.storage.files import Folder
from runrate.storage.workspace import materialise, output_folder

# NumPy dtype for token ids: little-endian uint16, since the packing vocabulary has fewer than 2^16 entries.
ID_TYPE = "<u2"

_INPUTS_FILE = "inputs.txt"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Rows that share a `doc_id` are kept or dropped together.
    """
    return _exclude_rejected(
        docs, quality_verdicts(spark, sf_dir, docs).where("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group: the smallest `doc_id`, with ties broken by text in ascending order.

    Null texts and texts with no words form a single group. Only rows with a duplicate id are sorted for the tie-break.
    """
    dup_ids = (
        find_near_duplicate_groups(docs)
        .groupBy("doc_id")
        .agg(F.expr("any(doc_id = component_id) AS is_first"))
    )
    dup_ids = materialise(
        dup_ids.join(docs.groupBy("doc_id").count(), "doc_id").where(
            "count > 1 OR NOT is_first"
        )
    )
    rows = docs.select("doc_id", struct(*map(column, docs.columns)).alias("row"))
    tied_df = rows.join(
        broadcast_if_small(dup_ids.where("is_first").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return _exclude_rejected(docs, dup_ids).union(
        tied_df.withColumn("copy", row_num).where("copy = 1").select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents whose words are all removed.

    Null texts become empty strings, duplicate rows are edited identically, and `n_chars` is updated for edited texts.
    """
    deduped_df = remove_repeated_passages(docs).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(expr.alias(name) for name, expr in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null texts are kept. Rows that share a `doc_id` are kept or dropped together.
    """
    return _exclude_rejected(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with `ids` as raw integers of `id_type` and the source of each piece.

    A null text is encoded as just the end-of-text token. Duplicate rows are each packed.
    """
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, ID_TYPE
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS)).withColumn(
        "id_type", lit(ID_TYPE)
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each as Parquet in `<output_dir>/<name>`.

    A stage's directory is moved into place only after the write completes, so a restarted run skips finished stages.
    Raises ValueError if the output directory was created from different input files.
    """
    folder = Folder(spark, output_folder(spark, output_dir, "corpus_pipeline"))
    tables = ("documents", "labels", "benchmark")
    input_versions = " ".join(
        TableFiles(spark, f"{sf_dir}/{table}.parquet", {}).version() for table in tables
    )
    if _INPUTS_FILE not in folder.names(""):
        folder.create_text(_INPUTS_FILE, input_versions)
    elif folder.read_text(_INPUTS_FILE) != input_versions:
        raise ValueError(
            f"the stages in {folder.root} were made from other input files; use a new folder"
        )

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in folder.names(""):
            staging_dir = f"{name}.{uuid.uuid4().hex}.pending"
            stage(spark, docs, sf_dir).write.parquet(f"{folder.root}/{staging_dir}")
            folder.move(staging_dir, name)
        docs = spark.read.parquet(f"{folder.root}/{name}")
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    valid_df = docs.where("doc_id IS NOT NULL").join(
        broadcast_if_small(rejected_df.select("doc_id").distinct()), "doc_id", "anti"
    )
    return valid_df.select(*map(column, docs.columns))
