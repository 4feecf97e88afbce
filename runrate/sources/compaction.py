"""Detects rows that have moved to other files, for example after small-file compaction or a rename.

By file name alone, a move looks like an expiry plus a new load, which would double-count every row. The manifest
therefore stores a `content` fingerprint per file: its row count, the sum of its row hashes, and a few MinHash values
(`witnesses`). A removed file is superseded if most of its MinHashes appear in newly added files, its successors. If
the row counts and checksums also match, the successors hold exactly the same rows, however they are ordered or split.

A run during a compaction sees both the old and the new files and ingests both. When the old files are removed, their
rows are therefore also searched for in already tracked files that share a MinHash with them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, lit, struct

from runrate.operators.joins import Lookup
from runrate.storage.workspace import materialise

FINGERPRINT_SCHEMA = (
    "struct<n_rows: bigint, checksum: decimal(38, 0), witnesses: array<bigint>>"
)

# Each XOR mask sorts a different eighth of the hash space first, so the minimums under the masks sample the rows.
_MINHASH_MASKS = [prefix << 61 for prefix in range(-4, 4)]


def fingerprint_files(
    row_hashes: DataFrame, removed: DataFrame, removed_count: int
) -> DataFrame:
    """Return each file's fingerprint (`content`) and the `removed` MinHashes it `holds`, without shuffling rows."""
    removed_hashes = (
        _explode_minhashes(removed)
        .select("row_hash", lit(True).alias("is_sought"))
        .distinct()
    )
    flagged_df = Lookup(removed_hashes, removed_count * len(_MINHASH_MASKS)).attach_to(
        row_hashes, ["row_hash"]
    )
    minhashes = (
        F.min(col("row_hash").bitwiseXOR(mask)).bitwiseXOR(mask)
        for mask in _MINHASH_MASKS
    )
    fingerprint = struct(
        expr("count(*) AS n_rows"),
        expr("sum(CAST(row_hash AS decimal(28, 0))) AS checksum"),
        array_distinct(array(*minhashes)).alias("witnesses"),
    )
    return flagged_df.groupBy("file").agg(
        fingerprint.alias("content"),
        expr("collect_set(if(is_sought, row_hash, NULL)) AS holds"),
    )


def find_candidate_successors(tracked: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the `tracked` files that share a MinHash with a `removed` file, without opening any of them.

    A MinHash is a minimum over a file's row hashes, so after a split it is still a MinHash of one of the parts, and
    every MinHash of a merged file comes from one of its inputs.
    """
    return tracked.join(
        _explode_minhashes(tracked)
        .join(_explode_minhashes(removed), "row_hash", "semi")
        .select("file"),
        "file",
        "semi",
    )


def find_superseded_files(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return the `removed` files with over half of their MinHashes in `added`, the output of `fingerprint_files`.

    A majority is required because a new load may duplicate a few rows of a file that really has expired.
    """
    matches = _explode_minhashes(removed).join(
        added.select(explode("holds").alias("row_hash")), "row_hash", "semi"
    )
    match_counts = matches.groupBy("file", "content").count()
    return materialise(
        match_counts.where("2 * count > size(content.witnesses)").drop("count")
    )


def find_exact_successors(superseded: DataFrame, added: DataFrame) -> DataFrame | None:
    """Return the `added` files that replace the `superseded` files, or None if row counts or checksums differ."""
    matches = added.select("file", "content", explode("holds").alias("row_hash"))
    successors = materialise(
        matches.join(_explode_minhashes(superseded), "row_hash", "semi")
        .select("file", "content")
        .distinct()
    )
    superseded_totals, successor_totals = (
        files.selectExpr("sum(content.n_rows)", "sum(content.checksum)").first()
        for files in (superseded, successors)
    )
    return successors if superseded_totals == successor_totals else None


def _explode_minhashes(files: DataFrame) -> DataFrame:
    return files.select(
        "file", "content", explode("content.witnesses").alias("row_hash")
    )
