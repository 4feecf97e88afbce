"""Reads text files of any size as numbered lines.

Spark reads a large file as independent splits. Lines are counted per split, and a cumulative sum over those few
counts gives each split's first line number, so the lines themselves are never sorted or collected.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    xxhash64,
)

from runrate.operators.joins import apply_join_hint
from runrate.sources.files import relative_file_path
from runrate.storage.files import Folder, escape_glob
from runrate.storage.workspace import materialise

_SPLIT_KEYS = ["file_id", "split_start"]


def read_lines(spark: SparkSession, path: str, **options: Any) -> DataFrame:
    """Read a file or folder in a single pass as `file`, `line_no` (1-based within each file) and `line_text`.

    `file` is the path relative to the folder, and `options` are Spark reader options for selecting files. Lines are
    split on line feeds; a trailing carriage return and a byte order mark at the start of a file are stripped.
    """
    folder = Folder(spark, path)
    file_id = xxhash64("_metadata.file_path").alias("file_id")
    root = folder.qualified()
    relative_path = relative_file_path(
        root.rpartition("/")[0] if folder.is_file("") else root
    ).alias("file")
    file_paths = spark.read.load(escape_glob(root), "binaryFile", **options).select(
        file_id, relative_path
    )
    # Materialise the positions, because they depend on how this particular read is partitioned into tasks.
    lines = materialise(
        spark.read.load(escape_glob(root), "text", lineSep="\n", **options).select(
            file_id,
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - col("lines")
    split_offsets = materialise(
        lines.groupBy(*_SPLIT_KEYS)
        .agg(expr("count(*) AS lines"), expr("min(position) AS first_position"))
        .select(*_SPLIT_KEYS, (lines_before + 1 - col("first_position")).alias("shift"))
        .join(file_paths, "file_id", "left")
    )
    lines_with_offsets = lines.join(
        apply_join_hint(split_offsets, split_offsets.count()), _SPLIT_KEYS
    )
    return lines_with_offsets.selectExpr(
        "file", "position + shift AS line_no", "line_text"
    )
