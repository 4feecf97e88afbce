"""Lists a table's files as a DataFrame, so they can be compared with an earlier listing using a join."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from runrate.sources.schemas import Schema, enforce_schema, create_empty_df
from runrate.sources.splits import read_with_split_limit
from runrate.storage.files import Folder, escape_glob

SOURCE_FILE = "source_file"

_SCHEME_AND_HOST = r"\A[^:/]+:(//[^/]*)?"


def source_file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def relative_file_path(folder: str) -> Column:
    """Return the source file path relative to a fully qualified folder, so it is stable if the folder moves."""
    return substr(
        regexp_replace(source_file_path(), _SCHEME_AND_HOST, ""),
        lit(len(_get_path_prefix(folder)) + 1),
    )


def is_under_folder(folder: str) -> Column:
    """Return whether a row's source file is under a fully qualified folder. Spark uses this filter to prune files."""
    return regexp_replace(source_file_path(), _SCHEME_AND_HOST, "").startswith(
        _get_path_prefix(folder)
    )


class TableFiles:
    """A table stored as a single Parquet file or as a folder of Parquet files nested to any depth.

    The read schema is inferred from the files unless `stored_as` supplies it from a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        stored_as: StructType | None = None,
    ) -> None:
        folder = Folder(spark, path)
        self.spark = spark
        self.schema = schema
        self.path = folder.qualified()
        self.is_one_file = folder.is_file("")
        self._base = self.path.rpartition("/")[0] if self.is_one_file else self.path
        self._stored_as = stored_as

    def listing(self) -> DataFrame:
        """List the relative path (`file`), `length` and `modified_at` of every file without opening it."""
        files = self.spark.read.format("binaryFile").load(
            escape_glob(self.path), recursiveFileLookup=True
        )
        file_metadata = files.select(
            relative_file_path(self._base).alias("file"),
            col("_metadata.file_size").alias("length"),
            col("_metadata.file_modification_time").alias("modified_at"),
        )
        # Coalesce because Spark partitions the scan by file size, which would create one task per large file.
        return file_metadata.coalesce(self.spark.sparkContext.defaultParallelism)

    def version(self) -> str:
        """Return a digest that changes when any file is added, removed or rewritten."""
        digest = bit_xor(xxhash64(lit(self.path), "file", "length", "modified_at"))
        return self.listing().select(F.hex(coalesce(digest, lit(0)))).first()[0]

    def read(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the declared columns from the given files or subfolders, plus each row's `source_file`."""
        return self._scan(relative_paths)

    def row_hashes(self, relative_paths: Sequence[str]) -> DataFrame:
        """Return the `file` and a `row_hash` of all declared columns for each row in the given paths."""
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*self.schema, *map(isnull, self.schema))
        return self._scan(relative_paths).select(
            col(SOURCE_FILE).alias("file"), row_hash.alias("row_hash")
        )

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        schema = {**self.schema, SOURCE_FILE: "string"}
        if not relative_paths:
            return create_empty_df(self.spark, schema)
        paths = [
            escape_glob(f"{self._base}/{relative_path}")
            for relative_path in relative_paths
        ]

        def read_parquet(session: SparkSession) -> DataFrame:
            df = session.read.option("basePath", self._base).load(
                paths, "parquet", self._stored_as
            )
            return df.withColumn(SOURCE_FILE, relative_file_path(self._base))

        return enforce_schema(
            read_with_split_limit(self.spark, read_parquet), schema, self.path
        )


def _get_path_prefix(folder: str) -> str:
    return re.sub(_SCHEME_AND_HOST, "", folder).rstrip("/") + "/"
