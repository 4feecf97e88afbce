"""Helpers for reading corpora and applying vectorised Python functions to size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runrate.operators.joins import apply_join_hint
from runrate.storage.workspace import materialise

SLICE_BYTES = 1 << 20

Columns = Mapping[str, Any]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null ids and replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and mark it for broadcast only if its row count is small. Assumes narrow rows."""
    df = materialise(df)
    return apply_join_hint(df, df.count())


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices, each exceeding `limit` by at most the size of its last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `limit` bytes of text to bound downstream memory use."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows without a shuffle. `func` returns the output columns keyed by name."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(func(batch), schema=output_schema)

    return df.mapInArrow(map_batches, schema)
