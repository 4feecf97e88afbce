"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by `doc_id`.

A store is a folder of little-endian files:

- `shard-N.ids`: the token ids of a range of documents sorted by `doc_id`, 2 or 4 bytes each, with no metadata;
- `shard-N.keys`: the `doc_id`s of that range, 8 bytes each;
- `index-N.mph`: the perfect hash pilots for the keys in index partition N, followed by one entry per key with its
  fingerprint, shard, offset and length;
- `manifest.json`: the shard and index sizes. It is written last, so a folder without it is not a valid store.

A lookup reads one pilot, one index entry and the token ids. Tasks write the files directly, so the folder must be on
a filesystem that both Arrow and Spark can access: a shared mount, HDFS, S3 or GCS.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from runrate.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    run_offsets,
    to_binary_array,
)
from runrate.llm.corpus import split_batch_by_size, iter_text_slices, select_texts
from runrate.llm.perfect_hash import (
    PILOT_DTYPE,
    find_pilots,
    pilot_count,
    pilot_index,
    slot_index,
)
from runrate.llm.tokenizing import broadcast_encoder
from runrate.storage.files import Folder
from runrate.storage.workspace import materialise

_MANIFEST_FILE = "manifest.json"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 20
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed token store. `get` needs no Spark session, so a training loop can call it."""

    folder: str
    id_type: str
    shard_starts: list[int]
    part_keys: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a store by reading its manifest."""
        with _open_input(folder, _MANIFEST_FILE) as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids using three reads, or None if it is not in the store."""
        key = np.array([doc_id], "<i8")
        partition = _get_index_partition(key, len(self.part_keys))
        if not (num_slots := self.part_keys[partition]):
            return None
        with _open_input(self.folder, _index_filename(partition)) as file:
            pilot = _read_array(file, PILOT_DTYPE, pilot_index(key, num_slots)[0], 1)
            (entry,) = _read_array(
                file,
                _INDEX_ENTRY_DTYPE,
                slot_index(key, pilot, num_slots)[0],
                1,
                pilot_count(num_slots) * PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != _fingerprints(key)[0]:
            return None
        with _open_input(self.folder, _shard_filename(entry["shard"], "ids")) as file:
            return _read_array(
                file, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""

        def read_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                if self.shard_starts[shard] < self.shard_starts[shard + 1]:
                    with _open_input(
                        self.folder, _shard_filename(shard, "keys")
                    ) as file:
                        while data := file.read(_SLICE_BYTES):
                            yield pa.record_batch(
                                {"doc_id": np.frombuffer(data, "<i8")}
                            )

        return spark.range(len(self.shard_starts) - 1).mapInArrow(
            read_keys, "doc_id long"
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up `shard`, `offset` and `n_tokens` in the index for each distinct `doc_id`, dropping unknown ids."""

        def probe_index(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partition = key[0].as_py()
            if not (num_slots := self.part_keys[partition]):
                return
            with _open_input(self.folder, _index_filename(partition)) as file:
                pilots = _read_array(file, PILOT_DTYPE, 0, pilot_count(num_slots))
                entries = _read_array(
                    file, _INDEX_ENTRY_DTYPE, 0, num_slots, pilots.nbytes
                )
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                candidates = entries[
                    slot_index(
                        doc_ids, pilots[pilot_index(doc_ids, num_slots)], num_slots
                    )
                ]
                locations = pa.record_batch(
                    {"doc_id": doc_ids}
                    | {
                        name: candidates[name].astype(np.int64)
                        for name in _LOCATION_COLUMNS
                    }
                )
                yield locations.filter(
                    candidates["fingerprint"] == _fingerprints(doc_ids)
                )

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        return (
            _with_index_partition(distinct_keys, len(self.part_keys))
            .groupBy("part")
            .applyInArrow(probe_index, _LOCATION_SCHEMA)
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each key that `locate` finds.

        `ids` holds little-endian unsigned 32-bit integers. Reads of adjacent documents are coalesced into one request.
        """

        def read_token_ids(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_offsets = run_offsets(batch["shard"].to_numpy())
                for start, end in zip(shard_offsets, shard_offsets[1:]):
                    locations = batch.slice(start, end - start)
                    yield from map(
                        self._read_ids,
                        split_batch_by_size(
                            locations, locations["n_tokens"].to_numpy(), _SLICE_TOKENS
                        ),
                    )

        locations = (
            self.locate(keys)
            .repartition(len(self.shard_starts), "shard")
            .sortWithinPartitions("shard", "offset")
        )
        return locations.mapInArrow(
            read_token_ids, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _read_ids(self, locations: pa.RecordBatch) -> pa.RecordBatch:
        shards, offsets, lengths = (
            locations[name].to_numpy() for name in _LOCATION_COLUMNS
        )
        output_offsets = counts_to_offsets(lengths)
        contiguous_runs = run_offsets(offsets - output_offsets[:-1])
        with _open_input(self.folder, _shard_filename(shards[0], "ids")) as file:
            ranges = zip(
                offsets[contiguous_runs[:-1]], np.diff(output_offsets[contiguous_runs])
            )
            ids = np.concatenate(
                [_read_array(file, np.dtype(self.id_type), *span) for span in ranges],
                dtype="<u4",
            )
        starts = self.shard_starts[shards[0]] + offsets
        columns = {
            "doc_id": locations["doc_id"],
            "start": starts,
            "n_tokens": lengths,
            "ids": to_binary_array(ids, output_offsets),
        }
        return pa.record_batch(columns)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    shards: int | None = None,
    keys_per_part: int = 250_000,
) -> TokenStore:
    """Tokenize each text, append the end token (id 0), and write the token ids and their index to `folder`.

    The folder must not already contain a store. `shards` defaults to the session's shuffle partition count; each
    task streams its shard, regardless of size. Writes are atomic and retries idempotent, so executor loss is safe.

    A null or empty text is stored as just the end token. Rows are deduplicated by id, keeping the text that sorts
    first. Rows with a null id and all other columns are dropped, and empty input produces a store with no keys.
    """
    spark = docs.sparkSession
    folder = str(folder).rstrip("/")
    output_folder = Folder(spark, folder)
    if _MANIFEST_FILE in output_folder.names(""):
        raise FileExistsError(f"{folder} already holds a token store")
    folder = output_folder.qualified()
    id_type = (
        "<u2"
        if max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    partitioned = select_texts(docs).repartitionByRange(
        *([shards] if shards else []), "doc_id"
    )
    locations = materialise(
        _write_shards(
            partitioned.sortWithinPartitions("doc_id", "text"),
            folder,
            tokenizer_path,
            id_type,
        )
    )

    shard_stats = (
        locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("keys"))
        .collect()
    )
    token_counts = {row.shard: row.tokens for row in shard_stats}
    num_partitions = sum(row["keys"] for row in shard_stats) // keys_per_part + 1
    key_counts = dict(_write_index(locations, folder, num_partitions).collect())
    manifest = {
        "id_type": id_type,
        "shard_starts": counts_to_offsets(
            [
                token_counts.get(shard, 0)
                for shard in range(max(token_counts, default=-1) + 1)
            ]
        ).tolist(),
        "part_keys": [
            key_counts.get(partition, 0) for partition in range(num_partitions)
        ],
    }
    output_folder.create_text(_MANIFEST_FILE, json.dumps(manifest))
    return TokenStore.open(folder)


def _write_shards(
    sorted_docs: DataFrame, folder: str, tokenizer_path: str, id_type: str
) -> DataFrame:
    """Write each sorted partition as a shard, and return the location of each document."""
    get_encoder = broadcast_encoder(sorted_docs.sparkSession, tokenizer_path)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _deduplicate_sorted_ids(iter_text_slices(batches, _SLICE_BYTES))
        if (first_slice := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with (
            _open_atomic_output(folder, _shard_filename(shard, "ids")) as id_file,
            _open_atomic_output(folder, _shard_filename(shard, "keys")) as key_file,
        ):
            for batch in chain([first_slice], slices):
                ids, offsets = get_encoder().encode(batch["text"])
                id_file.write(ids.astype(id_type).tobytes())
                key_file.write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
                location_arrays = (
                    np.full(len(batch), shard),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                )
                yield pa.record_batch(
                    [batch["doc_id"], *location_arrays], ["doc_id", *_LOCATION_COLUMNS]
                )
                tokens_written += len(ids)

    return sorted_docs.mapInArrow(write_shard, _LOCATION_SCHEMA)


def _deduplicate_sorted_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        first_indices = run_offsets(doc_ids)[int(doc_ids[0] == previous_id) : -1]
        previous_id = doc_ids[-1]
        if len(first_indices):
            yield batch.take(first_indices)


def _write_index(locations: DataFrame, folder: str, num_partitions: int) -> DataFrame:
    """Write a perfect hash index for each partition, and return the key count per partition."""

    def write_partition(key: tuple, table: pa.Table) -> pa.Table:
        partition = key[0].as_py()
        doc_ids = table["doc_id"].to_numpy()
        pilots = find_pilots(doc_ids)
        entries = np.zeros(len(table), _INDEX_ENTRY_DTYPE)
        slots = slot_index(
            doc_ids, pilots[pilot_index(doc_ids, len(table))], len(table)
        )
        entries["fingerprint"][slots] = _fingerprints(doc_ids)
        for name in _LOCATION_COLUMNS:
            entries[name][slots] = table[name].to_numpy()
        with _open_atomic_output(folder, _index_filename(partition)) as file:
            file.write(pilots.tobytes() + entries.tobytes())
        return pa.table({"part": [partition], "keys": [len(table)]})

    return (
        _with_index_partition(locations, num_partitions)
        .groupBy("part")
        .applyInArrow(write_partition, "part long, keys long")
    )


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.withColumn(
        "part", shiftrightunsigned(xxhash64("doc_id"), 1) % num_partitions
    )


def _get_index_partition(key: np.ndarray, num_partitions: int) -> int:
    return (xxh64_intdigest(key.tobytes(), _SPARK_HASH_SEED) >> 1) % num_partitions


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Return a collision-free fingerprint for each key, so an unknown key never matches a stored one."""
    return mix64(doc_ids.astype(np.uint64) + GOLDEN_GAMMA)


def _shard_filename(shard: int, extension: str) -> str:
    return f"shard-{shard:06d}.{extension}"


def _index_filename(partition: int) -> str:
    return f"index-{partition:06d}.mph"


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip_bytes: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(count) * dtype.itemsize, skip_bytes + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and path. Spark leaves spaces unescaped and uses `s3a` for S3."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", folder)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _open_input(folder: str, name: str) -> pa.NativeFile:
    filesystem, root = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{root}/{name}")


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and rename it to `name` once the write succeeds."""
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/{name}.{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, f"{root}/{name}")
