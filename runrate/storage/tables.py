"""Parquet result tables whose data and metadata are committed atomically."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from runrate.storage.publication import Publication

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS_PER_PARTITION = 16


@dataclass(frozen=True)
class Draft:
    """Staged data that has been written to storage but is not yet visible to readers of the table."""

    folders: list[str]
    schema: StructType

    def split(self, partitions: Iterable[date | str | None]) -> tuple["Draft", "Draft"]:
        """Split into two drafts: the given partitions and the remaining ones."""
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        selected = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]
        remaining = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partition_values
        ]
        return Draft(selected, self.schema), Draft(remaining, self.schema)

    def by_write(self) -> dict[str, list[str | None]]:
        """Map each write directory to its partition values in this draft (an empty list if unpartitioned)."""
        partitions_by_write = defaultdict(list)
        for folder in self.folders:
            partition_values = partitions_by_write[folder.partition("/")[0]]
            value = _parse_partition_value(folder)
            if value:
                partition_values.append(None if value == _NULL_PARTITION else value)
        return dict(partitions_by_write)


class ResultTable(Publication):
    """A table that can be fully overwritten, or read and updated by date partition.

    Data is not repartitioned before writing: a load covers few months, so each task writes few files,
    and a skewed month is written in parallel by all tasks that hold its rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.partition_by = partition_by

    @property
    def is_blank(self) -> bool:
        """Whether the table has no data files, as is the case before its first write and after `clear`."""
        return not self._folders()

    def partitions(self) -> list[date]:
        """Return the non-null partition dates in ascending order."""
        partition_values = {
            _parse_partition_value(folder) for folder in self._folders()
        } - {_NULL_PARTITION, ""}
        return sorted(map(date.fromisoformat, partition_values))

    def read(self, partitions: Iterable[date | None] | None = None) -> DataFrame:
        """Read the current version. If `partitions` is given, no other partition is listed or scanned."""
        return self.read_draft(
            self.stored() if partitions is None else self.stored().split(partitions)[0]
        )

    def stored(self) -> Draft:
        """Return the current version as a draft, so that the next version can reuse its directories."""
        commit = self._current()
        return Draft(commit["folders"], StructType.fromJson(commit["schema"]))

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table."""
        self.publish(self.draft(rows), **notes)

    def replace_partitions(
        self, rows: DataFrame, emptied: Iterable[date] = (), **notes: Any
    ) -> None:
        """Overwrite the partitions present in `rows` or listed in `emptied`, leaving the others unchanged."""
        if not self.partition_by:
            raise ValueError(f"{self.root} was opened without a partition column")
        draft = self.draft(rows)
        replaced_partitions = {
            *map(_parse_partition_value, draft.folders),
            *map(date.isoformat, emptied),
        }
        retained = [
            folder
            for folder in self._folders()
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        self.publish(Draft(retained + draft.folders, draft.schema), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, compacting any partition that exceeds `MAX_FOLDERS_PER_PARTITION` into one directory."""
        draft = self.draft(rows)
        folders = self._folders() + draft.folders
        counts = Counter(map(_parse_partition_value, folders))
        if to_compact := [
            folder
            for folder in folders
            if counts[_parse_partition_value(folder)] > MAX_FOLDERS_PER_PARTITION
        ]:
            compacted = self.draft(self.read_draft(Draft(to_compact, draft.schema)))
            folders = sorted({*folders, *compacted.folders} - {*to_compact})
        self.publish(Draft(folders, draft.schema), **notes)

    def clear(self) -> None:
        """Publish a version with no data or metadata. Existing files are not deleted."""
        if self.exists:
            self._publish([], self._current()["schema"], {})

    def draft(self, rows: DataFrame) -> Draft:
        """Stage rows without publishing them, so that they can be validated first."""
        write_dir = self._new_write()
        rows.write.parquet(f"{self.root}/{write_dir}", partitionBy=self.partition_by)
        if not self.partition_by:
            return Draft([write_dir], rows.schema)
        return Draft(
            [
                f"{write_dir}/{name}"
                for name in self._folder.names(write_dir)
                if "=" in name
            ],
            rows.schema,
        )

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read a draft's rows from storage."""
        if not draft.folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in draft.schema
            )
            return self.spark.range(1).limit(0).select(*null_columns)
        reader = self.spark.read.schema(draft.schema).option("basePath", self.root)
        stored_df = reader.parquet(
            *(f"{self.root}/{folder}" for folder in draft.folders)
        )
        return stored_df.selectExpr(*(f"`{name}`" for name in draft.schema.names))

    def publish(self, draft: Draft, **notes: Any) -> None:
        """Commit a draft as the full contents of the table."""
        self._publish(draft.folders, draft.schema.jsonValue(), notes)

    def _folders(self) -> list[str]:
        return self._current()["folders"] if self.exists else []


def write_table(rows: DataFrame, root: str) -> DataFrame:
    """Overwrite a result table and read it back."""
    table = ResultTable(rows.sparkSession, root)
    table.replace(rows)
    return table.read()


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].rpartition("=")[2]
