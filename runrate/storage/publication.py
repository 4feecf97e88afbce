"""Versioned, atomic publishing, so that results stay readable while they are being replaced.

Spark's overwrite mode clears a directory before writing, so a failed job would leave an empty report. Instead,
each write goes to its own directory, and a numbered commit record then lists the active directories:

    <root>/write=<id>/...           immutable data files
    <root>/_published/00000007.json commit records; the latest defines the current version
    <root>/_unpublished/<name>/...  commit records of a rebuild, not visible to readers

Nothing is ever deleted; `superseded` lists what a retention policy may remove.
"""

import json
import logging
import uuid
from copy import copy
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from runrate.storage.files import Folder

logger = logging.getLogger(__name__)

_COMMITS_DIR = "_published"
_UNPUBLISHED_DIR = "_unpublished"
_WRITE_PREFIX = "write="


class Publication:
    """A single-writer result directory, pinned to the version that was current when it was opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.root
        self._predecessor: Publication | None = None
        self._open(_COMMITS_DIR)

    @property
    def exists(self) -> bool:
        """Whether anything has been published."""
        return self._record is not None

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed with the current version, such as the last load applied."""
        return self._record["notes"] if self._record else {}

    def paths(self) -> list[str]:
        """Return the data directories of the current version, for external readers."""
        return [f"{self.root}/{folder}" for folder in self._current()["folders"]]

    def superseded(self) -> list[str]:
        """Return directories the current version does not reference, excluding writes that may be in progress."""
        referenced, unreferenced = {
            *self._current()["folders"],
            self.notes.get("attachment", ""),
        }, []
        referenced_write_dirs = {folder.partition("/")[0] for folder in referenced}
        for write_dir in self._folder.names(""):
            if (
                not _WRITE_PREFIX < write_dir < self._next_write_prefix()
                or write_dir in referenced
            ):
                continue
            if write_dir in referenced_write_dirs:
                subdirs = (
                    f"{write_dir}/{name}"
                    for name in self._folder.names(write_dir)
                    if not name.startswith(("_", "."))
                )
                unreferenced += [
                    subdir for subdir in subdirs if subdir not in referenced
                ]
            else:
                unreferenced.append(write_dir)
        return [f"{self.root}/{folder}" for folder in unreferenced]

    def attach(self, df: DataFrame) -> str:
        """Write a metadata table and return its directory. Commit that as the `attachment` note to make it current."""
        write_dir = self._new_write()
        df.write.parquet(f"{self.root}/{write_dir}")
        return write_dir

    def attachment(self) -> DataFrame | None:
        """Read the metadata table committed with the current version, such as its source file manifest."""
        write_dir = self.notes.get("attachment")
        return (
            self.spark.read.parquet(f"{self.root}/{write_dir}") if write_dir else None
        )

    def annotate(self, **notes: Any) -> None:
        """Update the given metadata keys, leaving the data and other keys unchanged."""
        commit = self._record or {"folders": [], "schema": {}}
        if self.notes | notes != self.notes:
            self._publish(commit["folders"], commit["schema"], self.notes | notes)

    def successor(self, name: str | None = None) -> Self:
        """Return an initially empty staging publication under the same root, hidden from readers until `adopt`.

        With a `name`, its commits persist across restarts: reopening it resumes from its last commit.
        """
        staging = copy(self)
        staging._predecessor = self
        staging._open(f"{_UNPUBLISHED_DIR}/{name}" if name else None)
        return staging

    def adopt(self, successor: Self) -> None:
        """Atomically replace the data and metadata with those of `successor`."""
        self._publish(**successor._current())

    def _open(self, commits_dir: str | None) -> None:
        file_names = self._folder.names(commits_dir) if commits_dir else []
        latest_file = max(
            (name for name in file_names if name.endswith(".json")), default=None
        )
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self._record = (
            json.loads(self._folder.read_text(f"{commits_dir}/{latest_file}"))
            if latest_file
            else None
        )
        self._records = commits_dir

    def _current(self) -> dict[str, Any]:
        if self._record is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self._record

    def _next_write_prefix(self) -> str:
        return f"{_WRITE_PREFIX}{(self._predecessor or self).version + 1:08d}-"

    def _new_write(self) -> str:
        return self._next_write_prefix() + uuid.uuid4().hex[:12]

    def _publish(
        self, folders: list[str], schema: dict[str, Any], notes: dict[str, Any]
    ) -> None:
        """Commit `folders` as the current version. Fails if another writer has committed in the meantime."""
        commit = {"folders": folders, "schema": schema, "notes": notes}
        if self._records:
            self._folder.create_text(
                f"{self._records}/{self.version + 1:08d}.json", json.dumps(commit)
            )
            self.version += 1
            logger.info(
                "recorded version %d in %s/%s", self.version, self.root, self._records
            )
        self._record = commit
