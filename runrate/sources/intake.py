"""Detects which source files are new, changed or expired since an incremental result last ingested them.

Each result keeps a manifest, a Parquet table with one row per file it has ever ingested, and commits it atomically
with its data. Each run joins the manifest to a listing of the source to classify the files:

    new        not in the manifest
    changed    rewritten in place or into other files, or replaced when Spark overwrote its folder
    expired    deleted, which is not treated as a correction: its rows stay in the result
    compacted  deleted, and exactly the same rows are now in other files, its successors
    unchanged  not modified, or a successor of a compacted file

Only counts and bounded batches of the file names to read next are collected to the driver.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple, Protocol, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from runrate.sources.compaction import (
    FINGERPRINT_SCHEMA,
    fingerprint_files,
    find_exact_successors,
    find_candidate_successors,
    find_superseded_files,
)
from runrate.sources.files import SOURCE_FILE, TableFiles
from runrate.sources.schemas import create_empty_df
from runrate.storage.workspace import materialise

logger = logging.getLogger(__name__)

MAX_ENTRIES_PER_LOAD = 10_000
MANIFEST_SCHEMA = {
    "file": "string",
    "length": "bigint",
    "modified_at": "timestamp",
    "has_expired": "boolean",
    "in_last_load": "boolean",
    "days": "array<date>",
    "content": FINGERPRINT_SCHEMA,
    # 'compacted' for a compaction's input, 'heir' for its output (the successor); 'rewritten' if the rows also changed.
    "role": "string",
}
# A deleted file whose rows must also be removed from the result.
IS_WITHDRAWN = "entry_state = 'changed' AND found IS NULL"

_IS_PENDING = "entry_state IN ('new', 'changed')"
_IS_SUCCESSOR = "role = 'heir' AND file_state = 'unchanged'"
_IS_NEWLY_MISSING = "found IS NULL AND NOT has_expired"
_NEEDS_MANIFEST_UPDATE = f"{_IS_PENDING} OR has_expired != (found IS NULL)"
# Spark's part file names. They contain the write's UUID, so an overwrite never reuses a name.
_PART_FILE_PATTERN = r"(\A|/)part-[0-9]+-[0-9a-f]{8}-[^/]*\z"


class HistoryError(RuntimeError):
    """Raised when a result must be rebuilt but some of its source files have expired."""


class ExpiredRowStore(Protocol):
    """A store that retains the rows of files deleted from the source folder."""

    def rows_of(self, files: DataFrame) -> DataFrame | None:
        """Return all rows for the given manifest entries, or None if any entry is unavailable."""


class RebuildSource(NamedTuple):
    """The starting point of a rebuild. `restored` holds any rows that are only available from an archive.

    `basis` is a fingerprint that is stable while files are only added. Attempts with the same basis can share work.
    """

    basis: str
    restored: DataFrame | None


def top_level_entry(file: Column | str) -> Column:
    """Return the first segment of a file's path relative to the source folder."""
    return substring_index(file, "/", 1)


def get_dates_by_file(rows: DataFrame, day: Column | str) -> DataFrame:
    """Return the distinct dates in each `file` as `days`, including null dates."""
    day = col(day) if isinstance(day, str) else day
    dates = sort_array(collect_set(struct(day.alias("day"))))["day"]
    return rows.groupBy(col(SOURCE_FILE).alias("file")).agg(dates.alias("days"))


def compare_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each file in either input with its `file_state` and current (`found`) and ingested (`taken`) versions."""
    version = struct("length", "modified_at")
    current_files = listing.select(
        "file", version.alias("found"), col("content").alias("found_content")
    )
    ingested_files = manifest.select(
        "file",
        version.alias("taken"),
        "has_expired",
        "in_last_load",
        "days",
        "content",
        "role",
    )
    folder_window = Window.partitionBy(regexp_extract("file", r"\A.*/", 0))
    has_retained_file = expr("any(found IS NOT NULL AND taken IS NOT NULL)").over(
        folder_window
    )
    is_folder_replaced = (
        expr("any(taken IS NULL)").over(folder_window) & ~has_retained_file
    )
    state_sql = """
        CASE WHEN taken IS NULL THEN 'new'
             WHEN role = 'compacted' AND found IS NULL THEN 'compacted'
             WHEN role IN ('compacted', 'rewritten') THEN 'changed'
             WHEN found IS NULL THEN if(is_overwritten AND NOT has_expired, 'changed', 'expired')
             WHEN found = taken THEN 'unchanged'
             ELSE 'changed' END"""
    return (
        current_files.join(ingested_files, "file", "full")
        .withColumn(
            "is_overwritten", is_folder_replaced & col("file").rlike(_PART_FILE_PATTERN)
        )
        .withColumn("file_state", expr(state_sql))
        .drop("is_overwritten")
    )


class Intake:
    """Compares a source with the `manifest` of previously ingested files (None on the first run).

    `states` has one row per file. The unit of loading is the `entry`: a single file or, with `whole_folders`, a
    subfolder that is delivered, corrected and deleted as a whole.
    """

    def __init__(
        self,
        source: TableFiles,
        manifest: DataFrame | None,
        whole_folders: bool = False,
    ) -> None:
        self.source = source
        self._listing = source.listing().withColumn(
            "content", lit(None).cast(FINGERPRINT_SCHEMA)
        )
        self._whole_folders = whole_folders
        empty_df = create_empty_df(source.spark, MANIFEST_SCHEMA)
        self._compare(
            empty_df
            if manifest is None
            else empty_df.unionByName(manifest, allowMissingColumns=True)
        )

    def follow_rows(self, carry_over: bool = True) -> Self:
        """Detect compaction by searching added files for the rows of deleted files, in one pass over the added files.

        Intended for results that accumulate across loads. If the rows only moved, the successor files are marked as
        ingested, provided the caller has processed every row in the manifest (`carry_over`). Otherwise the old files
        are marked as changed, as they are if an earlier run already ingested duplicates of their rows from the new files.
        """
        if self.source.is_one_file:
            return self
        current_files = self.states.where("found IS NOT NULL")
        self._listing = current_files.where("file_state = 'unchanged'").select(
            "file", "found.*", "content"
        )
        if not self.has_news:
            return self
        pending = current_files.where("file_state != 'unchanged'").select(
            "file", "found.*"
        )
        missing = self.states.where("found IS NULL AND file_state != 'compacted'")
        n_missing = self.count("expired", "changed")
        files_to_scan = pending.select("file")
        if n_missing:
            files_to_scan = files_to_scan.union(
                find_candidate_successors(
                    self._listing, self.states.where(_IS_NEWLY_MISSING)
                ).select("file")
            )
        row_hashes = reduce(
            DataFrame.union,
            map(
                self.source.row_hashes, _iter_entry_batches(files_to_scan.toDF("entry"))
            ),
        )
        fingerprints = materialise(
            fingerprint_files(
                row_hashes, missing if n_missing else missing.limit(0), n_missing
            )
        )
        self._listing = self._listing.unionByName(
            pending.join(fingerprints, "file", "left").drop("holds")
        )
        manifest = self._register
        if (
            n_missing
            and not (
                superseded := find_superseded_files(missing, fingerprints)
            ).isEmpty()
        ):
            new_files = fingerprints.join(manifest, "file", "anti")
            manifest = self._handed_over(
                superseded,
                find_exact_successors(superseded, new_files) if carry_over else None,
            )
        self._compare(manifest)
        return self

    def heirs(self) -> tuple[DataFrame, int]:
        """Return the successor files and their count. Their rows are already ingested, so they must not be read."""
        return self.states.where(_IS_SUCCESSOR).select("file"), sum(
            total.heirs for total in self._totals.values()
        )

    def count(self, *file_states: str) -> int:
        """Return the number of files in any of the given states."""
        return sum(
            self._totals[state].files for state in file_states if state in self._totals
        )

    @property
    def new_bytes(self) -> int:
        """The total size of the new files in bytes."""
        return self._totals["new"].bytes if self.count("new") else 0

    @property
    def has_news(self) -> bool:
        """Whether the manifest needs updating, even if only because a file has expired."""
        return any(total.has_news for total in self._totals.values())

    def loads(self) -> Iterator[list[str]]:
        """Yield new and changed entry names in sorted, bounded batches. Call `register` on each before the next.

        Yields a single empty batch if the only changes are withdrawn files.
        """
        last_entry = ""
        while self.count("new", "changed"):
            pending = self.states.where(f"{_IS_PENDING} AND found IS NOT NULL").where(
                col("entry") > last_entry
            )
            entries = _names(pending)
            if entries or not last_entry:
                yield entries
            if len(entries) < MAX_ENTRIES_PER_LOAD:
                return
            last_entry = entries[-1]
            self._compare(self._register)

    def last_load(self) -> list[str]:
        """Return the entries of the last recorded batch that still exist, for resuming a run interrupted mid-batch."""
        return _names(self.states.where("in_last_load AND found IS NOT NULL"))

    def days_held(self, file_filter: Column) -> list[date | None]:
        """Return the distinct dates the matching files contained when ingested. Dates are few enough to collect."""
        return _collect_dates(self.states.where(file_filter))

    def touched_days(
        self, day: Column | str, count_expiry: bool = True
    ) -> tuple[set[date | None], DataFrame]:
        """Return the dates with added or removed rows, and the manifest with all of those changes applied.

        Intended for results that are recomputed per day. Only the `day` column of new and changed files is read.
        """
        batch_dates = [
            get_dates_by_file(self.source.read(entries), day)
            for entries in self.loads()
        ]
        manifest = materialise(
            self.register(
                days=reduce(DataFrame.union, batch_dates) if batch_dates else None
            )
        )
        stale_dates = self.days_held(
            expr(_NEEDS_MANIFEST_UPDATE if count_expiry else _IS_PENDING)
        )
        return {*stale_dates, *_collect_dates(manifest.where("in_last_load"))}, manifest

    def register(
        self, entries: Sequence[str] | None = None, days: DataFrame | None = None
    ) -> DataFrame:
        """Mark one batch from `loads` (by default, all batches) as ingested and return the updated manifest.

        `days` is the output of `get_dates_by_file`.
        """
        is_loaded = expr(_IS_PENDING)
        if entries is not None:
            is_loaded &= (
                col("entry").between(entries[0], entries[-1]) if entries else lit(False)
            )
            is_loaded |= expr(IS_WITHDRAWN)
        states = self.states.withColumn(
            "new_days", lit(None).cast(MANIFEST_SCHEMA["days"])
        )
        if days is not None:
            states = self.states.join(
                days.withColumnRenamed("days", "new_days"), "file", "left"
            )
        self._register = (
            states.withColumn("in_last_load", is_loaded)
            .withColumn("held", expr("if(in_last_load, found, taken)"))
            .where("held IS NOT NULL")
            .selectExpr(
                "file",
                "held.*",
                "found IS NULL AS has_expired",
                "in_last_load",
                "if(in_last_load, new_days, days) AS days",
                "if(in_last_load, found_content, content) AS content",
                "if(in_last_load, NULL, role) AS role",
            )
        )
        return self._register

    def start_over(
        self, archive: ExpiredRowStore | None = None, accept_loss: bool = False
    ) -> RebuildSource:
        """Mark every file as new for a full rebuild, and restore the rows of expired files from `archive`.

        Raises `HistoryError` if an expired file's rows cannot be restored, unless `accept_loss` is set.
        """
        expired = self.states.where("file_state = 'expired'").select("file")
        restored = None
        expired_manifest = self._register.join(expired, "file", "semi")
        if expired_totals := self._totals.get("expired"):
            restored = archive.rows_of(expired_manifest) if archive else None
            loss_summary = f"{expired_totals.files} expired file(s) of {self.source.path}, such as {expired_totals.example}"
            if restored is None and not accept_loss:
                raise HistoryError(
                    f"a rebuild would lose the rows of {loss_summary}; restore them, or ask for the rebuild"
                )
            if restored is None:
                logger.warning("rebuilding without %s", loss_summary)
        digest = bit_xor(
            xxhash64(
                "file",
                "file_state",
                "found",
                lit(self.source.path),
                lit(restored is None),
            )
        )
        fingerprint = (
            self.states.where("taken IS NOT NULL")
            .select(F.hex(coalesce(digest, lit(0))))
            .first()[0]
        )
        self._compare(
            expired_manifest.limit(0)
            if restored is None
            else expired_manifest.withColumn("has_expired", lit(True))
        )
        return RebuildSource(fingerprint, restored)

    def resume(self, manifest: DataFrame | None) -> bool:
        """After `start_over`, resume from an interrupted rebuild's manifest unless a file in it is changed or missing."""
        if manifest is None:
            return False
        if (
            not compare_files(self._listing, manifest)
            .where(f"file_state = 'changed' OR {_IS_NEWLY_MISSING}")
            .isEmpty()
        ):
            return False
        self._compare(manifest)
        return True

    def _handed_over(
        self, superseded: DataFrame, successors: DataFrame | None
    ) -> DataFrame:
        """Return the manifest with a compaction recorded, or with `superseded` marked rewritten if `successors` is None."""
        role = lit("rewritten" if successors is None else "compacted")
        updated = self._register.join(superseded, "file", "semi").withColumn(
            "role", role
        )
        if successors is not None:
            successor_entries = self._listing.join(
                successors, "file", "semi"
            ).withColumn("role", lit("heir"))
            updated = updated.unionByName(successor_entries, allowMissingColumns=True)
        unaffected = self._register.join(superseded, "file", "anti")
        return unaffected.unionByName(
            updated.withColumns({"has_expired": lit(False), "in_last_load": lit(False)})
        )

    def _compare(self, manifest: DataFrame) -> None:
        entry = col("file")
        entry_state = col("file_state")
        if self._whole_folders:
            entry = top_level_entry("file")
            file_states = collect_set("file_state").over(Window.partitionBy(entry))
            has_changes = arrays_overlap(file_states, lit(["new", "changed"]))
            entry_state = (
                when(size(file_states) == 1, entry_state)
                .when(has_changes, "changed")
                .otherwise("unchanged")
            )
        states = compare_files(self._listing, manifest).withColumns(
            {"entry": entry, "entry_state": entry_state}
        )
        self._register, self.states = manifest, materialise(states)
        totals = self.states.groupBy("file_state").agg(
            expr("count(*) AS files"),
            expr("sum(found.length) AS bytes"),
            expr("min(file) AS example"),
            expr(f"count_if({_IS_SUCCESSOR}) AS heirs"),
            expr(f"any({_NEEDS_MANIFEST_UPDATE}) AS has_news"),
        )
        self._totals = {total.file_state: total for total in totals.collect()}
        logger.info(
            "%s: %s",
            self.source.path,
            {state: total.files for state, total in self._totals.items()},
        )


def _collect_dates(files: DataFrame) -> list[date | None]:
    return [row[0] for row in files.select(explode("days")).distinct().collect()]


def _iter_entry_batches(states: DataFrame) -> Iterator[list[str]]:
    yield (names := _names(states))
    while len(names) == MAX_ENTRIES_PER_LOAD:
        yield (names := _names(states.where(col("entry") > names[-1])))


def _names(states: DataFrame) -> list[str]:
    return [
        row.entry
        for row in states.select("entry")
        .distinct()
        .orderBy("entry")
        .take(MAX_ENTRIES_PER_LOAD)
    ]
