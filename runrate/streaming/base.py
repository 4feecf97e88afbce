"""Base classes for streams, each with a landing directory, a checkpoint and a result table."""

import logging
import uuid
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.operators.joins import apply_join_hint
from runrate.sources import Sources, scan_table
from runrate.sources.archive import Archive
from runrate.sources.files import relative_file_path
from runrate.sources.intake import Intake, RebuildSource
from runrate.sources.schemas import TABLES, to_ddl
from runrate.storage import ResultTable
from runrate.storage.files import Folder
from runrate.storage.publication import Publication

logger = logging.getLogger(__name__)

MAX_BATCH_BYTES = 256 << 30

_MIN_BATCHES = 3
_SETTINGS_FILE = "settings.json"
# By default Spark ignores files over a week older than the newest one, even if they have only just been moved in.
_UNLIMITED_FILE_AGE = "365000d"


class TableStream(ABC):
    """Incrementally updates `<output_dir>/result` from the Parquet files of one source table.

    `sources` supplies the static tables. A stream restarted with the same `output_dir` resumes from its
    checkpoint. Spark may then replay the last micro-batch, so `apply` must be idempotent.
    """

    source: ClassVar[str] = "transaction_log"
    columns: ClassVar[tuple[str, ...]]
    partition_by: ClassVar[str | None] = None
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, sources: Sources, output_dir: str, config: ForecastConfig = DEFAULT_CONFIG
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.config = config
        self.output_dir = str(output_dir).rstrip("/")
        self.result = ResultTable(
            self.spark, f"{self.output_dir}/result", self.partition_by
        )
        # Stores the source file manifest and the rebuild count. Each rebuild has its own checkpoint and state tables.
        self._progress = Publication(self.spark, f"{self.output_dir}/source")
        self._tables: dict[str, ResultTable] = {}

    def relevant(self, df: DataFrame) -> DataFrame:
        """Filter to the source rows that can affect the result."""
        return df

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the filtered rows."""
        return df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the result with one micro-batch of prepared rows."""

    def table(self, name: str, partition_by: str | None = None) -> ResultTable:
        """Return one of the stream's internal state tables. Each rebuild starts with a new, empty one."""
        root = self._own_folder(name)
        if root not in self._tables:
            self._tables[root] = ResultTable(self.spark, root, partition_by)
        return self._tables[root]

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Stream from a directory with `every` as the trigger interval, or with an available-now trigger if unset.

        Files may be in the directory itself or in partition directories such as `run_date=2025-10-17`. The checkpoint
        determines which are new, regardless of event or modification times. Only `refresh` detects compaction.
        """
        self._keep_settings()
        if self._progress.notes.get("is_rebuilding"):
            raise RuntimeError(
                f"a rebuild of {self.output_dir} was stopped; refresh the stream first"
            )
        if self._progress.notes.get("is_in_step"):
            self._progress.annotate(is_in_step=False)
        return self._start(landing_dir, every, max_batch_bytes)

    def catch_up(
        self, landing_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing_dir, max_batch_bytes=max_batch_bytes).awaitTermination()

    def refresh(
        self,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        rebuild: bool = False,
        archive: Archive | None = None,
    ) -> DataFrame:
        """Ingest new files from the stored source table and return the result.

        A directory is streamed in place, in batches capped at `max_batch_bytes` and a third of the new data. Expired
        or compacted files have no effect. A rewritten file or `rebuild=True` triggers a rebuild. Readers see the old
        result until the new one is complete, and an interrupted rebuild resumes from its last batch. An automatic
        rebuild that would lose rows from expired files raises a `HistoryError`, unless `archive` contains them.
        """
        self._keep_settings()
        source = self.sources.files(self.source)
        progress = self._progress
        published = self.result
        if archive:
            archive.take_in(source)
        manifest_df = progress.attachment()
        # `is_in_step` means the stream has processed exactly the files in the manifest.
        load = Intake(source, manifest_df).follow_rows(
            carry_over=progress.notes.get("is_in_step", False)
        )
        needs_rebuild = progress.notes.get("is_rebuilding") or (
            manifest_df is None and published.exists
        )
        # The checkpoint tracks files by absolute path, so it would treat files in a moved directory as new.
        source_moved = progress.notes.get("source_path", source.path) != source.path
        if rebuild or needs_rebuild or source_moved or load.count("changed"):
            self._rebuild(
                load, load.start_over(archive, accept_loss=rebuild), max_batch_bytes
            )
        else:
            if load.has_news or manifest_df is None:
                manifest_dir = progress.attach(load.register())
                progress.annotate(
                    attachment=manifest_dir, source_path=source.path, is_in_step=False
                )
            self._stream_new_files(load, max_batch_bytes)
            progress.annotate(is_in_step=True)
        return published.read()

    def _rebuild(
        self, load: Intake, rebuild: RebuildSource, max_batch_bytes: int
    ) -> None:
        """Stream all files into a staging version of the result, which has its own manifest until it is promoted."""
        progress, published = self._progress, self.result
        attempt = progress.successor(f"{self._rebuilds}-{rebuild.basis}")
        if progress.notes.get("is_rebuilding") and load.resume(attempt.attachment()):
            logger.warning("going on with the rebuild of %s", self.output_dir)
        else:
            logger.warning("rebuilding %s", self.output_dir)
            progress.annotate(rebuilds=self._rebuilds + 1, is_rebuilding=True)
            attempt = progress.successor(f"{self._rebuilds}-{rebuild.basis}")
        self.result = published.successor(f"{self._rebuilds}-{rebuild.basis}")
        try:
            if rebuild.restored is not None and not attempt.exists:
                self._restore(self._prepared(rebuild.restored))
            attempt.annotate(
                attachment=attempt.attach(load.register()), source_path=load.source.path
            )
            self._stream_new_files(load, max_batch_bytes)
            published.adopt(self.result)
        finally:
            self.result = published
        progress.annotate(**attempt.notes, is_rebuilding=False, is_in_step=True)

    @property
    def _rebuilds(self) -> int:
        return self._progress.notes.get("rebuilds", 0)

    def _own_folder(self, name: str) -> str:
        return (
            f"{self.output_dir}/{name}-{self._rebuilds}"
            if self._rebuilds
            else f"{self.output_dir}/{name}"
        )

    def _start(
        self,
        landing_dir: str,
        every: str | None,
        max_batch_bytes: int,
        skipped_files: DataFrame | None = None,
    ) -> StreamingQuery:
        schema = to_ddl({name: TABLES[self.source][name] for name in self.columns})
        reader = self._session().readStream.schema(schema)
        df = reader.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
        ).parquet(str(landing_dir))
        if skipped_files is not None:
            df = (
                df.withColumn("file", relative_file_path(landing_dir))
                .join(skipped_files, "file", "anti")
                .drop("file")
            )
        return (
            self.prepare(self.relevant(df))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._own_folder("checkpoint"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._take_batch)
            .start()
        )

    def _stream_new_files(self, load: Intake, max_batch_bytes: int) -> None:
        path, new_bytes = load.source.path, load.new_bytes
        if load.count("new", "unchanged"):
            self.sources.check(self.source)
        if load.source.is_one_file:
            source_df = scan_table(self.spark, path, TABLES[self.source]).select(
                *self.columns
            )
            path, new_bytes = self._split(
                self.relevant(source_df), f"parts-{self._rebuilds}"
            )
        batch_bytes = min(max_batch_bytes, new_bytes // _MIN_BATCHES or max_batch_bytes)
        compacted_files, n_files = load.heirs()
        self._start(
            path,
            None,
            batch_bytes,
            apply_join_hint(compacted_files, n_files) if n_files else None,
        ).awaitTermination()
        if not self.result.exists:
            self._take_batch(self._prepared(load.source.read([])), batch_id=-1)

    def _prepared(self, df: DataFrame) -> DataFrame:
        return self.prepare(self.relevant(df.select(*self.columns)))

    def _restore(self, batch_df: DataFrame) -> None:
        """Seed a rebuild with archived rows, which the streaming query will never read."""
        self.apply(batch_df, batch_id=-1)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)

    def _split(self, df: DataFrame, name: str) -> tuple[str, int]:
        """Split one file's rows into several files, as Spark streams whole files. Return their path and total bytes."""
        folder = Folder(self.spark, self.output_dir)
        if name not in folder.names(""):
            staging_dir = f"{name}.{uuid.uuid4().hex}.pending"
            writer = df.write.option(
                "maxRecordsPerFile", df.count() // _MIN_BATCHES + 1
            )
            writer.parquet(f"{self.output_dir}/{staging_dir}")
            folder.move(staging_dir, name)
        return f"{self.output_dir}/{name}", folder.size(name)

    def _session(self) -> SparkSession:
        return self.spark

    def _keep_settings(self) -> None:
        """Refuse to add rows to a result whose earlier rows were worked out under other settings."""
        folder = Folder(self.spark, self.output_dir)
        config_json = self.config.to_json()
        if _SETTINGS_FILE not in folder.names(""):
            folder.create_text(_SETTINGS_FILE, config_json)
        elif folder.read_text(_SETTINGS_FILE) != config_json:
            raise ValueError(
                f"the stream in {self.output_dir} was started with other settings; use a new folder"
            )


class TotalsStream(TableStream):
    """A complete-mode stream whose `prepare` sums `measures`. Each micro-batch overwrites the result."""

    measures: ClassVar[tuple[str, ...]]
    output_mode = "complete"

    def __init__(
        self,
        sources: Sources,
        output_dir: str,
        config: ForecastConfig = DEFAULT_CONFIG,
        state_partitions: int = 4,
    ) -> None:
        """The aggregation state stays small regardless of ledger size, so a few `state_partitions` are enough."""
        super().__init__(sources, output_dir, config)
        self.state_partitions = state_partitions

    def _restore(self, batch_df: DataFrame) -> None:
        """Store the totals of archived rows in a separate table, since the state store only covers streamed rows."""
        self.table("restored").replace(batch_df)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if (restored := self.table("restored")).exists:
            sums = (
                F.sum(name).cast(batch_df.schema[name].dataType).alias(name)
                for name in self.measures
            )
            batch_df = (
                batch_df.unionByName(restored.read())
                .groupBy(*batch_df.drop(*self.measures).columns)
                .agg(*sums)
            )
        self.apply(batch_df, batch_id)

    def _session(self) -> SparkSession:
        """Create a dedicated session, since its shuffle partition setting determines the number of state partitions."""
        session = self.spark.newSession()
        for key, value in (
            self.spark.conf.getAll
            | {"spark.sql.shuffle.partitions": self.state_partitions}
        ).items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        return session
