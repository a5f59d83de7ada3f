"""Streaming file sources and sinks with exactly-once micro-batch commits."""

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from gleanery.runtime.filesystem import is_file
from gleanery.runtime.frames import create_small_df
from gleanery.runtime.parallel import repartition_if_small
from gleanery.sources.layouts import Layout
from gleanery.sources.ledger import register_new_records
from gleanery.sources.lines import assign_line_ids, lines_from_table, lines_from_text
from gleanery.sources.parsing import parse_and_quarantine_lines
from gleanery.sources.store import Commit, Store, StoredTable
from gleanery.sources.tables import CITATION_FILES, LINE_SCHEMA, is_table_path
from gleanery.sources.xml_records import split_xml_table

# Results must include arbitrarily late rows, so state cannot be evicted by a watermark. RocksDB
# keeps state on disk and checkpoints only the changelog. Existing session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Local property that exposes the query ID to a sink. The ID is stable for a given checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"
# Text line IDs in commit n are offset by n times this value.
LINE_IDS_PER_BATCH = 10**12
POLL_SECONDS = 1
ENCODED_GLOB_CHAR_PATTERN = r"\*|%3F|%5[B-D]|%7[BD]"
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

BatchWriter = Callable[[DataFrame, Commit], object]

# A query copies the session config on startup, so jobs must not start concurrently.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger and rate limit settings for a stream.

    Attributes:
        every: Processing-time trigger interval, such as ``1 minute``. If unset, the job processes
            all available files and stops.
        files_per_batch: Maximum number of files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Schedule()


class StreamJob:
    """A streaming job whose sources and sinks start and stop together."""

    def __init__(self, spark: SparkSession, output_path: str, schedule: Schedule):
        self.spark = spark
        self.output_path = output_path
        self.schedule = schedule
        self.store = Store(spark, output_path)
        self._writers: dict[str, DataStreamWriter] = {}

    def rows(self, path: str, schema: str) -> DataFrame:
        """Stream rows from incoming Parquet files."""
        return self._load(self._reader().format("parquet").schema(schema), path)

    def lines(self, path: str) -> DataFrame:
        """Stream lines from incoming text files or a ``.parquet`` line table."""
        if is_table_path(path):
            return lines_from_table(self.rows(path, LINE_SCHEMA))
        return lines_from_text(self._load(self._reader().format("text"), path))

    def xml_files(self, path: str) -> DataFrame:
        """Stream incoming file paths or table rows as input for ``read_batch_records``."""
        if is_table_path(path):
            return self.rows(path, CITATION_FILES.schema)
        reader = self._reader().format("binaryFile").schema(FILE_LISTING_SCHEMA)
        return reader.load(self._watched(path)).select("path")

    def prepare(self, initialize: Callable[[Commit], object]) -> None:
        """Commit the stream's prerequisites, such as a model, unless a previous run already did."""
        if self.store.is_new():
            with self.store.commit() as commit:
                initialize(commit)

    def append(self, stream_df: DataFrame, name: str) -> None:
        """Append a stream to the plain Parquet table ``name``."""
        writer = stream_df.writeStream.format("parquet")
        self._writers[name] = writer.option("path", f"{self.output_path}/{name}")

    def write_changes(self, agg_df: DataFrame, table: StoredTable) -> None:
        """Write the updated rows of a streaming aggregate to ``table`` on each micro-batch."""
        self.commit_batches(
            agg_df, lambda updates_df, commit: commit.write(table, updates_df)
        )

    def commit_batches(self, stream_df: DataFrame, write_batch: BatchWriter) -> None:
        """Run ``write_batch`` in one commit per micro-batch. A job supports one such sink."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
            last_query_id, _, last_batch_id = self.store.manifest().label.rpartition(
                "_"
            )
            if last_query_id not in ("", query_id):
                raise RuntimeError(
                    f"The tables in {self.output_path} have lost their checkpoint."
                )
            if last_query_id and batch_id <= int(last_batch_id):
                # Committed batch replayed after a restart. Stateful operators must still process it.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.store.commit(f"{query_id}_{batch_id}") as commit:
                write_batch(batch_df, commit)

        self._writers["store"] = stream_df.writeStream.outputMode(
            "update"
        ).foreachBatch(process_batch)

    def run(self) -> None:
        """Run all sinks until they catch up or, with a trigger interval, until one fails."""
        queries: list[StreamingQuery] = []
        try:
            with _start_lock, _temporary_conf_defaults(self.spark, STATE_STORE_CONF):
                for name, writer in self._writers.items():
                    queries.append(self._start(name, writer))
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        interval = self.schedule.every
        configured_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return configured_writer.start(
            checkpointLocation=f"{self.output_path}/_checkpoints/{name}"
        )

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.schedule.files_per_batch,
            # By default, Spark ignores files more than a week older than the newest file seen.
            maxFileAge="36500d",
        )

    def _load(self, reader: DataStreamReader, path: str) -> DataFrame:
        """Load a stream, failing on file paths with glob characters to prevent duplicate reads."""
        stream_df = reader.load(self._watched(path))
        if is_file(self.spark, path):
            return stream_df
        file_path = col("_metadata.file_path")
        path_error = raise_error(
            format_string("Rename %s without any of *?[]{}\\", file_path)
        )
        has_glob_chars = file_path.rlike(ENCODED_GLOB_CHAR_PATTERN)
        return stream_df.filter(when(has_glob_chars, path_error).otherwise(True))

    def _watched(self, path: str) -> str:
        """Convert a single file path to a glob, since file sources require a directory or glob."""
        return re.sub(r"([^/]+)$", r"{\1}", path) if is_file(self.spark, path) else path


def parse_and_quarantine_batch(
    lines_df: DataFrame, layout: Layout, commit: Commit
) -> DataFrame:
    """Parse a micro-batch into typed rows, quarantining malformed lines in the same commit."""
    numbered_df = assign_line_ids(
        lines_df, first=commit.manifest.version * LINE_IDS_PER_BATCH + 1
    )
    return parse_and_quarantine_lines(
        repartition_if_small(numbered_df, "line_id"), layout, commit
    )


def read_batch_records(files_df: DataFrame, commit: Commit) -> DataFrame:
    """Read records from an ``xml_files`` micro-batch. Directory files are read incrementally."""
    if files_df.columns != ["path"]:
        return split_xml_table(files_df).records
    # Deduplicate paths: Spark lists a file multiple times if its path contains glob characters.
    paths = {
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in files_df.collect()
    }
    if not paths:
        return split_xml_table(
            create_small_df(files_df.sparkSession, [], CITATION_FILES.schema)
        ).records
    return register_new_records(commit, *paths)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
