"""Read incoming extracts as streams and apply each micro-batch to the warehouse exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardstar.model.operational import with_extract_metadata
from yardstar.model.table import Table
from yardstar.operators.frames import cached
from yardstar.session import get_unset_defaults, session_options, get_shuffle_partitions
from yardstar.sources.catalog import refresh_catalog
from yardstar.sources.extracts import extract_path
from yardstar.sources.warehouse import TableVersion, Warehouse

# Extracts can arrive weeks late and must not be dropped, so there is no watermark to evict state.
# RocksDB keeps the state on disk rather than on the executor heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Inbox:
    """A landing directory where new Parquet files arrive under `<table>.parquet/`, in any order.

    Attributes:
        poll_every: trigger interval, such as "1 minute". If unset, the job processes available files and stops.
        files_per_batch: maximum number of files per micro-batch.
        state_partitions: fixed when a job first starts; defaults to the session's shuffle partition count.
    """

    folder: str
    poll_every: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(with_extract_metadata(table).schema)
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
        }
        return reader.options(**options).parquet(extract_path(self.folder, table))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit only the first occurrence of each distinct row.

    Streaming `dropDuplicates` shuffles every copy of a row to one task. Deduplicating each Arrow batch
    first provides the partial aggregation that Spark adds automatically in batch queries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def start(
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], Sequence[TableVersion]],
    warehouse: Warehouse,
    inbox: Inbox,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the warehouse.

    `apply_batch` writes new table versions for each batch, numbered from 1. The versions and batch
    number are committed atomically, so a committed batch that Spark replays after a crash is skipped.
    """
    progress_key = f"stream {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if batch_number <= warehouse.notes.get(progress_key, 0):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with (
            _materialize_batch(batch_df)
            if output_mode == "update"
            else nullcontext(batch_df)
        ) as df:
            versions = apply_batch(df, batch_number)
        warehouse.publish(*versions, notes={progress_key: batch_number})
        refresh_catalog(warehouse, versions)

    trigger = (
        {"processingTime": inbox.poll_every}
        if inbox.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    options = get_unset_defaults(warehouse.spark, STATE_OPTIONS)
    if inbox.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(inbox.state_partitions)
    # A query copies the session options when it starts, so they can be restored immediately.
    with _QUERY_START_LOCK, session_options(warehouse.spark, options):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/streams/{name}"
        ).start()


@contextmanager
def _materialize_batch(updates: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch so its stateful operators run only once, even if the sink reads it repeatedly."""
    # Coalescing also drops the sort order of an aggregation, which Spark's cache fails to resolve here.
    with cached(
        updates.coalesce(get_shuffle_partitions(updates.sparkSession))
    ) as cached_df:
        cached_df.count()
        yield cached_df
