"""Base classes for streaming jobs that maintain a stored table and resume exactly where they stopped.

Each job owns one folder, which contains its table, its checkpoint and any staged replay input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandcast.functions.sql import aggregate, select
from demandcast.session import temporary_settings
from demandcast.sources.log_table import LogTable
from demandcast.streaming.replay import replay_table

# There is no watermark, so state grows with the number of keys. Keep it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class StreamedTable(ABC):
    """A streaming job and the table that it maintains in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.staging = f"{folder}/input"

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK:
            defaults = {
                name: value
                for name, value in STATE_SETTINGS.items()
                if not self.spark.conf.get(name, None)
            }
            with temporary_settings(self.spark, defaults):
                return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()

    def backfill(self, source_folder: str, *table_names: str) -> DataFrame:
        """Replay the named tables from ``source_folder``, resuming an interrupted backfill if there is one."""
        return self.catch_up(
            *(
                replay_table(self.spark, source_folder, name, self.staging)
                for name in table_names
            )
        )

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch. Safe to call while the stream is running."""


class MergedTable(StreamedTable):
    """A merge-on-read table that doubles as the job's state: each batch is reduced by ``merge`` and logged."""

    output_mode = "append"

    def transform(self, *streams: DataFrame) -> DataFrame:
        (stream_df,) = streams
        return stream_df

    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce rows, some of which may already be merged, to the current state. Keeps all rows by default."""
        return df

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.merge(batch_df)

    def present(self, merged_df: DataFrame) -> DataFrame:
        return merged_df

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        log_table = self._log()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if log_table.has_batch(batch_id):
                # This batch was written before the restart. It must still run so that Spark commits its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                log_table.add(self.changes(batch_df, batch_id), batch_id)

        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(write_batch)
        )

    def read(self) -> DataFrame:
        return self.present(self._log().read())

    def _log(self) -> LogTable:
        return LogTable(self.spark, f"{self.folder}/table", self.merge)


class AggregatedTable(MergedTable):
    """A streaming aggregation by ``keys``. Spark manages the state, and each batch upserts only the changed keys."""

    output_mode = "update"
    keys: tuple[str, ...]

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return select(batch_df, "*", batch_id=f"{batch_id}L")

    def merge(self, df: DataFrame) -> DataFrame:
        latest_aggs = {
            name: f"max_by({name}, batch_id)"
            for name in df.columns
            if name not in self.keys
        }
        return aggregate(df, self.keys, **latest_aggs)

    def present(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.drop("batch_id")
