"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from demandcast.plans.ingest import DeliveryStore
from demandcast.scale.scratch import RollingTable
from demandcast.sources.delivery_files import add_line_numbers
from demandcast.streaming.tables import StreamedTable


class DeliveryIngest(StreamedTable):
    """Loads a stream of lines into a ``DeliveryStore``; ``read`` returns the counts per file.

    Each file must arrive within a single batch. The lines are either already numbered or come from
    ``read_raw_lines``. Replaying a batch after a restart is idempotent, because the store's ledger
    already lists its files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = DeliveryStore(spark, folder)

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        staging_table = RollingTable("lines")

        def load_batch(batch_df: DataFrame, _: int) -> None:
            self.store.load(
                batch_df
                if "line_no" in batch_df.columns
                else add_line_numbers(batch_df, staging_table)
            )

        return lines_df.writeStream.foreachBatch(load_batch)

    def read(self) -> DataFrame:
        return self.store.files()
