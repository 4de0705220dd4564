"""Exactly-once ingestion of CSV delivery files into a typed table and a quarantine table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import select, text
from demandcast.operators import deliveries
from demandcast.scale.parallel import run_in_parallel
from demandcast.sources.log_table import LogTable
from demandcast.sources.schemas import to_ddl


class DeliveryStore:
    """Stores accepted rows partitioned by split and day, rejected lines, and a ledger of ingested files.

    Each load writes to its own folders and then commits its files to the ledger. Readers only see committed
    loads, so a partial load is never visible. Files already in the ledger are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = LogTable(spark, f"{folder}/ledger")

    def load(self, lines: DataFrame) -> None:
        """Ingest numbered lines from files not yet loaded. All lines of a file must be passed in the same call."""
        headers_df = lines.filter(deliveries.IS_HEADER)
        if self._ledger.exists():
            headers_df = headers_df.join(self._ledger.read(), "file_name", "anti")
        load_id = uuid.uuid4().hex
        parsed_df = deliveries.parse_lines(lines, headers_df).persist()
        try:
            accepted_writer = deliveries.get_accepted_rows(parsed_df).write.partitionBy(
                "split", "day_no"
            )
            run_in_parallel(
                self._spark,
                lambda: accepted_writer.parquet(self._path("accepted", load_id)),
                lambda: deliveries.get_rejected_lines(parsed_df).write.parquet(
                    self._path("quarantine", load_id)
                ),
            )
            self._ledger.add(
                select(
                    deliveries.count_lines_per_file(parsed_df), "*", load=text(load_id)
                )
            )
        finally:
            parsed_df.unpersist()

    def accepted(self) -> DataFrame:
        return self._read("accepted", deliveries.ACCEPTED_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", deliveries.REJECTED_SCHEMA)

    def files(self) -> DataFrame:
        """Return the accepted and rejected line counts and the mean demand for each loaded file."""
        if not self._ledger.exists():
            return self._spark.read.schema(
                to_ddl(deliveries.FILE_COUNTS_SCHEMA)
            ).parquet()
        return self._ledger.read().drop("load")

    def _read(self, table_name: str, schema: Mapping[str, str]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl({**schema, "load": "string"}))
        if not self._ledger.exists():
            return select(reader.parquet(), *schema)
        return select(
            reader.parquet(f"{self._folder}/{table_name}").join(
                self._ledger.read(), "load", "semi"
            ),
            *schema,
        )

    def _path(self, table_name: str, load_id: str) -> str:
        return f"{self._folder}/{table_name}/load={load_id}"
