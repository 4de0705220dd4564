"""Parquet table I/O: inputs stored in one folder as ``<name>.parquet``, and versioned outputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from demandcast.functions.sql import quoted
from demandcast.sources.schemas import TABLES, to_ddl
from demandcast.sources.versions import VersionedFolder


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Embed a small table of numbers and strings in the plan. Unlike a parallelised list, it needs no Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def publish_table(df: DataFrame, output_path: str, *partition_by: str) -> str:
    """Publish a new table version and return its folder. Readers see the previous version until the write commits."""
    with VersionedFolder(df.sparkSession, output_path).publish(
        columns=dict(df.dtypes)
    ) as version:
        df.write.partitionBy(*partition_by).parquet(version.path, mode="append")
    return version.path


def read_published_table(spark: SparkSession, output_path: str) -> DataFrame:
    version = VersionedFolder(spark, output_path).current()
    schema = version.notes["columns"]
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(version.path)
        .selectExpr(*map(quoted, schema))
    )
