"""Replay stored tables as streams, to backfill a streaming job before it goes live.

A stream's checkpoint records the paths of the files it has read. Tables that need splitting are therefore staged
once, in a persistent staging folder owned by the job, so that a restart finds the same files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from demandcast.functions.sql import select
from demandcast.scale.skew import hash_bucket
from demandcast.sources.schemas import PANEL_LINES, TABLES, to_ddl
from demandcast.sources.tables import read_table, table_path
from demandcast.sources.versions import VersionedFolder

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the existing and newly arriving Parquet files in a folder as a stream."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(folder)


def replay_table(
    spark: SparkSession,
    folder: str,
    name: str,
    staging_path: str,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Stream a table in at least ``min_batches`` batches. A table with too few files is first split and staged."""
    df = read_table(spark, folder, name)
    path = table_path(folder, name)
    n_rows, n_files = df.selectExpr(
        "count(*)", "count(DISTINCT _metadata.file_path)"
    ).first()
    staging_folder = VersionedFolder(spark, f"{staging_path}/{name}")
    if n_files < min_batches or staging_folder.latest():
        path = _stage_once(
            staging_folder,
            df.write.option("maxRecordsPerFile", math.ceil(n_rows / min_batches)),
            n_rows,
        )
        n_files = len(staging_folder.files.children(path, "part-"))
    return read_parquet_stream(
        spark,
        path,
        TABLES[name],
        min(max(n_files // min_batches, 1), MAX_FILES_PER_BATCH),
    )


def replay_deliveries(
    lines_df: DataFrame, staging_path: str, n_buckets: int = MIN_BATCHES
) -> Iterator[DataFrame]:
    """Bucket deliveries by file name and, for each bucket, yield a stream of the lines in all buckets so far."""
    spark = lines_df.sparkSession
    staging_folder = VersionedFolder(spark, f"{staging_path}/deliveries")
    bucketed_df = select(
        lines_df, *PANEL_LINES, wave=hash_bucket(["file_name"], n_buckets)
    )
    path = _stage_once(
        staging_folder, bucketed_df.write.partitionBy("wave"), lines_df.count()
    )
    partitions = staging_folder.files.children(path, "wave=")
    for n_partitions in range(1, len(partitions) + 1):
        yield read_parquet_stream(
            spark, f"{path}/{{{','.join(partitions[:n_partitions])}}}", PANEL_LINES
        )


def _stage_once(
    staging_folder: VersionedFolder, writer: DataFrameWriter, n_rows: int
) -> str:
    if staging_folder.latest() is None:
        with staging_folder.publish(n_rows=n_rows) as version:
            writer.parquet(version.path, mode="append")
    version = staging_folder.current()
    if version.notes["n_rows"] != n_rows:
        raise ValueError(
            f"the table has changed since it was staged in {staging_folder.path}; replay it into a new job"
        )
    return version.path
