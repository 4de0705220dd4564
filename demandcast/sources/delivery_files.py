"""Read CSV deliveries as numbered text lines, so malformed records can be reported by file and line number."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import aggregate, select, text
from demandcast.scale.scratch import RollingTable
from demandcast.sources.filesystem import FileSystem


def read_raw_lines(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Recursively read all lines of the files in a folder, with the start offset of each line's input split.

    Files are identified by their path relative to the folder, or to its prefix before any glob wildcard,
    so ``mon/train.csv`` and ``tue/train.csv`` are separate deliveries.
    """
    base_path = re.sub(r"[^/]*[*?\[{].*", "", folder) or "."
    # Match the URI scheme, optional authority and base path. The last segment is kept even if it is part of the base path.
    prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{0,{FileSystem(spark, base_path).depth(base_path)}}}/"
    file_name_expr = f"url_decode(replace(regexp_replace(_metadata.file_path, {text(prefix_pattern)}, ''), '+', '%2B'))"
    lines_df = (
        (spark.readStream if streaming else spark.read)
        .option("recursiveFileLookup", True)
        .text(folder)
    )
    return select(
        lines_df,
        file_name=file_name_expr,
        block="_metadata.file_block_start",
        line_text="value",
    )


def add_line_numbers(raw_df: DataFrame, staging: RollingTable) -> DataFrame:
    """Add a unique ``line_id`` and a per-file ``line_no``, regardless of how many tasks read each file.

    IDs are consecutive within a split, so a line number is its offset in the split plus the preceding splits' line
    counts. The IDs depend on how the files were read, so the lines are first materialized in ``staging``.
    """
    staged_df = staging.replace(
        select(raw_df, "*", line_id="monotonically_increasing_id()")
    )
    splits_df = aggregate(
        staged_df, ["file_name", "block"], first_id="min(line_id)", n="count(*)"
    )
    preceding_lines = "sum(n) OVER (PARTITION BY file_name ORDER BY block) - n"
    offsets_df = select(
        splits_df, "file_name", "block", shift=f"{preceding_lines} + 1 - first_id"
    )
    joined_df = staged_df.join(offsets_df, ["file_name", "block"])
    return select(
        joined_df,
        "line_id",
        "file_name",
        line_no="line_id + shift",
        line_text="line_text",
    )


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    return add_line_numbers(read_raw_lines(spark, folder), RollingTable("lines"))
