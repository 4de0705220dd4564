"""Published forecasts: ``Index,demand`` CSV with a header, ascending ids, LF line endings and 16 significant digits.

A large forecast is written as several part files, whose names sort in row id order.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.csv_text import format_16g
from demandcast.functions.numeric import clip
from demandcast.functions.sql import select, text
from demandcast.scale.scratch import materialize
from demandcast.sources.filesystem import FileSystem
from demandcast.sources.versions import VersionedFolder

_CSV_OPTIONS = {"header": True, "lineSep": "\n"}
_OUTPUT_COLUMNS = {
    "Index": "bigint(row_id)",
    "demand": f"if(demand IS NULL, NULL, {format_16g(clip('demand'))})",
}

# A candidate's folder name is its URL-encoded name with "%" replaced by "~". Uppercase letters are prefixed with "!"
# to avoid collisions on case-insensitive file systems. A single "!" encodes the empty name.
_UPPERCASE_PATTERN = r"(?<!%)(?<!%.)(?=[A-Z])|\A\z"
_ENCODED_NAME = f"replace(regexp_replace(url_encode(candidate), {text(_UPPERCASE_PATTERN)}, '!'), '%', '~')"
_DECODED_NAME = "url_decode(translate(candidate, '~!', '%'))"
# Names over the length limit use "~~" plus their hash. The full name is stored in a lookup table next to the folders.
_LONGEST_FOLDER = 200
_DIGEST_MARK = "~~"
_LONG_NAMES = "names"
_HASHED_NAME = f"concat('{_DIGEST_MARK}', sha2(candidate, 256))"
_FOLDER_NAME = (
    f"if(length({_ENCODED_NAME}) <= {_LONGEST_FOLDER}, {_ENCODED_NAME}, {_HASHED_NAME})"
)


def write_forecast(
    forecast: DataFrame, folder: str, *, single_file: bool = False, **metrics: str
) -> dict[str, Any]:
    """Write a forecast, clipped to [0, 1], to an empty folder, and return ``n_rows`` and the requested metrics.

    The metrics are observed during the write. ``single_file`` sends all rows through one task.
    """
    sorted_df = (
        forecast.repartition(1).sortWithinPartitions("row_id")
        if single_file
        else forecast.orderBy("row_id")
    )
    observation = Observation()
    agg_exprs = (
        F.expr(f"{expr} AS {name}")
        for name, expr in {"n_rows": "count(*)", **metrics}.items()
    )
    select(sorted_df.observe(observation, *agg_exprs), **_OUTPUT_COLUMNS).write.options(
        **_CSV_OPTIONS
    ).csv(folder, mode="append")
    return observation.get


def write_candidates(candidates_df: DataFrame, folder: str) -> None:
    """Write clipped forecasts to an empty folder, partitioned by candidate. Large candidates span several tasks."""
    encoded_df = select(
        candidates_df, "row_id", "demand", name="candidate", candidate=_FOLDER_NAME
    )
    output_df = select(
        encoded_df.orderBy("candidate", "row_id"), "candidate", **_OUTPUT_COLUMNS
    )
    output_df.write.options(**_CSV_OPTIONS).partitionBy("candidate").csv(
        folder, mode="append"
    )
    if FileSystem(candidates_df.sparkSession, folder).children(
        folder, f"candidate={_DIGEST_MARK}"
    ):
        lookup_df = (
            encoded_df.filter(f"startswith(candidate, '{_DIGEST_MARK}')")
            .select("candidate", "name")
            .distinct()
        )
        lookup_df.write.parquet(f"{folder}/{_LONG_NAMES}")


def publish_candidates(candidates_df: DataFrame, output_path: str) -> None:
    """Upsert candidates into an output by name, leaving the other candidates unchanged."""
    versioned_folder = VersionedFolder(candidates_df.sparkSession, output_path)
    with versioned_folder.publish(
        earlier=_get_current_versions(versioned_folder)
    ) as version:
        write_candidates(candidates_df, version.path)


def list_candidate_folders(spark: SparkSession, output_path: str) -> list[str]:
    """List the current folder of each candidate in an output. Each can be read as a saved forecast."""
    versioned_folder = VersionedFolder(spark, output_path)
    return sorted(
        f"{versioned_folder.folder_of(number)}/{name}"
        for name, number in _get_current_versions(versioned_folder).items()
    )


def read_candidates(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current candidates of an output as ``(candidate, row_id, demand)``."""
    return read_candidate_folders(
        spark, output_path, list_candidate_folders(spark, output_path)
    )


def read_candidate_folders(
    spark: SparkSession, base_path: str, folders: list[str]
) -> DataFrame:
    """Read the candidates in the given folders, which must be at or below ``base_path``."""
    reader = spark.read.options(
        **_CSV_OPTIONS, basePath=base_path, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(folders, "Index bigint, demand double, candidate string")
    name_expr = _DECODED_NAME
    split_paths = (
        folder.rpartition(f"/candidate={_DIGEST_MARK}") for folder in folders
    )
    if lookup_paths := {
        f"{version_path}/{_LONG_NAMES}"
        for version_path, is_hashed, _ in split_paths
        if is_hashed
    }:
        lookup_df = spark.read.schema("candidate string, name string").parquet(
            *lookup_paths
        )
        df = df.join(materialize(lookup_df.distinct(), "names"), "candidate", "left")
        name_expr = f"coalesce(name, {name_expr})"
    return select(df, candidate=name_expr, row_id="Index", demand="demand")


def _get_current_versions(versioned_folder: VersionedFolder) -> dict[str, int]:
    """Map each candidate's folder name to the number of the version that holds its current files."""
    if (latest := versioned_folder.latest()) is None:
        return {}
    latest_partitions = versioned_folder.files.children(latest.path, "candidate=")
    return latest.notes.get("earlier", {}) | dict.fromkeys(
        latest_partitions, latest.number
    )
