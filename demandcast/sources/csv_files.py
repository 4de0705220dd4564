"""CSV I/O for panels and saved forecasts, using explicit schemas and matching columns by header name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.sql import quoted, select
from demandcast.sources.schemas import CSV_HEADERS, PREDICTIONS, to_ddl
from demandcast.sources.versions import VersionedFolder

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Malformed values in these columns become NULL. In any other typed column they fail the job.
_LENIENT_COLUMNS = ("lanes", "temperature")


def locate(spark: SparkSession, path: str) -> str | None:
    """Resolve an input path, using the latest version if it is a versioned output. Return ``None`` if not found."""
    folder = VersionedFolder(spark, path)
    if folder.has_versions():
        version = folder.latest()
        return version.path if version else None
    return folder.path if folder.files.exists(folder.path) else None


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as ``columns`` followed by any extras as strings.

    ``multiline`` allows line breaks inside quoted fields. It makes files non-splittable, so use it with folders.
    """
    resolved_path = locate(spark, path)
    if resolved_path is None:
        raise FileNotFoundError(path)
    options = {**CSV_DIALECT, "multiLine": multiline}
    header = spark.read.options(**options).csv(resolved_path).columns
    types = {
        CSV_HEADERS[name]: "string" if name in _LENIENT_COLUMNS else dtype
        for name, dtype in columns.items()
    }
    if missing_columns := [name for name in types if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")

    schema = to_ddl({name: types.get(name, "string") for name in header})
    raw_df = spark.read.options(**options, enforceSchema=False, mode="FAILFAST").csv(
        resolved_path, schema
    )
    exprs = {name: quoted(CSV_HEADERS[name]) for name in columns}
    for name in columns.keys() & _LENIENT_COLUMNS:
        exprs[name] = f"try_cast(try_cast({exprs[name]} AS DOUBLE) AS {columns[name]})"
    return select(
        raw_df, **exprs, **{name: quoted(name) for name in header if name not in types}
    )


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``Index,demand`` file as ``(row_id, demand)``."""
    return read_csv(spark, path, PREDICTIONS).select(*PREDICTIONS)


def read_forecast_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    return read_forecast(spark, path) if locate(spark, path) else None


def export_csv(table: DataFrame, path: str) -> None:
    """Write a panel or saved forecast to a new folder of CSV files, without filtering or rounding."""
    renamed_df = table.toDF(*(CSV_HEADERS.get(name, name) for name in table.columns))
    renamed_df.write.options(**CSV_DIALECT, lineSep="\n").csv(path)
