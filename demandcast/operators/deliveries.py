"""Parsing and validation of raw CSV lines into typed panel rows and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.functions.clock import is_valid_time
from demandcast.functions.csv_text import (
    unquote_field,
    finite_or_null,
    integer_or_null,
    split_fields,
)
from demandcast.functions.geohash import is_geohash
from demandcast.functions.sql import aggregate, select, text, with_columns
from demandcast.scale.codegen import break_codegen_stage
from demandcast.scale.lookup import Lookup, join_lookups
from demandcast.sources.schemas import CSV_HEADERS, PANEL_LINES, TRAIN_PANEL

ACCEPTED_SCHEMA = {"file_name": "string", "split": "string", **TRAIN_PANEL}
REJECTED_SCHEMA = {**PANEL_LINES, "reason": "string"}
FILE_COUNTS_SCHEMA = {
    "file_name": "string",
    "n_accepted": "bigint",
    "n_rejected": "bigint",
    "mean_demand": "double",
}

IS_HEADER = "line_no = 1"
_IS_ACCEPTED = "line_no > 1 AND reason IS NULL"
_IS_REJECTED = "line_no > 1 AND reason IS NOT NULL"

# A line's rejection reason is the name of the first rule it fails.
_VALIDATION_RULES = {
    "fields": "complete",
    "index": "row_id IS NOT NULL",
    "geohash": is_geohash("geohash"),
    "day": "day_no IS NOT NULL",
    "time": is_valid_time("time_text"),
    "demand": "split = 'score' OR demand BETWEEN 0 AND 1",
}


def parse_lines(lines_df: DataFrame, headers_df: DataFrame | None = None) -> DataFrame:
    """Add ``split`` and the typed panel columns. Only invalid lines keep their raw text and get a ``reason``.

    Each file's header is resolved to field positions once and joined to its lines; large files are spread
    across many tasks. If ``headers_df`` (a subset of the header lines) is given, only those files are parsed.
    """
    positions_df = _resolve_header_positions(
        lines_df.filter(IS_HEADER) if headers_df is None else headers_df
    )
    joined_df = join_lookups(
        lines_df, Lookup("file_name", positions_df), spread_by="line_no"
    ).filter("wanted")
    raw_fields_df = select(
        select(joined_df, "*", fields=split_fields("line_text")),
        *PANEL_LINES,
        split="if(at_demand < 0, 'score', 'train')",
        complete="array_size(fields) = n_fields",
        **{name: f"get(fields, at_{name})" for name in TRAIN_PANEL},
    )
    passthrough_cols = (*PANEL_LINES, "split", "complete")
    unquoted_df = break_codegen_stage(
        select(
            raw_fields_df,
            *passthrough_cols,
            **{name: unquote_field(name) for name in TRAIN_PANEL},
        )
    )
    typed_df = select(
        unquoted_df,
        *passthrough_cols,
        **{name: _cast_or_null(name, dtype) for name, dtype in TRAIN_PANEL.items()},
    )
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in _VALIDATION_RULES.items()
    )
    validated_df = select(typed_df, "*", reason=f"CASE {when_clauses} END")
    return with_columns(
        validated_df, line_text="if(reason IS NULL, NULL, line_text)"
    ).drop("complete")


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return select(parsed_df.filter(_IS_ACCEPTED), *ACCEPTED_SCHEMA)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return select(parsed_df.filter(_IS_REJECTED), *REJECTED_SCHEMA)


def count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    """Return accepted and rejected line counts and mean accepted demand per file, including header-only files."""
    return aggregate(
        parsed_df,
        ["file_name"],
        n_accepted=f"count_if({_IS_ACCEPTED})",
        n_rejected=f"count_if({_IS_REJECTED})",
        mean_demand=f"avg(if({_IS_ACCEPTED}, demand, NULL))",
    )


def _resolve_header_positions(headers_df: DataFrame) -> DataFrame:
    """Return each file's field count and the position of each panel column, or -1 if the column is missing."""
    header_names_df = select(
        headers_df,
        "file_name",
        names=f"transform({split_fields('line_text')}, name -> {unquote_field('name')})",
    )
    positions = {
        f"at_{name}": f"int(array_position(names, {text(CSV_HEADERS[name])})) - 1"
        for name in TRAIN_PANEL
    }
    return select(
        header_names_df,
        "file_name",
        wanted="true",
        n_fields="array_size(names)",
        **positions,
    )


def _cast_or_null(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    return finite_or_null(expr) if dtype == "double" else integer_or_null(expr, dtype)
