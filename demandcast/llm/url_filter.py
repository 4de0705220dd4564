"""URL allowlist and blocklist filtering using only SQL functions.

A URL's candidate keys combine its host suffixes with its path prefixes, at the lengths that occur in the rules. The
keys of all pages form the universe of a Bloom filter cascade, which identifies the keys that match a rule with no
false positives. Pages are therefore classified map-side, without a join, using a few bytes per rule.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from demandcast.functions.sql import (
    aggregate,
    number_array,
    quoted,
    select,
    text,
    with_columns,
)
from demandcast.llm.bloom_cascade import MAX_BYTES, build_cascade
from demandcast.scale.scratch import materialize

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_filter_bytes: int = MAX_BYTES,
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` (its host and path) and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows
    it, up to ``?`` or ``#``. A rule matches its host and all subdomains when its path is a prefix of the page's path.
    The longest match takes precedence, and ties resolve to block. Unmatched pages get the ``default`` verdict.

    A NULL URL or one without ``://`` gets an empty host and path and matches no rule. URLs are not truncated, and
    duplicate rows are kept. Rules with no host or an unknown verdict are ignored, and a NULL rule path matches every
    path. Existing columns with the output names are overwritten, and empty input gives empty output.

    ``pages`` must be deterministic because it is evaluated more than once. Every task holds the cascade in memory,
    so if it exceeds ``max_filter_bytes`` (tens of millions of rules), matching falls back to joins.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url_expr = f"coalesce(string({quoted(url_column)}), '')"
    parsed_df = with_columns(
        pages,
        host=_ascii_lower(f"regexp_extract({url_expr}, '://([^/?#]*)', 1)"),
        path=f"regexp_extract({url_expr}, '://[^/?#]*([^?#]*)', 1)",
    )
    valid_rules_df = select(
        rules, "verdict", host=_ascii_lower("host"), path="coalesce(path, '')"
    ).filter(
        f"verdict IN {VERDICTS} AND host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    rule_keys_df = select(valid_rules_df, key="concat(verdict, ' ', host, path)")
    keys_expr = _candidate_rule_keys(valid_rules_df)

    cascade = build_cascade(
        rule_keys_df, select(parsed_df, key=f"explode({keys_expr})"), max_filter_bytes
    )
    if cascade:
        matches_expr = f"filter({keys_expr}, _key -> {cascade.contains('_key')})"
        best_match_expr = f"array_max(transform({matches_expr}, _key -> {_rule_sort_key('_key')})).key"
        with_rule_df = parsed_df.withColumn("rule", cascade.column(best_match_expr))
    else:
        with_rule_df = _join_rules(parsed_df, keys_expr, rule_keys_df)
    return with_columns(
        with_rule_df,
        rule="substring(rule, instr(rule, ' ') + 1)",
        verdict=f"coalesce(substring_index(rule, ' ', 1), {text(default)})",
    )


def _candidate_rule_keys(rules: DataFrame) -> str:
    """Build the SQL array of a page's candidate keys. Only the distinct rule lengths are collected to the driver."""
    lengths = aggregate(
        rules,
        labels="collect_set(size(split(host, '[.]')))",
        path="collect_set(length(path))",
    ).first()
    host_suffixes = f"transform({number_array(lengths.labels or [1], 'INT')}, _n -> substring_index(host, '.', -_n))"
    path_prefixes = (
        f"transform({number_array(lengths.path or [0], 'INT')}, _n -> left(path, _n))"
    )
    verdict_keys = ", ".join(
        f"concat('{verdict} ', _host, _path)" for verdict in VERDICTS
    )
    keys_per_host = f"flatten(transform(array_distinct({path_prefixes}), _path -> array({verdict_keys})))"
    return (
        f"flatten(transform(array_distinct({host_suffixes}), _host -> {keys_per_host}))"
    )


def _join_rules(pages: DataFrame, keys_expr: str, rule_keys_df: DataFrame) -> DataFrame:
    """Add the best matching rule key using joins. Join inputs are materialized so that AQE can split skewed hosts."""
    candidates_df = select(
        pages.select("host", "path").distinct(),
        "host",
        "path",
        key=f"explode({keys_expr})",
    )
    matches_df = candidates_df.join(
        materialize(rule_keys_df.distinct(), "rules"), "key"
    )
    best_df = materialize(
        aggregate(
            matches_df, ["host", "path"], rule=f"max({_rule_sort_key('key')}).key"
        ),
        "rules",
    )
    columns = dict.fromkeys([*pages.columns, "rule"])
    return (
        pages.drop("rule")
        .join(best_df, ["host", "path"], "left")
        .selectExpr(*map(quoted, columns))
    )


def _rule_sort_key(key: str) -> str:
    """Build a SQL sort key of (length, key). Both verdicts have the same length, so block sorts last on ties."""
    return f"named_struct('length', length({key}), 'key', {key})"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
