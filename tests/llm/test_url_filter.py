"""Test that the Bloom cascade is exact over its key universe and verdicts match brute force. All URLs are synthetic."""

import random
import re

import pytest

from demandcast.llm import bloom_cascade
from demandcast.llm.bloom_cascade import build_cascade
from demandcast.llm.queries import URL_RULES
from demandcast.llm.url_filter import RULES_SCHEMA, VERDICTS, apply_url_rules
from tests.helpers import (
    collect_sorted,
    assert_scalable_plan,
    make_df,
    get_executed_plan,
)

PAGES_SCHEMA = "page_id long, url string, host string, rule string, key string, _n int"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://example.org?q=/es/",
    "HTTP://WWW.Example.ORG/es/#x",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://ÉX.com/de/\n?to=http://example.org/es/",
    "a#b://.com/fr/",
    "http://" + "a." * 5000 + "example.org/en/1" + "9" * 50_000,
]
EDGE_CASE_RULES = [
    ("block", None, "/"),
    ("block", "", "/"),
    (None, "net", "/"),
    ("maybe", "net", "/"),
    ("block", "ne", "t"),
]


def brute_force_url_filter(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(100_000).selectExpr("string(id % 50000) AS key")
    cascade = build_cascade(
        spark.range(0, 60_000, 20).selectExpr("string(id) AS key"), universe_df
    )
    assert (
        universe_df.filter(
            cascade.column(f"({cascade.contains('key')}) != (int(key) % 20 = 0)")
        ).count()
        == 0
    )
    assert len(cascade.levels) > 3
    assert cascade.n_bytes < 2 * 3000


@pytest.mark.parametrize("max_filter_bytes", [2**22, 0])
def test_verdicts_match_brute_force(spark, max_filter_bytes):
    rng = random.Random(16)

    def generate_host_and_path(label_count_range, max_path_length):
        host = ".".join(
            [
                *rng.choices("abc", k=rng.randint(*label_count_range)),
                rng.choice(["org", "com", "net"]),
            ]
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_path_length)))

    rules = [
        *URL_RULES,
        *URL_RULES,
        *(
            (rng.choice(VERDICTS), *generate_host_and_path((1, 2), 4))
            for _ in range(120)
        ),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        *("https://" + "".join(generate_host_and_path((0, 3), 6)) for _ in range(600)),
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, url, "theirs", "theirs", "theirs", 9) for url in urls],
    )
    result_df = apply_url_rules(
        pages_df,
        make_df(spark, RULES_SCHEMA, rules + EDGE_CASE_RULES),
        max_filter_bytes=max_filter_bytes,
    )
    expected = [(*brute_force_url_filter(url, rules), "theirs") for url in urls]
    assert_scalable_plan(result_df)
    assert ("Join" in get_executed_plan(result_df)) == (max_filter_bytes == 0)
    assert collect_sorted(
        result_df.select("host", "path", "rule", "verdict", "key")
    ) == sorted(expected, key=repr)


def test_large_cascade_avoids_join_and_is_not_inlined_in_plan(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "_BITS_PER_HASH", 2**22)
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(None, url) for url in EDGE_CASE_URLS]
    ).repartition(2)
    result_df = apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, URL_RULES))
    expected = [brute_force_url_filter(url, URL_RULES) for url in EDGE_CASE_URLS]
    assert collect_sorted(
        result_df.select("host", "path", "rule", "verdict")
    ) == sorted(expected, key=repr)
    assert "Join" not in get_executed_plan(result_df)
    assert len(get_executed_plan(result_df)) < 100_000


def test_handles_empty_rules_or_empty_pages(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://example.org/")])
    assert collect_sorted(
        apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, []), "block").select(
            "rule", "verdict"
        )
    ) == [(None, "block")]
    assert (
        apply_url_rules(
            make_df(spark, PAGES_SCHEMA, []), make_df(spark, RULES_SCHEMA, URL_RULES)
        ).count()
        == 0
    )
