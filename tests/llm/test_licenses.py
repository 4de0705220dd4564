"""Licences are recognised in any dress, and only in their own words. The copyright holders are made up."""

import hashlib
import re
import textwrap
from importlib import resources

from demandcast.llm.license_texts import FULL_TEXTS
from demandcast.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    CROSS_REFERENCE_WORDS,
    load_license_catalogue,
    scan_licenses,
)
from tests.helpers import collect_sorted, assert_scalable_plan, make_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def to_block_comment(text):
    return (
        "/*\r\n" + "".join(f" * {line}\r\n" for line in textwrap.wrap(text, 50)) + " */"
    )


CASES = [
    (
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Imaginary Works\n\n{MIT}",
        "MIT",
        ["MIT"],
    ),
    (
        to_block_comment(
            MIT.upper().replace("SUBLICENSE", "sub-licence").replace('"', "“")
        ),
        "MIT",
        ["MIT"],
    ),
    (
        "© 2030 Nobody\nAll rights reserved.\n"
        + BSD.replace("\n2.", "\n (b)").replace("\n3.", "\n*"),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (
        BSD.replace("copyright holder", "copyright owner").replace(" and ", " & "),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0", ["Apache-2.0"]),
    (MIT.replace("is hereby granted", "is not granted"), None, []),
    (f"Copyright 2030 Nobody\nYou must not sell it.\n{MIT}", None, []),
    (MIT + " Use it for good only.", None, []),
    (
        f"{to_block_comment(FULL_TEXTS['MPL-2.0'])}\n\nint main() {{}}",
        None,
        ["MPL-2.0"],
    ),
    (
        f"Licensed under CC BY-NC 4.0.\n{LONG_TEXT}\n// SPDX-License-Identifier: MIT",
        None,
        ["CC-BY-NC-4.0", "MIT"],
    ),
    (
        "A poem.\nAll rights reserved.\nAll rights reserved.",
        None,
        ["LicenseRef-All-Rights-Reserved"],
    ),
    ("It was never released under the MIT License, sadly.", None, []),
    ("Copyright 2030 Nobody", None, []),
]


def test_matches_license_text_regardless_of_formatting(spark):
    result_df = scan_licenses(documents(spark, enumerate(text for text, *_ in CASES)))
    assert_scalable_plan(result_df)
    assert [row[2:] for row in sorted(result_df.collect())] == [
        case[1:] for case in CASES
    ]


def test_detects_full_text_of_long_licenses(spark):
    names = ["Apache-2.0", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0"]
    license_dir = resources.files("demandcast.llm") / "license_files"
    cases = []
    for name in names:
        text = (license_dir / f"{name}.txt").read_text(encoding="utf-8")
        commented = "".join(f"# {line.upper()}\r\n" for line in text.splitlines())
        terms = text.partition("END OF TERMS AND CONDITIONS")[0]
        # The added condition is made up for the test.
        cases += [
            (text, name),
            (commented, name),
            (terms, name),
            (f"{text}\nUse it for good only.", None),
        ]
    result_df = scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
    assert [row.license for row in sorted(result_df.collect())] == [
        name for _, name in cases
    ]


def rewrap(text, width):
    if not width:
        return " ".join(text.split())
    return "\n\n".join(
        textwrap.fill(" ".join(paragraph.split()), width)
        for paragraph in re.split(r"\n\s*\n", text)
    )


def make_wrapped_variants():
    files = (resources.files("demandcast.llm") / "license_files").iterdir()
    full_texts = [
        (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in files
    ]
    notices = [
        "",
        "Copyright The Made Up Authors\n\n",
        f"Copyright (c) 2031 {', '.join(f'Imaginary Works No. {n}' for n in range(2000))}\n\n",
        "© 2030 Nobody, Inc.\n\nCopyright 2031 Nobody Else\nAll rights reserved.\n",
    ]
    full_texts += [
        (name, notice + FULL_TEXTS[name])
        for name in ("MIT", "ISC", "BSD-3-Clause")
        for notice in notices
    ]
    return [
        (name, rewrap(text, width))
        for name, text in full_texts
        for width in (0, 30, 45, 60, 72, 80, 100, 500)
    ]


def test_digest_ignores_line_width_and_copyright_notice(spark):
    names, texts = zip(*make_wrapped_variants())
    actual = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert tuple(row.license for row in actual) == names
    assert len({row.digest for row in actual}) == len(set(names))


def test_digests_match_reference_implementation(spark):
    def compute_digest(text):
        words = (text or "").lower().split()
        normalized_words = []
        for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
            is_list_marker = next_word and re.fullmatch(
                r"\(?(\d\d?|[a-h]|ii?i?|iv)[.)]", word
            )
            if not is_list_marker or prev_word.rstrip(".") in CROSS_REFERENCE_WORDS:
                normalized_words.append(
                    "the" if (prev_word, word) == ("under", "a") else word
                )
        normalized_text = "".join(
            char for char in "".join(normalized_words) if char.isalnum() or char == "&"
        )
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            normalized_text = normalized_text.replace(variant, canonical)
        return hashlib.sha256(normalized_text.encode()).hexdigest()

    multiline_text = "1. The copyright\nowner, under\na licence of section\n4. (b)\nwhilst the program\nmeets v 2. ii) x"
    texts = [
        None,
        LONG_TEXT,
        multiline_text,
        *(rewrap(text, 37) for text in FULL_TEXTS.values()),
    ]
    actual = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [row.digest for row in actual] == list(map(compute_digest, texts))


def test_no_two_licenses_share_a_digest(spark):
    catalogue_df = load_license_catalogue(spark).selectExpr(
        "*", "xxhash64(license, text) AS doc_id"
    )
    assert set(
        collect_sorted(scan_licenses(catalogue_df).select("doc_id", "license"))
    ) == set(collect_sorted(catalogue_df.select("doc_id", "license")))


def test_handles_edge_cases_in_documents_and_custom_catalogue(spark):
    catalogue_rows = [
        ("Second", "O.N.E."),
        ("First", "one"),
        ("First", "one"),
        (None, "x" * 5000),
        ("Blank", " "),
        ("No", None),
    ]
    actual = scan_licenses(
        documents(spark, EDGE_CASE_ROWS),
        make_df(spark, "license string, text string", catalogue_rows),
    ).collect()
    assert len(actual) == len(set(EDGE_CASE_ROWS))
    assert {
        row.doc_id: row.licenses for row in actual if row.licenses
    } == dict.fromkeys([1003, 1004, None], ["First"])
    assert {row.digest for row in actual if row.doc_id in (1000, 1001, 1002)} == {
        hashlib.sha256().hexdigest()
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
