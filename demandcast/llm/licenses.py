"""Licence detection by hashing normalised text, using only Spark SQL functions.

Normalisation loosely follows the SPDX matching guidelines, so texts that differ only in case, layout, punctuation,
list numbering, copyright lines or equivalent spellings get the same SHA-256. The digest of each full text is
hash-joined to the digests of known licences. Each paragraph and line is matched the same way, which detects notices
embedded in other documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from demandcast.functions.sql import aggregate, quoted, select, text
from demandcast.llm.license_texts import load_license_texts
from demandcast.scale.scratch import materialize
from demandcast.sources.tables import create_literal_table

# Spelling variants mapped to their canonical form, with spaces and hyphens removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Phrases that start the body of a well-known licence after a copyright notice.
BODY_START_PHRASES = (
    "everyone is permitted",
    "gnomovision comes",
    "licen[cs]ed under the",
    "permission is hereby",
    "permission to use",
    "redistribution (?:and )?use",
    "this library",
    "this program",
    "this source code",
)
# Words that indicate licence terms rather than a list of copyright holders.
LICENSE_TERMS_WORDS = "are is licence licences license licenses may means must not notice only shall under use you".split()
# A number or letter after one of these words is a cross-reference, not a list marker.
CROSS_REFERENCE_WORDS = (
    "clause",
    "paragraph",
    "section",
    "sections",
    "subsection",
    "v",
    "version",
)

_WORD = r"[\p{L}\p{N}]++"
_GAP = r"[^\p{L}\p{N}]*+"
_MARKS = r"[^\p{L}\p{N}\n]*+"
_BODY_START = f"(?:{'|'.join(BODY_START_PHRASES).replace(' ', _GAP)})"
_NOTICE_CONTINUATION = rf"(?:{_GAP}(?=copyright|all{_GAP}rights)|{_MARKS}\n?{_MARKS})"
_COPYRIGHT_HOLDERS = rf"(?:{_NOTICE_CONTINUATION}(?!{_BODY_START}|(?:{'|'.join(LICENSE_TERMS_WORDS)})\b){_WORD})*+"
_COPYRIGHT_MARKER = rf"(?:copyright\b|©|\(c\)(?={_GAP}\d{{4}}))"
# A notice runs from its marker to the licence body, across line breaks. Other matches are captured and left unchanged.
_COPYRIGHT_NOTICE = f"{_COPYRIGHT_MARKER}{_COPYRIGHT_HOLDERS}(?={_GAP}{_BODY_START})|({_COPYRIGHT_MARKER}{_COPYRIGHT_HOLDERS})"
_DATED_COPYRIGHT_MARKER = (
    r"(?:copyright[ \t:,]*(?:©|\(c\)|\d{4}|[\[<]y)|©|\(c\) *\d{4})"
)
_INDENT = r"[^\p{L}\p{N}\n©(]*+"
_RIGHTS_RESERVED = rf"(?:\n{_MARKS}all rights reserved{_MARKS}$)?"
_NOTICE_LINE = rf"(?md)^(?:{_INDENT}{_DATED_COPYRIGHT_MARKER}|\A{_GAP}copyright\b).*+{_RIGHTS_RESERVED}"
_CROSS_REFERENCE = rf"(?:{'|'.join(CROSS_REFERENCE_WORDS)})\b{_GAP}{_WORD}"
_LIST_MARKER = (
    rf"(?<!\S)(?:({_CROSS_REFERENCE})|\(?(?:\d{{1,2}}|[a-h]|i{{1,3}}|iv)[.)](?=\s))"
)
_NOT_CONTENT = r"[^\p{L}\p{N}&\n]+"
_MAX_BROADCAST_DIGESTS = 200_000


def load_license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as ``license`` and ``text``. Append your own rows to detect more licences."""
    return create_literal_table(
        spark, load_license_texts(), "license string, text string"
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``digest``, ``license`` and ``licenses`` per id and normalised text.

    ``license`` is the licence matching the full text, or NULL. ``licenses`` is a sorted list of that match and any
    matches on whole paragraphs or lines. A catalogue text with several names resolves to the first in sort order.

    NULL or empty texts get the empty-string digest and match nothing. Long texts are not truncated. Duplicate rows
    collapse into one, and a NULL id is treated like any other id. Catalogue rows missing a name or text are ignored,
    as are other columns. Empty input returns an empty result.
    """
    catalogue = (
        load_license_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    catalogue_digests = select(
        catalogue.filter("license IS NOT NULL"),
        "license",
        part=_digest(normalize_license_text("text")),
    )
    license_by_digest = aggregate(
        catalogue_digests.filter("part != sha2('', 256)"),
        ["part"],
        license="min(license)",
    )
    lookup = materialize(license_by_digest, "licenses")
    lookup = (
        broadcast(lookup)
        if lookup.count() <= _MAX_BROADCAST_DIGESTS
        else lookup.hint("shuffle_hash")
    )

    normalized = select(
        docs,
        doc_id=f"bigint({quoted(id_column)})",
        lines=normalize_license_text(quoted(text_column)),
    )
    hashed = select(normalized, "doc_id", "lines", digest=_digest("lines"))
    paragraphs = r"filter(split(lines, '\n\n'), paragraph -> paragraph != lines AND contains(paragraph, '\n'))"
    segments = rf"array_remove(array_union(split(lines, '\n'), {paragraphs}), '')"
    segment_digests = f"transform({segments}, wording -> {_digest('wording')})"
    parts = select(
        hashed,
        "doc_id",
        "digest",
        part=f"explode(array_prepend({segment_digests}, digest))",
    )
    return aggregate(
        parts.join(lookup, "part", "left"),
        ["doc_id", "digest"],
        license="get(collect_set(license) FILTER (WHERE part = digest), 0)",
        licenses="sort_array(collect_set(license))",
    )


def normalize_license_text(column: str) -> str:
    """Build a SQL expression that normalises text to lowercase letters and digits, preserving line breaks.

    Normalisation does not depend on line wrapping, with one exception: a copyright notice that is not followed by a
    known licence body is assumed to span its whole line, provided it is dated or starts the text.
    """
    expr = rf"replace(replace(lower(coalesce(string({column}), '')), '\r\n', '\n'), '\r', '\n')"
    # Rewrite the article, or "under a GPL" would match "under AGPL" once spaces are removed.
    article_rule = rf"(under\b{_GAP})a\b", "$1the"
    for pattern, replacement in (
        (_COPYRIGHT_NOTICE, "$1"),
        (_NOTICE_LINE, ""),
        (_LIST_MARKER, "$1"),
        article_rule,
        (_NOT_CONTENT, ""),
    ):
        expr = f"regexp_replace({expr}, {text(pattern)}, {text(replacement)})"
    return expr


def _digest(lines: str) -> str:
    """Build the SHA-256 expression. Lines are joined before normalising spellings, as a variant may span lines."""
    expr = rf"replace({lines}, '\n', '')"
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        expr = f"replace({expr}, {text(variant)}, {text(canonical)})"
    return f"sha2({expr}, 256)"
