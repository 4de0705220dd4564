"""Small synthetic corpora and text helpers for the tests."""

import random
import re

import duckdb

from demandcast.sources.tables import table_path
from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba be bo da di do fa fi ka ko la le lu ma mi na ne no pa pi ra ro sa se ta ti va vo".split()


def words(rng: random.Random, count, syllables=SYLLABLES):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng, count, syllables=SYLLABLES):
    return " ".join(
        word + rng.choice(["", "", "", "", ",", ".", ".\n"])
        for word in words(rng, count, syllables)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )


LONG_TEXT = generate_prose(random.Random(0), 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "a\u00a0b\u2003c \x1c\x85 d\x00e",
    "Ünï ÇODE İß ΣΑΣ e\u0301 漢字 🌧👩‍🚒",
    "it's <|endoftext|>  we'LL <|ENDOFTEXT|>\n\n 12345 x  ",
    "x" * 5000,
    LONG_TEXT,
]
# One row per edge-case text, plus a duplicate row and two rows with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (1003, "one"),
    (None, "one"),
    (None, "nobody's text"),
]

CONFLICTING_COLUMNS = "block node row_no digest size ids label weight score predicted kept rule n_words document _shard".split()


def documents(spark, rows):
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *(f"'theirs' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()
