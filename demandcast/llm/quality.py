"""Quality filtering with two fixed base rules, followed by a decision list learned from labelled documents.

The rules are applied in a single pass with no shuffle: compute per-text counts, then evaluate a CASE expression.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from demandcast.functions.sql import select, with_columns
from demandcast.llm.arrays import (
    distinct,
    from_binary,
    lengths_to_offsets,
    owners,
    row_sums,
)
from demandcast.llm.decision_list import DecisionList, learn_decision_list
from demandcast.llm.labelled import sample_per_class
from demandcast.llm.tasks import (
    make_sliced_udf,
    select_id_and_text,
    filter_by_text,
    sanitize_text,
)
from demandcast.llm.text import Words, byte_mask
from demandcast.scale.scratch import Workspace

# Characters are counted by their leading UTF-8 byte.
_CHARACTER_CLASSES = {
    "word_chars": ~byte_mask(range(0x80, 0xC0)),
    "n_symbols": byte_mask(b"#*$%&|<>"),
    "n_capitals": byte_mask(string.ascii_uppercase.encode()),
    "n_digits": byte_mask(string.digits.encode()),
    "n_punctuation": byte_mask(string.punctuation.encode()),
}
COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

FAILS_BASE_RULES = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features available to learned rules. Texts that pass the base rules contain words, so these are never NULL for them.
STATISTICS = {
    "words": "double(n_words)",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "punctuation_share": "try_divide(n_punctuation, word_chars)",
    "distinct_word_share": "try_divide(n_distinct_words, n_words)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
}


def text_counts(text_column: str = "text") -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for the full text. All counts are 0 for NULL or blank text.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. ``n_dup_lines`` counts
    lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs more
    than once in the text.
    """
    fields = ", ".join(f"{name}: long" for name in COUNT_COLUMNS)
    return make_sliced_udf(_compute_text_counts, f"struct<{fields}>")(
        sanitize_text(text_column)
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    examples_per_class: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from at most ``examples_per_class`` distinct texts per label.

    Duplicate texts count as one example, and texts that fail the base rules are excluded from training. The decision
    list is empty unless both labels have examples.
    """
    with Workspace("quality") as workspace:
        texts = select_id_and_text(docs, id_column, text_column)
        doc_labels = labels.select(id_column, label_column)
        sample = sample_per_class(
            texts, doc_labels, examples_per_class, workspace, distinct=True
        )
        features = select(
            _with_counts(sample, "text"),
            "doc_id",
            "label",
            "weight",
            failed=FAILS_BASE_RULES,
            **STATISTICS,
        )
        # Filter after collecting; otherwise Spark evaluates the counts UDF twice per text, in a second Python worker.
        examples = features.toArrow().filter(~pc.field("failed")).sort_by("doc_id")
    statistics = {name: examples[name].to_numpy() for name in STATISTICS}
    return learn_decision_list(
        statistics, examples["label"].to_numpy() == 0, examples["weight"].to_numpy()
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``rule`` (the learned rule that rejects the text) and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including NULL and empty text) or if more than half of
    its words are repeats; exactly 50 words and exactly half both pass. Every row, including duplicates, is evaluated
    independently on its full text. Existing columns with the same names are overwritten. Empty input returns an
    empty DataFrame.
    """
    with_base_failed = with_columns(
        _with_counts(docs, text_column), base_failed=FAILS_BASE_RULES
    )
    with_rule = with_columns(
        with_base_failed, rule=f"if(base_failed, NULL, {rules.sql(STATISTICS)})"
    )
    return with_columns(with_rule, kept="NOT base_failed AND rule IS NULL")


def drop_low_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns unchanged."""
    return filter_by_text(
        docs,
        text_column,
        lambda texts: apply_quality_rules(texts, rules).filter("kept"),
    )


def _with_counts(docs: DataFrame, text_column: str) -> DataFrame:
    counts = text_counts(text_column)
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def _compute_text_counts(texts: pa.StringArray) -> pa.StructArray:
    words = Words.of(texts)
    vocab_bytes, vocab_offsets = from_binary(words.spellings)
    counts_per_word = (
        row_sums(mask[vocab_bytes], vocab_offsets)
        for mask in _CHARACTER_CLASSES.values()
    )
    char_counts = [
        row_sums(counts[words.codes], words.offsets) for counts in counts_per_word
    ]
    return pa.StructArray.from_arrays(
        [words.counts, *char_counts, *_count_word_repeats(words), *_count_lines(texts)],
        COUNT_COLUMNS,
    )


def _count_word_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct and repeated words per text. N-grams are dictionary-encoded to avoid hash collisions."""
    row_index = owners(words.offsets)
    ngram_ids = [row_index]
    for shift in range(3):
        next_codes = words.codes[shift:]
        ngram_keys = (
            ngram_ids[-1][: len(next_codes)].astype(np.int64) * len(words.spellings)
            + next_codes
        )
        ngram_ids.append(pa.array(ngram_keys).dictionary_encode().indices.to_numpy())
    # Ids are assigned in order of first appearance, so their running maximum gives the cumulative distinct count.
    n_distinct = np.diff(
        np.append(0, np.maximum.accumulate(ngram_ids[1]) + 1)[words.offsets]
    )

    starts = np.flatnonzero(row_index[:-2] == row_index[2:])
    trigram_ids = ngram_ids[3][starts]
    is_repeat = np.zeros(len(row_index), bool)
    is_repeat[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return n_distinct, row_sums(is_repeat, words.offsets)


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Count non-blank lines and duplicate lines per text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.dictionary)).to_numpy() > 0
    )[codes]
    row_index = owners(lengths_to_offsets(pc.list_value_length(split).to_numpy()))[
        has_word
    ]
    n_lines = np.bincount(row_index, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        distinct(row_index << 32 | codes[has_word]) >> 32, minlength=len(texts)
    )
