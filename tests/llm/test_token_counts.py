"""Test chunked token counts against full-text counts from the reference tokenizers. All texts are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandcast.llm.token_counts import count_tokens
from demandcast.llm.token_offsets import load_offset_tokenizer
from demandcast.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t.,'!é́İΣ漢🌧 ▁1",
    " ",
    "  ",
    " the",
    "'s",
    "'ll",
    "Ing",
    "<|endoftext|>",
    "<s>",
]


@cache
def library_and_ours(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode, load_offset_tokenizer(
            path
        )
    reference = Tokenizer.from_file(path)
    return lambda text: reference.encode(
        text, add_special_tokens=False
    ).ids, load_offset_tokenizer(path)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_splitting_at_any_stable_boundary_preserves_tokens(name, text):
    (encode, offset_tokenizer), data = library_and_ours(name), f"{text}x".encode()
    (encoded,) = offset_tokenizer.encode(pa.array([data.decode()]))
    assert list(encoded.ids) == encode(data.decode())
    for offset, n_prefix_tokens in zip(encoded.stable, encoded.before):
        assert encode(data[:offset].decode()) == list(encoded.ids[:n_prefix_tokens])
        assert encode(data[offset + offset_tokenizer.resumes_after :].decode()) == list(
            encoded.ids[n_prefix_tokens:]
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng, (encode, _) = random.Random(41), library_and_ours(name)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 900))))
        for doc_id in range(60)
    ]
    text_with_cjk_run = (
        f"{generate_prose(rng, 300)} {'漢字' * 200} {generate_prose(rng, 300)}"
    )
    rows += [
        (100, text_with_cjk_run),
        (100, text_with_cjk_run),
        (100, generate_prose(rng, 200)),
        (None, text_with_cjk_run),
        (101, " " * 700),
    ]
    rows += EDGE_CASE_ROWS
    result_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        chunk_bytes=200,
        overlap_bytes=24,
    ).cache()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted(result_df.select("doc_id", "n_bytes", "n_tokens")) == sorted(
        expected, key=repr
    )
    widened_row = result_df.filter("doc_id IS NULL AND n_bytes > 200").first()
    assert widened_row.n_splices > 10
    assert widened_row.n_widenings > 0


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
        ).count()
        == 0
    )


def test_rejects_overlap_larger_than_chunk(spark):
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(
            documents(spark, []),
            resolve_tokenizer_path(TOKENIZER_FILES[0]),
            chunk_bytes=10,
            overlap_bytes=11,
        )
