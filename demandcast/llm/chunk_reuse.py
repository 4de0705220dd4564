"""Byte-level BPE encoding and decoding, with token reuse for passages shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage yields the same chunks regardless
of its position. Chunks are counted across the corpus, and each shared chunk is encoded once. A document's tokens are
the concatenation of its chunks' tokens. These can only be incorrect near chunk boundaries, so words are re-encoded
outwards from each boundary until the new tokens exactly match the existing ones.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from demandcast.llm.arrays import (
    distinct,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
    to_list_array,
)
from demandcast.llm.chunk_table import (
    chunk_offsets,
    compute_digests,
    ids_by_digest,
    with_shared_chunks,
)
from demandcast.llm.tasks import (
    Columns,
    make_sliced_udf,
    select_id_and_text,
    map_slices,
)
from demandcast.llm.text import as_bytes
from demandcast.llm.tokenizer import BATCH_BYTES, PieceTokenizer

_NO_TOKEN = -1


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 256,
    table_bytes: int = 2**24,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, the full text's token ``ids`` and ``reused_bytes`` for each input row.

    ``chunk_bytes`` is the average chunk size. Token ids for up to ``table_bytes`` of frequent chunks are broadcast,
    and all other shared chunks are joined to their documents. Neither setting affects the resulting ids.
    ``with_decoded`` adds a ``decoded`` column with the decoded text, without a second round trip to Python.

    NULL or empty text yields no ids, and long text is never truncated. Special tokens in the text map to their ids.
    Duplicate rows and rows with a NULL id are preserved. Other columns are ignored; empty input gives empty output.
    """
    if chunk_bytes < 1 or table_bytes < 0:
        raise ValueError(
            "chunks need at least one byte, and the table cannot have fewer than none"
        )
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(_load_lossless_tokenizer(tokenizer_path))
    texts, hot_chunks = with_shared_chunks(
        select_id_and_text(docs, id_column, text_column),
        tokenizer,
        chunk_bytes,
        table_bytes,
    )
    hot_chunks_bc = sc.broadcast(hot_chunks)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        chunk_cache = ChainMap(
            hot_chunks_bc.value, ids_by_digest(*batch["entries"].flatten().flatten())
        )
        ids, offsets, reused_bytes = encode_by_chunks(
            tokenizer.value, chunk_cache, *from_binary(batch["text"]), chunk_bytes
        )
        decoded = [tokenizer.value.decode(ids, offsets)] if with_decoded else []
        return batch["doc_id"], to_list_array(ids, offsets), reused_bytes, *decoded

    schema = "doc_id long, ids array<int>, reused_bytes long" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(texts, "text", encode_batch, schema, BATCH_BYTES)


def decode_ids(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A NULL array yields an empty string, NULL and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer = SparkSession.active().sparkContext.broadcast(
        _load_lossless_tokenizer(tokenizer_path)
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return tokenizer.value.decode(
            id_lists.flatten().fill_null(_NO_TOKEN).to_numpy(),
            lengths_to_offsets(lengths),
        )

    return make_sliced_udf(decode_batch, "string")(ids)


def encode_by_chunks(
    tokenizer: PieceTokenizer,
    chunk_cache: Mapping[bytes, bytes],
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode a batch of texts, returning token ids, their offsets, and the bytes per text found in ``chunk_cache``."""
    boundaries = chunk_offsets(data, offsets, chunk_bytes)
    chunks = to_binary(data, boundaries).dictionary_encode()
    packed_ids = np.array(
        list(map(chunk_cache.get, compute_digests(chunks.dictionary))), object
    )
    is_miss = np.equal(packed_ids, None)
    packed_ids[is_miss] = as_bytes(
        to_binary(*tokenizer.encode(*from_binary(chunks.dictionary.filter(is_miss))))
    )
    concatenated_ids, _ = from_binary(
        pa.array(packed_ids, pa.binary()).take(chunks.indices), tokenizer.id_type
    )

    ids_by_byte = _token_ids_by_start_byte(tokenizer, concatenated_ids)
    _reencode_boundaries(
        tokenizer,
        ids_by_byte,
        data,
        tokenizer.pieces(data, offsets),
        joins=boundaries[~np.isin(boundaries, offsets)],
    )
    token_starts = np.flatnonzero(ids_by_byte != _NO_TOKEN)
    reused_bytes = row_sums(
        np.diff(boundaries) * ~is_miss[chunks.indices.to_numpy()],
        np.searchsorted(boundaries, offsets),
    )
    return (
        ids_by_byte[token_starts],
        np.searchsorted(token_starts, offsets),
        reused_bytes,
    )


def _reencode_boundaries(
    tokenizer: PieceTokenizer,
    ids_by_byte: np.ndarray,
    data: np.ndarray,
    piece_offsets: np.ndarray,
    joins: np.ndarray,
) -> None:
    """Re-encode the pieces on both sides of each chunk boundary in ``joins``, then the neighbours of any that change.

    Updates ``ids_by_byte`` in place.
    """
    visited = np.zeros(len(piece_offsets) - 1, bool)
    pending = distinct(
        np.searchsorted(piece_offsets, np.concatenate([joins - 1, joins]), "right") - 1
    )
    while len(pending):
        lengths = piece_offsets[pending + 1] - piece_offsets[pending]
        byte_indices = concat_ranges(piece_offsets[pending], lengths)
        offsets = lengths_to_offsets(lengths)
        new_ids = _token_ids_by_start_byte(
            tokenizer, tokenizer.encode(data[byte_indices], offsets)[0]
        )
        changed = pending[row_sums(new_ids != ids_by_byte[byte_indices], offsets) > 0]
        ids_by_byte[byte_indices], visited[pending] = new_ids, True
        neighbours = distinct(
            np.concatenate([changed - 1, changed + 1]).clip(0, len(visited) - 1)
        )
        pending = neighbours[~visited[neighbours]]


def _token_ids_by_start_byte(tokenizer: PieceTokenizer, ids: np.ndarray) -> np.ndarray:
    """Map each byte offset of the decoded text to the id of the token starting there, or ``_NO_TOKEN``."""
    token_offsets = lengths_to_offsets(
        pc.binary_length(tokenizer.token_bytes).to_numpy().take(ids)
    )
    ids_by_byte = np.full(token_offsets[-1], _NO_TOKEN, np.int32)
    ids_by_byte[token_offsets[:-1]] = ids
    return ids_by_byte


def _load_lossless_tokenizer(tokenizer_path: str) -> PieceTokenizer:
    tokenizer = PieceTokenizer(tokenizer_path)
    if not tokenizer.is_lossless:
        raise ValueError(
            f"{tokenizer_path} is not a byte-level tokenizer that keeps its input as it is"
        )
    return tokenizer
