"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each document's token counts are feature-hashed into a vector and randomly projected to a few dimensions. Documents
are then range-sorted by their Hilbert curve index in that space, concatenated, and split into sequences.
Only keys and lengths are sorted; token ids are computed once and shuffled once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from demandcast.functions.sql import aggregate, select
from demandcast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    splitmix64,
    to_binary,
)
from demandcast.llm.hilbert import hilbert_keys
from demandcast.llm.tasks import Columns, select_id_and_text, map_slices
from demandcast.llm.tokenizer import BATCH_BYTES, PieceTokenizer
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import materialize

_HASHED_SIZE = 1024
_CURVE_BITS = 60
_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id long, curve_key long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. All sequences except the last are full.

    Each document is tokenized and terminated with ``end_id``, giving ``doc_tokens`` tokens. A piece contains
    ``length`` of those tokens beginning at ``start``, stored as little-endian 32-bit ``ids``, and is located at
    ``offset`` in sequence ``sequence_id``. Documents are ordered by ``curve_key``, with ties (such as duplicates)
    broken by id.

    NULL or empty text produces only ``end_id``, and long documents span consecutive sequences. Duplicate rows and
    rows with a NULL id are all packed. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer = PieceTokenizer(tokenizer_path)
    if (
        sequence_length < 1
        or not 0 <= end_id < 2**32
        or not 1 <= dimensions <= _CURVE_BITS
    ):
        raise ValueError(
            "the sequence length, the end id or the number of dimensions is out of range"
        )
    id_type = np.promote_types(tokenizer.id_type, np.min_scalar_type(end_id))
    encode = partial(
        _encode,
        docs.sparkSession.sparkContext.broadcast(tokenizer),
        id_type.type(end_id),
        dimensions,
    )
    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    encoded = map_slices(
        select_id_and_text(docs, id_column, text_column),
        "text",
        encode,
        schema,
        BATCH_BYTES,
    )
    encoded = materialize(
        encoded.withColumn("row_no", monotonically_increasing_id()), "tokens"
    )

    lengths = select(encoded, "curve_key", "doc_id", "row_no", "doc_tokens", curve="0")
    end_offsets = with_running_totals(
        lengths, ["curve"], ["curve_key", "doc_id", "row_no"], doc_end="doc_tokens"
    )
    positioned = encoded.join(end_offsets.select("row_no", "doc_end"), "row_no").drop(
        "row_no"
    )
    return map_slices(
        positioned,
        "ids",
        partial(_split_into_pieces, id_type, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens`` and ``ids`` padded to ``sequence_length``."""
    sorted_pieces = "array_sort(collect_list(struct(offset, ids)))"
    concatenated = f"reduce({sorted_pieces}, binary(''), (so_far, piece) -> concat(so_far, piece.ids))"
    pad_hex = pad_id.to_bytes(_ID_BYTES, "little").hex()
    padded = f"rpad({concatenated}, {sequence_length * _ID_BYTES}, X'{pad_hex}')"
    return aggregate(pieces, ["sequence_id"], n_tokens="sum(length)", ids=padded)


def compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, n_ids: int, dimensions: int
) -> np.ndarray:
    """Return each document's Hilbert curve key. Sums are integer-valued, so keys do not depend on the other rows."""
    n_docs = len(offsets) - 1
    token_buckets = (
        splitmix64(np.arange(n_ids, dtype=np.uint64)) % _HASHED_SIZE
    ).astype(np.int32)
    flat_indices = np.repeat(
        np.arange(n_docs, dtype=np.int32) * _HASHED_SIZE, np.diff(offsets)
    ) + token_buckets.take(ids)
    counts = np.bincount(flat_indices, minlength=n_docs * _HASHED_SIZE).reshape(
        n_docs, _HASHED_SIZE
    )
    # Take the square root so that the most frequent tokens do not dominate.
    vectors = np.rint(16 * np.sqrt(counts))
    signs = 1.0 - 2 * (
        splitmix64(np.arange(1, _HASHED_SIZE * dimensions + 1, dtype=np.uint64)) >> 63
    )
    norms = np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))
    projected = vectors @ signs.reshape(_HASHED_SIZE, dimensions) / norms[:, None]
    # The coordinates are approximately standard normal, so this sigmoid spreads them across the unit cube.
    unit_coords = (1 + projected / np.sqrt(1 + projected**2)) / 2
    bits = _CURVE_BITS // dimensions
    return hilbert_keys(unit_coords * 2**bits, bits)


def _encode(
    tokenizer: Broadcast[PieceTokenizer],
    end_id: np.integer,
    dimensions: int,
    rows: pa.RecordBatch,
) -> Columns:
    ids, offsets = tokenizer.value.encode(*from_binary(rows["text"]))
    keys = compute_curve_keys(ids, offsets, tokenizer.value.n_ids, dimensions)
    lengths = np.diff(offsets) + 1
    terminated_ids = np.insert(
        ids.astype(end_id.dtype, copy=False), offsets[1:], end_id
    )
    return (
        rows["doc_id"],
        keys,
        lengths,
        to_binary(terminated_ids, lengths_to_offsets(lengths)),
    )


def _split_into_pieces(
    id_type: np.dtype, sequence_length: int, rows: pa.RecordBatch
) -> Columns:
    doc_end = rows["doc_end"].to_numpy()
    doc_start = doc_end - rows["doc_tokens"].to_numpy()
    first_sequence_id = doc_start // sequence_length
    n_pieces = (doc_end - 1) // sequence_length - first_sequence_id + 1
    doc_index = owners(lengths_to_offsets(n_pieces))
    sequence_id = concat_ranges(first_sequence_id, n_pieces)
    start = np.maximum(doc_start[doc_index], sequence_id * sequence_length)
    length = np.minimum(doc_end[doc_index], (sequence_id + 1) * sequence_length) - start
    ids = to_binary(
        from_binary(rows["ids"], id_type)[0].astype("<u4"), lengths_to_offsets(length)
    )
    doc_columns = (
        rows.select(["doc_id", "curve_key", "doc_tokens"]).take(doc_index).columns
    )
    return (
        *doc_columns,
        start - doc_start[doc_index],
        length,
        sequence_id,
        start % sequence_length,
        ids,
    )
