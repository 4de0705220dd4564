"""Exact token counts, with large documents distributed across tasks.

A large text is split into overlapping chunks, and each is encoded independently, with offsets. Tokens near a chunk's
ends may be wrong, so adjacent chunks are spliced inside their overlap, at a provably stable boundary where both have
the same token. If an overlap has no such boundary, the span between the surrounding splices is retried with wider
overlaps and longer chunks, until all chunks align or the span fits in a single chunk.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from demandcast.functions.sql import aggregate, select, with_columns
from demandcast.llm.arrays import from_binary, lengths_to_offsets, owners, concat_ranges
from demandcast.llm.tasks import Columns, select_id_and_text, map_slices
from demandcast.llm.token_offsets import (
    EncodedText,
    OffsetTokenizer,
    load_offset_tokenizer,
)
from demandcast.llm.tokenizer import BATCH_BYTES
from demandcast.scale.scratch import Workspace

_WIDENING_FACTOR = 8
# A boundary within this many bytes of a chunk's edge has too little context to be proven stable.
_MARGIN = 8
_ANCHORS_PER_OVERLAP = 4
# An anchor packs a boundary's document offset into the high bits and the id of the token starting there into the low.
_ID_BITS = 32
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_CHUNK_KEYS = ["text_key", "start", "stop", "seam"]
_POSITION_SCHEMA = "text_key binary, start long, stop long, seam long"
_CHUNK_SCHEMA = f"{_POSITION_SCHEMA}, chunk binary"
_ENCODED_SCHEMA = (
    f"{_POSITION_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 2**15,
    overlap_bytes: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_splices`` and ``n_widenings`` for each input row.

    The tokenizer is a ``tokenizers`` file or a SentencePiece ``.model``. No special tokens, truncation or padding are
    applied; special-token strings in a text follow the library's own handling. Texts longer than ``chunk_bytes`` are
    split into chunks that extend ``overlap_bytes`` into each neighbour. Neither setting affects the token counts.

    A NULL or empty text has zero bytes and tokens, and a text of any length is counted in full. Duplicate rows and rows
    with a NULL id are preserved. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("an overlap has at least one byte, and no more than a chunk")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        load_offset_tokenizer(tokenizer_path)
    )
    is_large = f"n_bytes > {chunk_bytes}"
    texts = with_columns(
        select_id_and_text(docs, id_column, text_column),
        n_bytes="bigint(octet_length(text))",
    )
    texts = with_columns(
        texts,
        text_key=f"if({is_large}, unhex(md5(concat_ws(':', md5(text), doc_id))), NULL)",
    )

    def count_unchunked(rows: pa.RecordBatch) -> Columns:
        return (
            rows["doc_id"],
            rows["n_bytes"],
            rows["text_key"],
            tokenizer.value.count(rows["text"]),
        )

    with Workspace("token-counts") as workspace:
        masked_texts = with_columns(texts, text=f"if({is_large}, '', text)")
        schema = "doc_id long, n_bytes long, text_key binary, n_tokens long"
        counts = workspace.keep(
            map_slices(masked_texts, "text", count_unchunked, schema, BATCH_BYTES)
        )
        unchunked_counts = with_columns(
            counts.filter("text_key IS NULL").drop("text_key"),
            n_splices="0L",
            n_widenings="0",
        )
        large_docs = counts.filter("text_key IS NOT NULL").drop("n_tokens")
        if large_docs.isEmpty():
            return unchunked_counts
        contents = select(texts.filter(is_large), "text_key", content="binary(text)")
        chunked_counts = workspace.keep(
            _count_in_chunks(contents, tokenizer, chunk_bytes, overlap_bytes, workspace)
        )
    return unchunked_counts.unionByName(
        large_docs.join(chunked_counts, "text_key").drop("text_key")
    )


def _count_in_chunks(
    contents: DataFrame,
    tokenizer: Broadcast[OffsetTokenizer],
    chunk_bytes: int,
    overlap_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Count the tokens between splices, retrying unaligned spans with larger chunks and overlaps."""
    pending_spans = with_columns(contents, start="0L", stop="bigint(length(content))")
    attempts = []
    while pending_spans is not None:
        size, overlap = (
            width * _WIDENING_FACTOR ** len(attempts)
            for width in (chunk_bytes, overlap_bytes)
        )
        chunks = map_slices(
            pending_spans,
            "content",
            partial(_split_into_chunks, size, overlap),
            _CHUNK_SCHEMA,
        ).repartition(*_CHUNK_KEYS)
        encoded = map_slices(
            chunks,
            "chunk",
            partial(_encode, tokenizer, size, overlap),
            _ENCODED_SCHEMA,
            BATCH_BYTES,
        )
        spans = workspace.store(
            _splice_chunks(
                encoded.dropDuplicates(_CHUNK_KEYS), tokenizer.value.resumes_after
            )
        )
        attempts.append(
            with_columns(
                spans.filter("n_tokens IS NOT NULL"), widenings=str(len(attempts))
            )
        )
        unaligned = spans.filter("n_tokens IS NULL").drop("n_tokens")
        pending_spans = (
            None
            if unaligned.isEmpty()
            else contents.join(workspace.store(unaligned), "text_key")
        )
    aggregations = {
        "n_tokens": "sum(n_tokens)",
        "n_splices": "count(*) - 1",
        "n_widenings": "max(widenings)",
    }
    return aggregate(reduce(DataFrame.union, attempts), ["text_key"], **aggregations)


def _split_into_chunks(size: int, overlap: int, stretches: pa.RecordBatch) -> Columns:
    """Split the bytes from ``start`` to ``stop`` into chunks: ``size`` bytes from each ``seam``, plus the overlaps.

    This runs in Python because SQL's ``substring`` would copy the whole text for every chunk.
    """
    data, offsets = from_binary(stretches["content"])
    start = stretches["start"].to_numpy()
    stop = stretches["stop"].to_numpy()
    n_chunks = (stop - start + size - 1) // size
    row_indices = owners(lengths_to_offsets(n_chunks))
    seams = start[row_indices] + size * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_starts = np.maximum(seams - overlap, start[row_indices])
    chunk_ends = np.minimum(seams + size + overlap, stop[row_indices])
    chunks = [
        data[low:high].tobytes()
        for low, high in zip(
            offsets[row_indices] + chunk_starts, offsets[row_indices] + chunk_ends
        )
    ]
    return (
        stretches["text_key"].take(row_indices),
        start[row_indices],
        stop[row_indices],
        seams,
        pa.array(chunks, pa.binary()),
    )


def _encode(
    tokenizer: Broadcast[OffsetTokenizer], size: int, overlap: int, rows: pa.RecordBatch
) -> Columns:
    """Return each chunk's token count and the anchors in both overlaps. Partial characters at its edges are dropped."""
    chunks = rows["chunk"].to_pylist()
    texts = pa.array([chunk.decode(errors="ignore") for chunk in chunks], pa.string())
    encodings = tokenizer.value.encode(texts)
    head_anchors = []
    tail_anchors = []
    for chunk, encoded, start, seam in zip(
        chunks, encodings, rows["start"].to_pylist(), rows["seam"].to_pylist()
    ):
        end = max(seam - overlap, start) + len(chunk)
        base_offset = end - len(chunk.lstrip(_CONTINUATION_BYTES))
        for anchors, midpoint in ((head_anchors, seam), (tail_anchors, seam + size)):
            anchors.append(
                _find_anchors(
                    encoded,
                    base_offset,
                    max(midpoint - overlap, start),
                    min(midpoint + overlap, end),
                )
            )
    anchor_maps = (
        pa.array(anchors, pa.map_(pa.int64(), pa.int64()))
        for anchors in (head_anchors, tail_anchors)
    )
    return (
        *(rows[name] for name in _CHUNK_KEYS),
        pa.array([len(encoded.ids) for encoded in encodings]),
        *anchor_maps,
    )


def _find_anchors(
    encoded: EncodedText, base_offset: int, low: int, high: int
) -> list[tuple[int, int]]:
    """Return the first anchors between two document offsets, each paired with its token index in the chunk."""
    first, last = encoded.stable.searchsorted(
        [low + _MARGIN - base_offset, high - _MARGIN - base_offset]
    )
    selected = slice(first, min(last, first + _ANCHORS_PER_OVERLAP))
    return [
        (
            (base_offset + offset) << _ID_BITS | int(encoded.ids[token_index]),
            token_index,
        )
        for offset, token_index in zip(
            encoded.stable[selected].tolist(), encoded.before[selected].tolist()
        )
        if token_index < len(encoded.ids)
    ]


def _splice_chunks(chunks: DataFrame, resume_offset: int) -> DataFrame:
    """Return the spans between consecutive splices. ``n_tokens`` is NULL if a span contains an unaligned overlap."""
    window = "OVER (PARTITION BY text_key, start ORDER BY seam)"
    shared_anchor = (
        f"get(array_intersect(map_keys(tail), lead(map_keys(head)) {window}), 0)"
    )
    chunks = with_columns(
        chunks,
        leaves_at=shared_anchor,
        is_first="seam = start",
        is_last=f"lead(seam) {window} IS NULL",
    )
    chunks = with_columns(chunks, enters_at=f"lag(leaves_at) {window}")
    spans = with_columns(
        chunks,
        start=f"max(if(is_first, start, shiftright(enters_at, {_ID_BITS}) + {resume_offset})) {window}",
        stop=f"if(is_last, stop, shiftright(leaves_at, {_ID_BITS}))",
        n_tokens="if(is_last, n_tokens, tail[leaves_at]) - if(is_first, 0, head[enters_at])",
    )
    return spans.filter("stop IS NOT NULL").select(
        "text_key", "start", "stop", "n_tokens"
    )
