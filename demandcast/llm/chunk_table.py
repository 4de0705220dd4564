"""Content-defined chunks, and the table of the token ids of all those that occur more than once.

Each shared chunk is encoded once, in one of the documents that hold it. The few that occur so often that they would be
hot keys go to every task, which keeps them out of all joins. The others are joined to the documents that hold them.
Bloom filters of bounded size keep the documents that a join does not concern out of its shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from demandcast.functions.sql import aggregate, select, with_columns
from demandcast.llm.arrays import distinct, from_binary, owners, to_binary
from demandcast.llm.bloom_cascade import bloom_might_contain
from demandcast.llm.tasks import Columns, map_slices
from demandcast.llm.text import as_bytes
from demandcast.llm.tokenizer import BATCH_BYTES, PieceTokenizer
from demandcast.scale.scratch import Workspace

# Doubling the window four times gives a polynomial hash of the last 16 bytes.
_WINDOW_STEPS = (1, 2, 4, 8)
_ROLLING_HASH_BASE = 0x9E3779B1
# Unrelated texts share very short chunks by chance, which would draw nearly every long document into the joins.
_MIN_CHUNK_FRACTION = 1 / 8
_HOT_CHUNK_MIN_USES = 16
# So few shared chunks are not worth the jobs of a join, however rare each of them is.
_SMALL_CHUNK_COUNT = 2**12
_RANK_ERROR = 1e-4
_ENTRIES_TYPE = "ARRAY<STRUCT<digest: BINARY, ids: BINARY>>"


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Cut UTF-8 texts between characters, wherever the rolling hash of the bytes before is small enough.

    A place that closely follows another such place, or lies close to an end of its text, is passed over.
    """
    rolling = (data + np.uint32(1)) * np.uint32(_ROLLING_HASH_BASE)
    for step in _WINDOW_STEPS:
        rolling[step:] += rolling[:-step] * np.uint32(
            pow(_ROLLING_HASH_BASE, step, 2**32)
        )
    cuts = 1 + np.flatnonzero(rolling[:-1] <= (2**32 - 1) // chunk_bytes)
    into_text = cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1]
    whole_window = into_text > sum(_WINDOW_STEPS)
    starts_character = data[cuts] & 0xC0 != 0x80
    cuts = cuts[whole_window & starts_character]
    text_end = np.searchsorted(offsets, cuts, "right")
    previous = np.maximum(np.append(0, cuts)[:-1], offsets[text_end - 1])
    is_clear = (
        np.minimum(cuts - previous, offsets[text_end] - cuts)
        >= _MIN_CHUNK_FRACTION * chunk_bytes
    )
    return distinct(np.concatenate([offsets, cuts[is_clear]]))


def compute_digests(chunks: pa.Array) -> list[bytes]:
    return list(map(xxhash.xxh3_128_digest, as_bytes(chunks)))


def ids_by_digest(
    digests: pa.Array | pa.ChunkedArray, ids: pa.Array | pa.ChunkedArray
) -> dict[bytes, bytes]:
    return dict(zip(digests.to_pylist(), ids.to_pylist()))


def with_shared_chunks(
    texts: DataFrame,
    tokenizer: Broadcast[PieceTokenizer],
    chunk_bytes: int,
    table_bytes: int,
) -> tuple[DataFrame, dict[bytes, bytes]]:
    """The packed ids of every shared chunk of rows of ``doc_id`` and ``text``, in one of two places.

    The dictionary has those of the most frequent chunks, up to ``table_bytes`` of text. Each row gets the ``digest``
    and the ``ids`` of its other shared chunks as ``entries``, or NULL if it has none.
    """
    keyed = with_columns(texts, key="xxhash64(doc_id, text)")
    unserved = with_columns(keyed, entries=f"CAST(NULL AS {_ENTRIES_TYPE})")
    with Workspace("chunks") as space:
        uses = space.store(
            map_slices(
                keyed,
                "text",
                partial(_extract_chunk_digests, chunk_bytes),
                "key long, digest binary",
            )
        )
        table = space.store(
            _encode_shared_chunks(keyed, uses, tokenizer, chunk_bytes, space)
        )
        n_shared = table.count()
        frequent = (
            table
            if n_shared <= _SMALL_CHUNK_COUNT
            else table.filter(f"n >= {_HOT_CHUNK_MIN_USES}")
        )
        hot = broadcast(
            texts.sparkSession.createDataFrame(
                _select_hot_chunks(frequent, chunk_bytes, table_bytes)
            )
        )
        for_all = ids_by_digest(
            *table.join(hot, "digest", "semi").select("digest", "ids").toArrow().columns
        )
        if len(for_all) == n_shared:
            return unserved.drop("key"), for_all
        needed = uses.join(hot, "digest", "anti").join(table, "digest")
        deliveries = space.keep(
            aggregate(needed, ["key"], entries="collect_list(struct(digest, ids))")
        )

    # Only repeats of a whole row share a key, and adaptive execution can split those, since both sides are scans.
    is_served = bloom_might_contain(deliveries)
    served = keyed.filter(is_served).join(deliveries, "key", "left")
    return unserved.filter(~is_served).unionByName(served).drop("key"), for_all


def _extract_chunk_digests(chunk_bytes: int, rows: pa.RecordBatch) -> Columns:
    data, offsets = from_binary(rows["text"])
    cuts = chunk_offsets(data, offsets, chunk_bytes)
    digests = pa.array(compute_digests(to_binary(data, cuts)), pa.binary())
    return rows["key"].take(owners(np.searchsorted(cuts, offsets))), digests


def _encode_shared_chunks(
    texts: DataFrame,
    uses: DataFrame,
    tokenizer: Broadcast[PieceTokenizer],
    chunk_bytes: int,
    space: Workspace,
) -> DataFrame:
    """One row per shared chunk, from the holder with the least key. A holder's list is no longer than its chunks."""

    def encode(rows: pa.RecordBatch) -> Columns:
        data, offsets = from_binary(rows["text"])
        chunks = to_binary(data, chunk_offsets(data, offsets, chunk_bytes))
        wanted = rows["wanted"].flatten()
        places = pc.index_in(
            wanted.field("digest"), pa.array(compute_digests(chunks), pa.binary())
        )
        # A chunk is missing only if two texts share a key by chance, and is then encoded wherever it occurs.
        chunks = chunks.take(places.drop_null())
        wanted = wanted.filter(places.is_valid())
        return (
            *wanted.flatten(),
            pc.binary_length(chunks),
            to_binary(*tokenizer.value.encode(*from_binary(chunks))),
        )

    shared = aggregate(uses, ["digest"], n="count(*)", key="min(key)").filter("n > 1")
    orders = space.store(
        aggregate(shared, ["key"], wanted="collect_list(struct(digest, n))")
    )
    holders = (
        texts.filter(bloom_might_contain(orders))
        .select("key", "text")
        .dropDuplicates(["key"])
        .join(orders, "key")
    )
    return map_slices(
        holders,
        "text",
        encode,
        "digest binary, n long, size int, ids binary",
        BATCH_BYTES,
    )


def _select_hot_chunks(
    table: DataFrame, chunk_bytes: int, table_bytes: int
) -> pa.Table:
    """The digests of the hot chunks. A sketch first rules out nearly all others, so few are sorted in one place."""
    uses = "n + pmod(xxhash64(digest), 999999) / 1e6"
    count = table_bytes // chunk_bytes
    ranked = select(table.filter(f"size <= {table_bytes}"), "digest", "size", uses=uses)
    level = 1 - count / max(ranked.count(), 1) - 2 * _RANK_ERROR
    for least in (
        ranked.approxQuantile("uses", [level], _RANK_ERROR) if level > 0 else []
    ):
        ranked = ranked.filter(ranked.uses >= least)
    best = ranked.orderBy(desc("uses"), "digest").limit(count).toArrow()
    return best.filter(
        pc.less_equal(pc.cumulative_sum(best["size"].cast(pa.int64())), table_bytes)
    ).select(["digest"])
