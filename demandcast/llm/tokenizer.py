"""A BPE tokenizer for Spark tasks that encodes each distinct word in a batch only once.

BPE merges never cross pre-tokenizer boundaries. Some of those boundaries can be detected from a few bytes, so texts
are split there into *pieces*. Most distinct pieces are plain words and go through a vectorized BPE merge; the rest
fall back to the ``tokenizers`` library. The token ids match the library's exactly, at a tenth of the cost. If the
tokenizer configuration is not recognized, texts are passed to the library unsplit.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from demandcast.llm.arrays import from_binary, lengths_to_offsets, to_binary
from demandcast.llm.merges import BYTE_TO_UNICODE, BpeModel
from demandcast.llm.text import WHITE_SPACE, as_bytes, byte_mask

# Larger batches contain a higher share of duplicate words.
BATCH_BYTES = 2**21

# Latin and Cyrillic letters that are unchanged by NFC and have a single lowercase form.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]{1,32}$"

# Normalizers and pre-tokenizers known not to depend on context across a piece boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# UTF-8 lead bytes that can start a Unicode whitespace character.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_OTHER_LEAD_BYTES = bytes(
    lead for lead in range(0xC2, 0xF5) if lead not in _SPACE_LEAD_BYTES
)
_ACCENTED_LEAD_BYTE = 0xC3
_ACCENTED_TRAIL_BYTES = bytes(
    chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha()
)
_ENDS_WORD = 1
_ENDS_ACCENTED = 2
_AFTER_WORD = 4
_STARTS_WORD = 8
_VISIBLE = 16
_BYTE_CLASS_FLAGS = (
    _ENDS_WORD * byte_mask(_ALPHANUMERIC)
    + _ENDS_ACCENTED * byte_mask(_ACCENTED_TRAIL_BYTES)
    + _AFTER_WORD * byte_mask(WHITE_SPACE + b'.,:;!?"()#$%&*')
    + _STARTS_WORD * byte_mask(_ALPHANUMERIC + _OTHER_LEAD_BYTES)
    + _VISIBLE * byte_mask(range(0x21, 0x7F))
).astype(np.uint8)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end offset, at which it is safe to split.

    A split is safe after a Latin-1 letter or digit followed by whitespace or punctuation, before a word's leading
    space, and before a word that follows a single newline.
    """
    flags = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASS_FLAGS.tobytes()), np.uint8
    )
    starts_word = flags & _STARTS_WORD > 0
    ends_word = flags & _ENDS_WORD > 0
    ends_word[1:] |= (data[:-1] == _ACCENTED_LEAD_BYTE) & (
        flags[1:] & _ENDS_ACCENTED > 0
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word[:-1] & (flags[1:] & _AFTER_WORD > 0)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[2:-1] |= (
        (flags[:-2] & _VISIBLE > 0) & (data[1:-1] == ord("\n")) & starts_word[2:]
    )
    return is_boundary


class PieceTokenizer:
    """A tokenizer loaded from a ``tokenizers`` file and broadcast so that workers reuse it across a job's tasks.

    Special token insertion, truncation and padding are always disabled, regardless of the file's settings.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        self._merges = (
            BpeModel(spec["model"])
            if _is_split_safe(spec) and BpeModel.supports(spec["model"])
            else None
        )
        self._lowers = {"type": "Lowercase"} in _get_pipeline_steps(
            spec["normalizer"], "normalizers"
        )
        self._drops_spaces = (
            _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers") == _WORD_SPLIT
        )
        self.is_lossless = _is_lossless(spec)
        self.n_ids = 1 + max(Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that split UTF-8 texts into pieces that can be encoded independently."""
        is_boundary = (
            find_word_boundaries(data)
            if self._merges
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the flattened token ids with per-text offsets."""
        piece_offsets = self.pieces(data, offsets)
        dict_encoded = to_binary(data, piece_offsets).dictionary_encode()
        packed_ids = self._encode_pieces(dict_encoded.dictionary.cast(pa.string()))
        ids, id_offsets = from_binary(
            packed_ids.take(dict_encoded.indices), self.id_type
        )
        return ids, id_offsets[np.searchsorted(piece_offsets, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode a lossless tokenizer's ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        lookup_ids = np.where(
            (ids >= 0) & (ids < self.n_ids), ids, np.int32(self.n_ids)
        )
        data, token_offsets = from_binary(self.token_bytes.take(lookup_ids))
        texts = to_binary(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in as_bytes(texts)], pa.string()
            )

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """Lookup table from token id to bytes for a lossless tokenizer, with an empty last entry for unknown ids."""
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        bytes_by_id = [b""] * (self.n_ids + 1)
        for token, token_id in self._library.get_vocab(with_added_tokens=False).items():
            bytes_by_id[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", errors="replace"
            )
        for token_id, added_token in self._library.get_added_tokens_decoder().items():
            bytes_by_id[token_id] = added_token.content.encode()
        return pa.array(bytes_by_id, pa.binary())

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.BinaryArray:
        is_plain = pc.and_(
            pc.match_substring_regex(pieces, _PLAIN_WORD), self._merges is not None
        )
        fallback_pieces = pieces.filter(pc.invert(is_plain)).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                fallback_pieces, add_special_tokens=False
            )
        ]
        packed = to_binary(
            np.fromiter(chain.from_iterable(ids), self.id_type),
            lengths_to_offsets(list(map(len, ids))),
        )
        if not self._merges:
            return packed

        words = pieces.filter(is_plain)
        words = pc.utf8_lower(words) if self._lowers else words
        words = pc.ascii_ltrim_whitespace(words) if self._drops_spaces else words
        word_token_ids, offsets = self._merges.encode(*from_binary(words))
        combined = pa.concat_arrays(
            [packed, to_binary(word_token_ids.astype(self.id_type), offsets)]
        )
        return combined.take(pc.subtract(pc.rank(is_plain), 1))


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _has_plain_added_tokens(spec: dict) -> bool:
    return not any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )


def _is_split_safe(spec: dict) -> bool:
    """Return whether splitting at the offsets from ``find_word_boundaries`` leaves the token ids unchanged."""
    normalizers = _get_pipeline_steps(spec["normalizer"], "normalizers")
    added = [
        (token["content"], token["normalized"] and normalizers)
        for token in spec["added_tokens"]
    ]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
        in ([_BYTE_LEVEL], _WORD_SPLIT)
        and _has_plain_added_tokens(spec)
        and all(
            content.startswith("<") and not normalized for content, normalized in added
        )
        and not any(
            find_word_boundaries(np.frombuffer(f"{content}a".encode(), np.uint8)).any()
            for content, _ in added
        )
    )


def _is_lossless(spec: dict) -> bool:
    """Return whether decoding the tokens reproduces the input text byte for byte."""
    return (
        not spec["normalizer"]
        and (spec["pre_tokenizer"] or {}).get("type")
        == (spec["decoder"] or {}).get("type")
        == "ByteLevel"
        and not spec["pre_tokenizer"]["add_prefix_space"]
        and _has_plain_added_tokens(spec)
    )
