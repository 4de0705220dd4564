"""Tokenizers that report the token boundaries that provably do not depend on the surrounding text.

At such a *stable* boundary, encoding both sides separately gives the same tokens as encoding the whole text, so
encodings can be spliced there. A tokenizer for which this cannot be proven reports no stable boundaries.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from demandcast.llm.arrays import from_binary
from demandcast.llm.tokenizer import PieceTokenizer

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class EncodedText:
    """A text's token ``ids``, the byte offsets of its ``stable`` boundaries, and the token count ``before`` each."""

    ids: np.ndarray
    stable: np.ndarray
    before: np.ndarray


class HuggingFaceOffsetTokenizer:
    """Wraps a ``tokenizers`` file. Merges never cross pre-tokenizer splits, some of which depend on only a few bytes."""

    resumes_after = 0

    def __init__(self, path: str) -> None:
        self._tokenizer = PieceTokenizer(path)

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self._tokenizer.encode(*from_binary(texts))[1])

    def encode(self, texts: pa.Array) -> list[EncodedText]:
        data, offsets = from_binary(texts)
        boundaries = self._tokenizer.pieces(data, offsets)
        (ids, token_offsets), text_bounds = self._tokenizer.encode(
            data, boundaries
        ), np.searchsorted(boundaries, offsets)
        return [
            EncodedText(
                ids[token_offsets[i] : token_offsets[j]],
                boundaries[i:j] - boundaries[i],
                token_offsets[i:j] - token_offsets[i],
            )
            for i, j in zip(text_bounds, text_bounds[1:])
        ]


class SentencePieceOffsetTokenizer:
    """Wraps a SentencePiece model. If no piece has a space after a non-space character, every word end is stable.

    The model prepends a space to every text, so encoding from a boundary skips that one byte (``resumes_after``).
    The guarantee only holds for texts in which the normaliser does nothing but replace spaces with the space marker.
    """

    resumes_after = 1

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._model.encode(text)) for text in texts.to_pylist()], np.int64
        )

    def encode(self, texts: pa.Array) -> list[EncodedText]:
        return list(map(self._encode, texts.to_pylist()))

    def _encode(self, text: str) -> EncodedText:
        ids = np.array(self._model.encode(text), np.int64)
        empty = np.empty(0, np.int64)
        is_normalized = _SPACE_MARK not in text and self._model.normalize(
            text
        ) == f" {text}".replace(" ", _SPACE_MARK)
        if self._spaces_in is None or not is_normalized:
            return EncodedText(ids, empty, empty)
        space_offsets = np.flatnonzero(
            np.frombuffer(f" {text}".encode(), np.uint8) == ord(" ")
        )
        word_end_indices = 1 + np.flatnonzero(np.diff(space_offsets) > 1)
        return EncodedText(
            ids,
            space_offsets[word_end_indices] - 1,
            np.searchsorted(self._spaces_in[ids].cumsum(), word_end_indices, "right"),
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _spaces_in(self) -> np.ndarray | None:
        """The number of leading spaces in each piece, or ``None`` if any piece has a non-leading space."""
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces):
            return None
        return np.array([piece.count(_SPACE_MARK) for piece in pieces])


OffsetTokenizer = HuggingFaceOffsetTokenizer | SentencePieceOffsetTokenizer


def load_offset_tokenizer(path: str) -> OffsetTokenizer:
    return (
        SentencePieceOffsetTokenizer(path)
        if path.endswith(".model")
        else HuggingFaceOffsetTokenizer(path)
    )
