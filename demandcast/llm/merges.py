"""Vectorised BPE encoding that applies merges to thousands of words at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd

from demandcast.llm.arrays import lengths_to_offsets

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

_BLANK = 2**30
_LOW_32_BITS_MASK = 2**32 - 1


class BpeModel:
    """A BPE encoder built from the ``model`` section of a byte-level tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs = pd.Index(list(ranks), dtype=np.int64)
        self._ranks = np.array([*ranks.values(), _BLANK]) << 32
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        self._inner = np.array([vocabulary[char] for char in BYTE_TO_UNICODE])
        self._last = np.array([vocabulary[char + suffix] for char in BYTE_TO_UNICODE])

    @staticmethod
    def supports(model: dict) -> bool:
        suffix = model.get("end_of_word_suffix") or ""
        return (
            model.get("type") == "BPE"
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and all(
                char in model["vocab"] and char + suffix in model["vocab"]
                for char in BYTE_TO_UNICODE
            )
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words as token ids and offsets. Each iteration merges the lowest-rank pair in every word."""
        symbols, ends = self._inner[data], offsets[1:] - 1
        symbols[ends] = self._last[data[ends]]
        symbols = np.insert(symbols, offsets, _BLANK)
        offsets = offsets + np.arange(len(offsets))
        positions = np.arange(len(symbols))
        prev_pos = positions - 1
        next_pos = (positions + 1) % len(symbols)

        def get_merge_priority(pos: np.ndarray) -> np.ndarray:
            return (
                self._ranks[
                    self._pairs.get_indexer(symbols[pos] << 32 | symbols[next_pos[pos]])
                ]
                | pos
            )

        priorities = get_merge_priority(positions)
        word_spans = np.column_stack([offsets[:-1], offsets[1:]])
        while len(word_spans):
            best = np.minimum.reduceat(priorities, word_spans.ravel())[::2]
            can_merge = best >> 32 != _BLANK
            best = best[can_merge]
            word_spans = word_spans[can_merge]
            left = best & _LOW_32_BITS_MASK
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                self._merged[best >> 32],
                _BLANK,
                _BLANK << 32,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])
            priorities[changed] = get_merge_priority(changed)
        is_token = symbols != _BLANK
        return symbols[is_token], lengths_to_offsets(is_token)[offsets]
