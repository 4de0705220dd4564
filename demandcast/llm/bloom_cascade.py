"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017), built from SQL functions only.

The first level contains the member keys. The second contains the first level's false positives from a known universe
of keys, the third contains the member keys that pass the second, and so on until a level has no false positives. For
any key in the universe, the first level that rejects it determines whether it is a member.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, lit

from demandcast.functions.sql import aggregate, select
from demandcast.scale.scratch import Workspace

# Cap each level's false positive rate at 1/8. A rate of 1/2 would save a few bits but triple the number of jobs.
_MIN_HASHES = 3
_BITS_PER_HASH = 1 / math.log(2)
# The bit arrays are serialised with every stage's plan. This limit allows for tens of millions of keys.
MAX_BYTES = 2**26
# A standalone filter has a false positive rate of 1/32 until it reaches this size limit.
_LONE_HASHES, _LONE_BYTES = 5, 2**24


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    n_hashes: int
    bits: bytes

    @classmethod
    def of(
        cls, keys_df: DataFrame, depth: int, n_hashes: int, n_words: int
    ) -> _BloomLevel:
        bits_df = select(
            keys_df,
            bit=f"explode({_bit_positions('key', depth, n_hashes, 64 * n_words)})",
        )
        masks_df = select(
            bits_df, word="bit DIV 64", mask="shiftleft(1L, int(bit % 64))"
        )
        word_masks = aggregate(masks_df, ["word"], mask="bit_or(mask)").toArrow()
        words = np.zeros(n_words, "<i8")
        words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
        return cls(depth, n_hashes, words.tobytes())

    def passes(self, key: str) -> str:
        byte = f"int(conv(hex(substring(_levels[{self.depth}], int(_bit DIV 8) + 1, 1)), 16, 10))"
        probes = _bit_positions(key, self.depth, self.n_hashes, 8 * len(self.bits))
        return f"forall({probes}, _bit -> getbit({byte}, int(_bit % 8)) = 1)"


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    @property
    def n_bytes(self) -> int:
        return sum(len(level.bits) for level in self.levels)

    def column(self, expr: str) -> Column:
        """Build a Column from an expression that uses ``contains``, binding the bit arrays as binary, not SQL text."""
        levels = array(*(lit(level.bits) for level in self.levels))
        return call_function("transform", array(levels), F.expr(f"_levels -> {expr}"))[
            0
        ]

    def contains(self, key: str) -> str:
        """Return a membership test expression. It is exact for keys in the universe and approximate for other keys."""
        branches = [
            f"WHEN NOT {level.passes(key)} THEN {depth % 2 == 1}"
            for depth, level in enumerate(self.levels)
        ]
        return (
            f"CASE {' '.join(branches)} ELSE {len(self.levels) % 2 == 1} END"
            if branches
            else "false"
        )


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade | None:
    """Build a cascade from two DataFrames with a string ``key`` column. Return None if it would exceed ``max_bytes``.

    ``listed`` holds the member keys. ``universe`` may contain duplicates; it is scanned twice, and only its false
    positives are shuffled.
    """
    cascade = BloomCascade(())
    with Workspace("cascade") as workspace:
        members_df = workspace.store(listed.filter("key IS NOT NULL").distinct())
        include_df, exclude_df = members_df, universe.filter("key IS NOT NULL")
        n_universe = aggregate(exclude_df, n="approx_count_distinct(key)").first().n
        while n_included := include_df.count():
            depth = len(cascade.levels)
            # Size the first level to produce about as many false positives as there are member keys.
            n_hashes = max(
                _MIN_HASHES, 0 if depth else (n_universe // n_included).bit_length()
            )
            n_words = math.ceil(n_included * n_hashes * _BITS_PER_HASH / 64)
            if cascade.n_bytes + 8 * n_words > max_bytes:
                return None
            level = _BloomLevel.of(include_df, depth, n_hashes, n_words)
            cascade = BloomCascade((*cascade.levels, level))
            positives_df = exclude_df.filter(cascade.column(level.passes("key")))
            include_df, exclude_df = (
                workspace.store(
                    positives_df
                    if depth
                    else positives_df.distinct().exceptAll(members_df)
                ),
                include_df,
            )
    return cascade


def bloom_might_contain(listed: DataFrame) -> Column:
    """Test whether a row's ``key`` might be in a materialised table, using one Bloom filter. Has no false negatives."""
    n_words = min(
        1 + int(listed.count() * _LONE_HASHES * _BITS_PER_HASH / 64), _LONE_BYTES // 8
    )
    level = _BloomLevel.of(listed, 0, _LONE_HASHES, n_words)
    return BloomCascade((level,)).column(level.passes("key"))


def _bit_positions(key: str, seed: int, n_hashes: int, n_bits: int) -> str:
    return f"transform(sequence(1, {n_hashes}), _probe -> pmod(xxhash64({key}, {seed}, _probe), {n_bits}))"
