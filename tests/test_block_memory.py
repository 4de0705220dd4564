"""Test that a task keeps only one block in memory at a time, regardless of how many it processes."""

import gc
import weakref

import numpy as np

from demandcast.models.leafwise import Split, Tree


def test_block_is_freed_immediately_after_tree_traversal():
    tree = Tree(
        {"": Split(0, 1, None, 4, np.zeros(2), 1.0)},
        values={"": 0.0, "L": -1.0, "R": 1.0},
    )
    codes = np.array([[0, 3, 1, 2]], np.uint8)
    codes_ref = weakref.ref(codes)
    gc.disable()
    try:
        assert tree.steps(codes).tolist() == [-1, 1, -1, 1]
        del codes
        assert codes_ref() is None
    finally:
        gc.enable()
