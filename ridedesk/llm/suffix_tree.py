"""A subtree of a word-level suffix tree, built from the suffixes in a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridedesk.llm.arrays import run_offsets
from ridedesk.llm.sorted_runs import common_prefix


@dataclass(frozen=True)
class Subtree:
    """A subtree stored as sorted leaves and the depth at which each branches from its predecessor.

    These arrays fully determine the tree: an internal node is a maximal range of leaves whose
    minimum branch depth between neighbours equals the node's depth.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(cls, suffixes: pa.Array) -> "Subtree":
        """Build a subtree from byte-string suffixes in which every word is followed by a space."""
        order = pc.sort_indices(suffixes)
        sorted_suffixes = suffixes.take(order)
        # A suffix identical to its predecessor branches at its full length.
        depths = pc.count_substring(sorted_suffixes, " ").to_numpy().copy()
        depths[:1] = 0
        differs = pc.not_equal(sorted_suffixes[:-1], sorted_suffixes[1:]).to_numpy(
            zero_copy_only=False
        )
        distinct = (
            sorted_suffixes[:1].to_pylist()
            + sorted_suffixes[1:].filter(differs).to_pylist()
        )
        depths[1:][differs] = [
            a.count(b" ", 0, common_prefix(a, b)) for a, b in pairwise(distinct)
        ]
        return cls(order.to_numpy().astype(np.int64), depths)

    def ranges_below(self, depth: np.ndarray | int) -> np.ndarray:
        """Return the offsets of the leaf ranges formed by splitting the tree at ``depth``."""
        return run_offsets(self.branch_depths < depth)

    def internal_nodes(
        self, min_depth: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each depth from ``min_depth`` on with its nodes' first leaves and leaf counts."""
        for depth in range(min_depth, self.branch_depths.max(initial=0) + 1):
            offsets = self.ranges_below(depth)
            has_branch = np.logical_or.reduceat(
                self.branch_depths == depth, offsets[:-1]
            )
            yield depth, offsets[:-1][has_branch], np.diff(offsets)[has_branch]
