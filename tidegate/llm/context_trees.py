"""Byte-level prediction by partial matching (PPM) with a static model.

A node encodes a string of up to seven bytes as one integer: a sentinel 1 bit followed by the bytes, oldest first.
Dropping the last byte of a node gives its context, and dropping the first gives the node of the next lower order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidegate.llm.arrays import lengths_to_offsets, find_sorted
from tidegate.llm.texts import TextBuffer

MAX_ORDER = 6


def extract_max_order_nodes(
    column: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each byte with its ``order`` preceding bytes, and return the nodes and their per-text offsets.

    Each text is left-padded with spaces.
    """
    texts = TextBuffer.of(column, before=b" " * order, after=b"")
    nodes = np.ndarray(
        len(texts.content), ">u8", texts.content + bytes(8), strides=(1,)
    ).astype(np.uint64)
    nodes >>= 8 * (7 - order)
    nodes |= 1 << 8 * (order + 1)
    within_text = np.ones(len(nodes), bool)
    within_text[texts.bounds[1:, None] - np.arange(1, order + 1)] = False
    return nodes.view(np.int64)[within_text], lengths_to_offsets(
        np.diff(texts.bounds) - order
    )


class ContextTree:
    """Next-byte counts for one language, for contexts of every length up to ``order``.

    ``nodes`` must include the lower-order node of every node it contains.
    """

    def __init__(self, order: int, nodes: np.ndarray, counts: np.ndarray) -> None:
        sort_indices = np.argsort(nodes)
        self.order = order
        self.nodes = nodes[sort_indices]
        self._contexts, context_indices = np.unique(
            self.nodes >> 8, return_inverse=True
        )
        # Each table ends in a sentinel 0, which is where `find_sorted` points for missing keys.
        self._counts = np.append(counts[sort_indices], 0)
        table_size = len(self._contexts) + 1
        self._totals = np.bincount(context_indices, self._counts[:-1], table_size)
        self._kinds = np.bincount(context_indices, minlength=table_size)
        lower_order_lengths = np.searchsorted(
            1 << 8 * np.arange(2, 8), self.nodes, "right"
        )
        lower_order_counts = self._counts[
            find_sorted(self.nodes, _truncate_context(self.nodes, lower_order_lengths))
        ]
        self._totals_one_order_lower = np.bincount(
            context_indices, lower_order_counts, table_size
        )

    def code_lengths(self, max_order_nodes: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each node's last byte given its context.

        Coding starts in the longest context. If the byte is unseen there, an escape is coded with a count equal
        to the number of distinct bytes seen (PPM method C), and those bytes are excluded from the shorter
        contexts. Below the empty context, all remaining bytes are equally likely.
        """
        bits = np.zeros(len(max_order_nodes))
        pending = np.arange(len(max_order_nodes))
        excluded_total = excluded_distinct = np.zeros(len(max_order_nodes))
        for length in range(self.order + 1, 0, -1):
            nodes = _truncate_context(max_order_nodes[pending], length)
            context_indices = find_sorted(self._contexts, nodes >> 8)
            count = self._counts[find_sorted(self.nodes, nodes)]
            escape_count = np.maximum(
                self._kinds[context_indices] - excluded_distinct, 1
            )
            total = self._totals[context_indices] - excluded_total + escape_count
            bits[pending] += np.log2(total / np.where(count > 0, count, escape_count))
            pending = pending[count == 0]
            context_indices = context_indices[count == 0]
            excluded_total = self._totals_one_order_lower[context_indices]
            excluded_distinct = self._kinds[context_indices]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits


def _truncate_context(nodes: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return nodes & (sentinel_bit - 1) | sentinel_bit
