"""Pretrained byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


class Vocabulary:
    """BPE tokens and their ranks. A rank is both the token ID and its merge priority (lowest first)."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = dict(ranks)
        self.byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.spellings = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": [token.hex() for token in ranks],
            }
        )
        merge_rules = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self.merges = pa.table(
            list(np.array(merge_rules, np.int32).reshape(-1, 3).T),
            ["token", "following", "merged"],
        )

    @classmethod
    def from_rank_file(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a file with one Base64 token and rank per line. The default file is in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def merge_with_heap(self, word: bytes) -> list[int]:
        """Encode ``word`` by repeatedly merging the leftmost lowest-rank pair, in O(n log n) for n bytes."""
        size = len(word)
        stops = list(range(1, size + 2))
        starts = list(range(-1, size))
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, stop: int) -> None:
            if (
                start >= 0
                and stop <= size
                and (rank := self.ranks.get(word[start:stop])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, stop))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, stop = heapq.heappop(merge_heap)
            middle = stops[start]
            if middle and stops[middle] == stop:
                stops[start], stops[middle], starts[stop] = stop, 0, start
                push_candidate(starts[start], stop)
                push_candidate(start, stops[stop])
        return [
            self.ranks[word[start:stop]]
            for start, stop in enumerate(stops[:size])
            if stop
        ]
