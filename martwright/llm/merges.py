"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes the tokens of each word. A token sequence equals the BPE output if and
only if each adjacent pair, encoded on its own, yields the same two tokens (Berglund and van der
Merwe, 2023). All pairs are checked at once, and only words with a conflict fall back to full BPE.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from martwright.llm.arrays import changes, lengths_to_offsets, concat_ranges

# Speculation rarely succeeds for longer words, so they skip it and are merged individually.
LONG_WORD_BYTES = 256

_NO_TOKEN = -1
_NO_MERGE_RANK = 2**31 - 1


class MergeTable:
    """Ranked BPE merges for a vocabulary that includes all 256 bytes.

    The methods use *byte-aligned* token arrays with one entry per input byte: each token ID is
    stored at its first byte, and its remaining bytes hold ``_NO_TOKEN``.
    """

    def __init__(
        self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self._byte_tokens = np.array([ids[bytes([byte])] for byte in range(256)])
        triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        self._left, self._right, self._merged = (
            np.array(triples, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left << 32 | self._right)
        ranks = np.arange(len(merges))
        self._birth = np.full(max(ids.values()) + 1, -1)
        self._birth[self._merged] = ranks
        inputs_defined = (
            np.maximum(self._birth[self._left], self._birth[self._right]) < ranks
        )
        if not (inputs_defined & (self._birth[self._merged] == ranks)).all():
            raise ValueError("each merge must make a new token from earlier ones")
        self._edges, self._node_tokens = self._trie(ids)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by ``offsets`` into token IDs and token offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > LONG_WORD_BYTES
        aligned = self.propose(data, starts[~is_long], offsets[1:][~is_long])

        positions = np.flatnonzero(aligned != _NO_TOKEN)
        tokens = aligned[positions]
        word_ids = np.repeat(np.arange(len(starts)), lengths)[positions]
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        conflicts = word_ids[
            pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]
        ]
        failed_words = conflicts[changes(conflicts)]

        fallback_idx = concat_ranges(starts[failed_words], lengths[failed_words])
        aligned[fallback_idx] = self._merge_words(
            data[fallback_idx], lengths[failed_words]
        )
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            aligned[start:end] = self._merge_long_word(data[start:end])
        has_token = aligned != _NO_TOKEN
        return (
            aligned[has_token].astype(np.int32),
            lengths_to_offsets(has_token)[offsets],
        )

    def propose(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize each word by greedy longest match and return byte-aligned tokens."""
        aligned = np.full(len(data), _NO_TOKEN)
        while len(starts):
            match_ends = starts.copy()
            active = np.arange(len(starts))
            positions = starts
            nodes = np.zeros_like(starts)
            while len(active):
                nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
                positions = positions + 1
                terminal = np.flatnonzero(self._node_tokens[nodes] != _NO_TOKEN)
                aligned[starts[active[terminal]]] = self._node_tokens[nodes[terminal]]
                match_ends[active[terminal]] = positions[terminal]
                pending = np.flatnonzero((nodes > 0) & (positions < ends[active]))
                active = active[pending]
                positions = positions[pending]
                nodes = nodes[pending]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return aligned

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs for which BPE would not merge across the boundary.

        Merges next to the boundary are undone in reverse rank order. A pair conflicts if the newly
        adjacent subtokens have a merge ranked before the one just undone; ties go to the leftmost.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limits = np.full(len(left), _NO_MERGE_RANK)
        while len(pairs):
            has_conflict = self._ranks(left, right) < rank_limits
            is_compatible[pairs[has_conflict]] = False
            last_rank = np.maximum(self._birth[left], self._birth[right])
            pending = np.flatnonzero(~has_conflict & (last_rank >= 0))
            pairs = pairs[pending]
            left = left[pending]
            right = right[pending]
            last_rank = last_rank[pending]
            split_right = self._birth[right] == last_rank
            left = np.where(split_right, left, self._right[last_rank])
            right = np.where(split_right, self._left[last_rank], right)
            rank_limits = last_rank + split_right
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _merge_words(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return byte-aligned BPE tokens, applying each word's lowest-rank merge per iteration."""
        aligned = self._byte_tokens[data]
        positions = np.arange(len(data))
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        while len(positions):
            tokens = aligned[positions]
            word_starts = np.flatnonzero(changes(word_ids))
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[word_starts - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), word_starts
            )
            has_merge = best_merges >> 32 != _NO_MERGE_RANK
            idx = best_merges[has_merge] & 0xFFFFFFFF
            aligned[positions[idx]], aligned[positions[idx + 1]] = (
                self._merged[ranks[idx]],
                _NO_TOKEN,
            )
            is_active = np.repeat(
                has_merge, np.diff(word_starts, append=len(positions))
            )
            is_active[idx + 1] = False
            positions = positions[is_active]
            word_ids = word_ids[is_active]
        return aligned

    def _merge_long_word(self, data: np.ndarray) -> list[int]:
        """Return byte-aligned BPE tokens for one word, using a min-heap of candidate merges."""
        aligned = self._byte_tokens[data].tolist()
        size = len(aligned)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap: list[tuple[int, int, int]] = []

        def get_pair_key(pos: int) -> int:
            in_bounds = pos >= 0 and next_pos[pos] < size
            return (
                aligned[pos] << 32 | aligned[next_pos[pos]] if in_bounds else _NO_TOKEN
            )

        def push_candidate(pos: int) -> None:
            if (pair := get_pair_key(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair == get_pair_key(pos):
                aligned[pos], aligned[next_pos[pos]] = (
                    int(self._merged[rank]),
                    _NO_TOKEN,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return aligned

    def _trie(self, ids: Mapping[bytes, int]) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves; BPE never emits any others.

        Edge n, keyed by parent node and byte, leads to node n + 1. The root is node 0.
        """
        lengths = np.array([len(token_bytes) for token_bytes in ids])
        aligned = self._merge_words(np.frombuffer(b"".join(ids), np.uint8), lengths)
        edges: dict[int, int] = {}
        token_by_node = {}
        for (token_bytes, token), first_token in zip(
            ids.items(), aligned[lengths_to_offsets(lengths)[:-1]]
        ):
            if first_token == token:
                node = 0
                for byte in token_bytes:
                    node = edges.setdefault(node << 8 | byte, len(edges) + 1)
                token_by_node[node] = token
        node_tokens = np.full(len(edges) + 1, _NO_TOKEN)
        node_tokens[list(token_by_node)] = list(token_by_node.values())
        return pd.Index(list(edges)), node_tokens
