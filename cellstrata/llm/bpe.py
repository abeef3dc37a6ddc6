"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's concatenated text yields the same two tokens. Greedy longest matching proposes tokens cheaply,
all pairs are verified in a few array operations, and only words that fail fall back to rule-by-rule merging.

The input is a flat array of base symbols (tokens that no merge rule produces). The output is an array of the
same length, with each token at the position of its first symbol and ``NO_TOKEN`` elsewhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

NO_TOKEN = -1

# Vectorized merging is quadratic in word length, so longer words are merged with a heap.
_SHORT_WORD = 64
_LOW_32_BITS_MASK = (1 << 32) - 1


class MergeRules:
    """BPE merge rules for a vocabulary that uses ``suffix`` as its end-of-word marker."""

    def __init__(
        self, ids: Mapping[str, int], rules: Sequence[Sequence[str]], suffix: str
    ) -> None:
        table = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in rules], int
        ).reshape(-1, 3)
        left, right, merged = table.T
        # Indexed by token id: the merge rank (-1 for base symbols) and the left and right children.
        self._rank, self._left, self._right = np.full((3, max(ids.values()) + 1), -1)
        self._rank[merged], self._left[merged], self._right[merged] = (
            np.arange(len(table)),
            left,
            right,
        )
        self._is_final = np.isin(
            np.arange(len(self._rank)),
            [ids[text] for text in ids if text.endswith(suffix)],
        )
        is_ordered = (self._rank[table[:, :2]].T < self._rank[merged]).all()
        if (
            len(set(merged)) < len(merged)
            or not is_ordered
            or self._is_final[left].any()
        ):
            raise ValueError(
                "Each token must be made by one rule within a word, which comes after those of its parts"
            )
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged
        self._never = len(table)
        self._edges, self._token_after_edge = self._build_trie()

    def encode(self, symbols: np.ndarray) -> np.ndarray:
        tokens = self.propose(symbols)
        word_ids = np.cumsum(self._is_final[symbols]) - self._is_final[symbols]
        positions = np.flatnonzero(tokens != NO_TOKEN)
        is_compatible = self.compatible(
            tokens[positions[:-1]], tokens[positions[1:]], self._never
        )
        needs_fallback = np.isin(word_ids, word_ids[positions[1:][~is_compatible]])
        tokens[needs_fallback] = self.merge(symbols[needs_fallback])
        return tokens

    def propose(self, symbols: np.ndarray) -> np.ndarray:
        """Tokenize left to right by greedy longest match, traversing the trie from all positions at once."""
        longest = symbols.copy()
        lengths = np.ones(len(symbols), int)
        padded = np.append(symbols, _LOW_32_BITS_MASK)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), int)
        depth = 0
        while len(starts):
            edges = self._edges.get_indexer(nodes << 32 | padded[starts + depth])
            active = np.flatnonzero(edges >= 0)
            depth = depth + 1
            starts = starts[active]
            nodes = edges[active] + 1
            node_tokens = self._token_after_edge[edges[active]]
            matches = np.flatnonzero(node_tokens != NO_TOKEN)
            longest[starts[matches]], lengths[starts[matches]] = (
                node_tokens[matches],
                depth,
            )
        is_token_start = bytearray(len(symbols))
        steps = lengths.tolist()
        position, end = 0, len(symbols)
        while position < end:
            is_token_start[position] = True
            position += steps[position]
        return np.where(np.frombuffer(is_token_start, bool), longest, NO_TOKEN)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Check for each pair that no rule ranked below ``rank_limit`` merges across the token boundary.

        Merges are undone along the boundary, latest first. The exposed subtokens were adjacent until that merge,
        so a lower-ranked rule for them would have taken priority. Ties go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            would_merge = self._rank_of(left, right) < rank_limit
            is_compatible[pending[would_merge]] = False
            can_split = np.maximum(self._rank[left], self._rank[right]) >= 0
            active = np.flatnonzero(can_split & ~would_merge & ~self._is_final[left])
            pending = pending[active]
            left = left[active]
            right = right[active]
            undo_left = self._rank[left] > self._rank[right]
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the merge rules to whole words in rank order, leftmost first."""
        ends = np.flatnonzero(self._is_final[symbols]) + 1
        sizes = np.diff(ends, prepend=0)
        tokens = np.empty_like(symbols)
        is_short = sizes <= _SHORT_WORD
        tokens[is_short.repeat(sizes)] = self._merge_in_step(
            symbols[is_short.repeat(sizes)], sizes[is_short]
        )
        for end, size in zip(ends[~is_short], sizes[~is_short], strict=True):
            tokens[end - size : end] = self._merge_with_heap(
                symbols[end - size : end].tolist()
            )
        return tokens

    def _merge_in_step(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply each word's lowest-ranked merge per iteration, removing finished words from the batch."""
        result = np.full(len(tokens), NO_TOKEN)
        positions = np.arange(len(tokens))
        while len(sizes):
            sort_keys = self._rank_of(tokens, np.roll(tokens, -1)) << 32 | np.arange(
                len(tokens)
            )
            min_keys = np.minimum.reduceat(sort_keys, np.cumsum(sizes) - sizes)
            has_rule = min_keys >> 32 < self._never
            is_active = has_rule.repeat(sizes)
            merge_indexes = min_keys[has_rule] & _LOW_32_BITS_MASK
            result[positions[~is_active]] = tokens[~is_active]
            tokens[merge_indexes], is_active[merge_indexes + 1] = (
                self._merged[min_keys[has_rule] >> 32],
                False,
            )
            tokens = tokens[is_active]
            positions = positions[is_active]
            sizes = sizes[has_rule] - 1
        return result

    def _merge_with_heap(self, word: list[int]) -> list[int]:
        tokens, heap = [NO_TOKEN, *word, NO_TOKEN], []
        prev_index = list(range(-1, len(tokens)))
        next_index = list(range(1, len(tokens) + 1))

        def get_pair_key(index: int) -> int:
            return tokens[index] << 32 | tokens[next_index[index]]

        def push_candidates(*indexes: int) -> None:
            for index in indexes:
                if (pair_key := get_pair_key(index)) in self._pairs:
                    heapq.heappush(
                        heap, (self._pairs.get_loc(pair_key), index, pair_key)
                    )

        push_candidates(*range(1, len(word)))
        while heap:
            rank, index, pair_key = heapq.heappop(heap)
            if get_pair_key(index) == pair_key:
                right_index = next_index[index]
                tokens[index], tokens[right_index] = self._merged.item(rank), NO_TOKEN
                next_index[index], prev_index[next_index[right_index]] = (
                    next_index[right_index],
                    index,
                )
                push_candidates(prev_index[index], index)
        return tokens[1:-1]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._never, ranks)

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Return the trie edges as packed (node, symbol) keys, and the token that each edge completes.

        Edge ``n`` leads to node ``n + 1``. Tokens that BPE never produces from their own text are excluded
        because they must not be proposed.
        """
        merged = self._merged
        children = self._left[merged], self._right[merged]
        valid_merges = np.column_stack([merged, *children])[
            self.compatible(*children, self._rank[merged])
        ]
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        for token, left, right in valid_merges.tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        nodes, tokens = {}, {}
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                node = nodes.setdefault(node << 32 | symbol, len(nodes) + 1)
            tokens[node] = token
        return pd.Index(list(nodes)), np.array(
            [tokens.get(node, NO_TOKEN) for node in nodes.values()]
        )
