"""Vectorized byte-pair encoding (BPE) using speculative tokenization and validation.

A token sequence is the BPE encoding of its bytes if and only if the same holds for each token and
each adjacent pair. Tokens are therefore proposed by greedy longest match, all pairs are validated
in bulk, and only words with an invalid pair fall back to sequential merging.

Token ids in this module follow creation order: the 256 single bytes, then one id per merge.
"""

import heapq
from collections.abc import Sequence
from itertools import chain

import numpy as np

_BYTES = 256
_NOT_FOUND = np.iinfo(np.int32).max


class _PairTable:
    """A vectorized lookup table keyed by integer pairs. Missing keys return `_NOT_FOUND`."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        keys = np.array(
            [*(left << 32 | right for left, right in entries), _NOT_FOUND << 32]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.array([*entries.values(), _NOT_FOUND])[order]

    def get(self, left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
        keys = left_keys << 32 | right_keys
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._values[indices], _NOT_FOUND)


class MergeRules:
    """The merge rules of a byte-level BPE vocabulary, in priority order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        token_to_id = {bytes([byte]): byte for byte in range(_BYTES)}
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if (
                left not in token_to_id
                or right not in token_to_id
                or left + right in token_to_id
            ):
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones."
                )
            self._merged[token_to_id[left], token_to_id[right]] = token_to_id[
                left + right
            ] = len(token_to_id)
        self.tokens = list(token_to_id)
        self._sizes = np.array([len(token) for token in self.tokens])
        self._left, self._right = np.array([*[(0, 0)] * _BYTES, *self._merged]).T.copy()
        self._merge_table = _PairTable(self._merged)
        self._children, self._token_at = self._trie(
            np.flatnonzero(self._self_encoding())
        )

    def _self_encoding(self) -> list[bool]:
        """Return whether each token is the encoding of its own bytes. Other tokens are unreachable."""
        merged_ids = np.arange(_BYTES, len(self.tokens))
        left_ids = self._left[merged_ids]
        right_ids = self._right[merged_ids]
        is_reachable = [True] * _BYTES
        for left, right, is_valid in zip(
            left_ids, right_ids, self.stay_apart(left_ids, right_ids, until=merged_ids)
        ):
            is_reachable.append(is_valid and is_reachable[left] and is_reachable[right])
        return is_reachable

    def _trie(self, tokens: np.ndarray) -> tuple[_PairTable, np.ndarray]:
        """Build a trie and return its (node, byte) transitions and the token ending at each node."""
        children, terminal_nodes = {}, []
        for token in tokens:
            node = 0
            for byte in self.tokens[token]:
                node = children.setdefault((node, byte), len(children) + 1)
            terminal_nodes.append(node)
        token_by_node = np.full(len(children) + 1, _NOT_FOUND)
        token_by_node[terminal_nodes] = tokens
        return _PairTable(children), token_by_node

    def stay_apart(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        until: np.ndarray | int = _NOT_FOUND,
    ) -> np.ndarray:
        """Return True for each token pair whose boundary no merge ranked before `until` would cross.

        Repeatedly undo the later merge of the two tokens. The tokens then adjacent at the boundary
        must not have a higher-priority merge. For equal ranks, the leftmost merge takes priority.
        """
        is_valid = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        while len(pair_indices):
            crosses_boundary = self._merge_table.get(left_ids, right_ids) < until
            is_valid[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (np.maximum(left_ids, right_ids) >= _BYTES)
            pair_indices = pair_indices[is_active]
            left_ids = left_ids[is_active]
            right_ids = right_ids[is_active]
            undo_left = left_ids > right_ids
            until = np.where(undo_left, left_ids, right_ids + 1)
            left_ids = np.where(undo_left, self._right[left_ids], left_ids)
            right_ids = np.where(undo_left, right_ids, self._left[right_ids])
        return is_valid

    def propose(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match, and return the tokens and their start offsets."""
        word_lengths = np.diff(word_offsets)
        word_ends = np.repeat(word_offsets[1:], word_lengths)
        longest_matches = np.zeros(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._children.get(nodes, data[starts + depth])
            starts = starts[nodes != _NOT_FOUND]
            nodes = nodes[nodes != _NOT_FOUND]
            depth = depth + 1
            matches = self._token_at[nodes]
            longest_matches[starts[matches != _NOT_FOUND]] = matches[
                matches != _NOT_FOUND
            ]
            in_bounds = starts + depth < word_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]

        is_token_start = np.zeros(len(data), bool)
        starts = word_offsets[:-1][word_lengths > 0]
        while len(starts):
            is_token_start[starts] = True
            next_starts = starts + self._sizes[longest_matches[starts]]
            starts = next_starts[next_starts < word_ends[starts]]
        return longest_matches[is_token_start], np.flatnonzero(is_token_start)

    def merge_exactly(self, word: bytes) -> list[int]:
        """Apply merges in priority order. Return the token starting at each byte, or `_NOT_FOUND`."""
        tokens = [*word, _NOT_FOUND]
        get_merge = self._merged.get
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        initial_merges = enumerate(map(get_merge, zip(word, word[1:])))
        queue = [(token, pos) for pos, token in initial_merges if token]
        heapq.heapify(queue)
        while queue:
            token, pos = heapq.heappop(queue)
            if get_merge((tokens[pos], tokens[next_pos[pos]])) != token:
                continue
            tokens[pos], tokens[next_pos[pos]] = token, _NOT_FOUND
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            if left_merge := get_merge((tokens[prev_pos[pos]], token)):
                heapq.heappush(queue, (left_merge, prev_pos[pos]))
            if right_merge := get_merge((token, tokens[next_pos[pos]])):
                heapq.heappush(queue, (right_merge, pos))
        return tokens[:-1]

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all tokens and the offsets that delimit each word's tokens."""
        word_lengths = np.fromiter(map(len, words), np.int64)
        word_offsets = np.append(0, np.cumsum(word_lengths))
        word_by_offset = np.repeat(np.arange(len(words)), word_lengths)
        tokens, starts = self.propose(
            np.frombuffer(b"".join(words), np.uint8), word_offsets
        )

        pair_indices = np.flatnonzero(
            word_by_offset[starts[:-1]] == word_by_offset[starts[1:]]
        )
        invalid_pairs = pair_indices[
            ~self.stay_apart(tokens[pair_indices], tokens[pair_indices + 1])
        ]
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[word_by_offset[starts[invalid_pairs]]] = True

        token_by_offset = np.full(word_offsets[-1], _NOT_FOUND)
        token_by_offset[starts] = tokens
        fallback_tokens = (
            self.merge_exactly(words[index]) for index in np.flatnonzero(needs_fallback)
        )
        token_by_offset[needs_fallback[word_by_offset]] = np.fromiter(
            chain.from_iterable(fallback_tokens), np.int64
        )
        starts = np.flatnonzero(token_by_offset != _NOT_FOUND)
        return token_by_offset[starts], np.searchsorted(starts, word_offsets)
