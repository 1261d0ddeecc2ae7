"""Minimizer sampling of the suffixes to rank when searching for long duplicate substrings.

Every window of the target length maps to one *anchor*, its minimizer: the position near its start
whose byte n-gram has the lowest hash. This depends only on the window's bytes, so identical windows
have their anchors at the same offset, and ranking one suffix in fifty misses no duplicates.

An anchor's *seed* is the byte string starting there, which determines the next anchor and extends
past it. Its *core* is the chain of seeds shared by all its windows, and its *flanks* are the left
and right context that make up the rest of those windows.

    text     ....before....A=======B=====C========D=======....after....
    core                   |-----------------------------|
    a window        |-------------------------------------------|
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_digest

# Fibonacci hashing multiplier (2 ** 64 divided by the golden ratio), which is odd and mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_BLOCK_SIZE = 1 << 16


def find_minimizer_positions(
    ngrams: np.ndarray, window_size: int, hashed_bytes: int = 8
) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of eight-byte n-grams."""
    # The shift drops the unhashed bytes. Positions are subtracted, so ties resolve to the rightmost.
    keys = ngrams * (_HASH_MULTIPLIER << np.uint64(64 - 8 * hashed_bytes))
    keys |= _POSITION_MASK
    keys -= np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return ~keys.astype(np.int32)


@dataclass(frozen=True)
class AnchorSampler:
    """Selects minimizer anchors for windows of `length` bytes."""

    length: int

    def __post_init__(self):
        if self.length < 4:
            raise ValueError("Repeats must be at least 4 bytes long.")

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions at the start of a window."""
        return self.length // 4

    @property
    def hashed_bytes(self) -> int:
        """The number of bytes hashed at each candidate position."""
        return min(self.reach, 8)

    @property
    def seed_bytes(self) -> int:
        """The length of a seed in bytes."""
        return self.reach + self.hashed_bytes

    def _minimizers(self, block: bytes) -> np.ndarray:
        ngram_count = len(block) - self.hashed_bytes + 1
        ngrams = np.ndarray(ngram_count, "<u8", block + bytes(8), strides=(1,))
        return find_minimizer_positions(ngrams, self.reach, self.hashed_bytes)

    def owners(self, text: bytes) -> np.ndarray:
        """Return each position's anchor, in ascending order. `text` must span at least a window."""
        span = self.seed_bytes - 1
        starts = range(0, len(text) - span + 1, _BLOCK_SIZE)
        blocks = [
            self._minimizers(text[start : start + _BLOCK_SIZE + span - 1]) + start
            for start in starts
        ]
        return np.concatenate(blocks)

    def _anchors(
        self, anchor_by_position: np.ndarray, text_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors with a complete seed, and the first position that maps to each."""
        first_starts = np.flatnonzero(
            np.append(True, anchor_by_position[1:] != anchor_by_position[:-1])
        )
        first_starts = first_starts[
            anchor_by_position[first_starts] <= text_length - self.seed_bytes
        ]
        return anchor_by_position[first_starts], first_starts

    def seed_hashes(self, text: bytes) -> np.ndarray:
        """Hash the seeds of a text, in order. Only seeds with equal hashes can be equal."""
        anchors, _ = self._anchors(self.owners(text), len(text))
        seed_length = self.seed_bytes
        hashes = [
            xxh3_64_digest(text[anchor : anchor + seed_length])
            for anchor in anchors.tolist()
        ]
        return np.frombuffer(b"".join(hashes), np.int64)

    def describe(self, text: bytes, seed_indices: list[int]) -> Iterator[tuple]:
        """Yield `anchor`, `seed`, `steps`, `before`, `after` and `width` for each seed index.

        `steps` holds prefix-doubling offsets: step i points to the anchor whose first 2 ** i seeds
        double this anchor's prefix or complete its core. `before` is reversed, and `width` is the
        total number of bytes a window spans in the two flanks. Anchors near the end of the text
        have no windows or flanks, but are still part of other anchors' cores.
        """
        anchor_by_position = self.owners(text)
        anchors, first_starts = (
            positions[seed_indices]
            for positions in self._anchors(anchor_by_position, len(text))
        )
        last_starts = np.minimum(
            np.searchsorted(anchor_by_position, anchors, "right") - 1,
            len(text) - self.length,
        )
        seed_length = self.seed_bytes
        max_core_length = self.length - self.reach + 1
        for anchor, first_start, last_start in zip(
            anchors.tolist(), first_starts.tolist(), last_starts.tolist()
        ):
            chain, max_anchor = [anchor], min(
                anchor + max_core_length, len(text)
            ) - seed_length
            while (next_anchor := anchor_by_position.item(chain[-1] + 1)) <= max_anchor:
                chain.append(next_anchor)
            spans = (1 << level for level in range((len(chain) - 1).bit_length()))
            steps = [chain[min(span, len(chain) - span)] - anchor for span in spans]
            core_end = chain[-1] + seed_length
            flanks = (None, None, None)
            if first_start <= last_start:
                width = self.length - (core_end - anchor)
                flanks = (
                    text[first_start:anchor][::-1],
                    text[core_end : last_start + self.length],
                    width,
                )
            yield anchor, text[anchor : anchor + seed_length], steps, *flanks
