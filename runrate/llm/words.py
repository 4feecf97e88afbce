"""Tokenise and hash a batch of texts directly on their UTF-8 bytes, without creating a Python object per word."""

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runrate.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    from_binary_array,
    mix64,
    positions_in_row,
    row_indices,
)


def build_byte_table(func: Callable[[bytes], int]) -> bytes:
    """Build a lookup table by applying `func` to each of the 256 byte values."""
    return bytes(func(bytes([code])) for code in range(256))


NOT_SPACE = build_byte_table(lambda byte: not byte.isspace())
NOT_PUNCTUATION = build_byte_table(lambda byte: byte.isalnum() or not byte.isascii())

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """A tokenised batch of texts. Words are maximal runs of bytes flagged by `word_bytes`, indexed across the batch.

    `data` holds the newline-terminated texts at the byte offsets in `text_bounds`. Word `i` is
    `data[starts[i]:ends[i]]`, and text `t` has `counts[t]` words starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> None:
        self.data, self.text_bounds = from_binary_array(
            pc.binary_join_element_wise(texts, "", "\n"), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.marked(word_bytes), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split them on ASCII punctuation and whitespace."""
        return cls(pc.utf8_lower(texts), NOT_PUNCTUATION)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return row_indices(self.counts)

    @cached_property
    def place(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return positions_in_row(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def marked(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` flagged by `byte_table`."""
        return np.frombuffer(self.data.tobytes().translate(byte_table), bool)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range by summing its 8-byte blocks, each mixed with its distance from the end."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data.tobytes() + bytes(8), strides=(1,)
        )

        def hash_blocks(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[pos] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)])
                + n_left.astype(np.uint64) * GOLDEN_GAMMA
            )

        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_idx] - 1) // 8
        span = np.repeat(long_idx, n_extra_blocks)
        pos = starts[span] + 8 * (positions_in_row(n_extra_blocks) + 1)
        hashes[long_idx] += np.add.reduceat(
            hash_blocks(pos, ends[span] - pos), counts_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that fits within a single text."""
        return np.flatnonzero(
            self.place <= np.repeat(self.counts - length, self.counts)
        )

    def gram_hashes(
        self, starts: np.ndarray, offsets: Iterable[int], seed: int = 0
    ) -> np.ndarray:
        """Hash the words at `offsets` from each start. Hashes are additive over disjoint sets of offsets."""
        total = np.zeros(len(starts), np.uint64)
        for offset in offsets:
            terms = self.hashes[offset:][starts]
            terms *= mix64(np.array([(seed << 32) + offset + 1])) | 1
            total += terms
        return total

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words covered by the n-grams of `length` words beginning at `starts`."""
        mask = np.zeros(len(self), bool)
        for offset in range(length):
            mask[offset:][starts] = True
        return mask

    def in_repeated_window(self, length: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        starts = self.window_starts(length)
        keys = (
            self.gram_hashes(starts, range(length))
            + self.text[starts].astype(np.uint64) * GOLDEN_GAMMA
        )
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        return self.covered(
            starts[order[np.concatenate((duplicate_idx, duplicate_idx + 1))]], length
        )
