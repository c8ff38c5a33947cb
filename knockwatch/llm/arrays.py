"""Arrow and NumPy helpers for vectorized text processing within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of roughly this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# The 64-bit golden ratio, an odd multiplier that mixes its input into the high bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)

Indexer = np.ndarray | slice


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of roughly `slice_bytes` bytes each, without splitting a text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], slice_bytes: int = SLICE_BYTES
) -> Callable[[pa.Array], pa.Array]:
    """Wrap `func` to run on each slice from `iter_slices` and concatenate the results."""

    def wrapper(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_slices(texts, slice_bytes)]
        )

    return wrapper


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but lowercase and space-pad each text and map non-letters to spaces."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    cleaned = pc.replace_substring_regex(lowercased, r"[^\pL\pM\x00-\x7F]+", " ")
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", cleaned, "", " "))
    return _LETTER_OR_SPACE[data], offsets


def find_text_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position, given the boundary `offsets`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


class SpanHashes:
    """Computes the 64-bit polynomial hash of any span of `data` in constant time.

    Identical spans have the same hash regardless of position. Only the high bits are well mixed.
    """

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            _powers(GOLDEN_RATIO_64, len(data) + 1)[1:] * data, out=self._sums[1:]
        )
        self._shifts = _powers(pow(GOLDEN_RATIO_64, -1, 1 << 64), len(data) + 1)

    def between(self, starts: Indexer, ends: Indexer) -> np.ndarray:
        """Return the hash of each half-open span [start, end)."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
