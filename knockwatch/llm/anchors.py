"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). It depends only on the window's content, and adjacent windows usually
share it. A segment is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from knockwatch.llm.arrays import SpanHashes, find_text_indices, run_start_mask

_POSITION_MASK = np.uint64((1 << 32) - 1)

# Periodic text repeats one anchor indefinitely, so cap segments at roughly this many windows.
_MAX_RUN_LENGTH = 4096


class Segments(NamedTuple):
    """Per-segment text index, first window offset, window count, anchor and anchor occurrences."""

    owner: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    uses: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Split concatenated texts into segments. Each text must contain at least one window."""
    hashes = SpanHashes(data).between(slice(-anchor_bytes), slice(anchor_bytes, None))
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_minima = _sliding_minimum(indexed_hashes, window_bytes - anchor_bytes + 1)

    is_run_start = run_start_mask(window_minima)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    limits = offsets[1:] - window_bytes + 1
    starts = starts[starts < limits[find_text_indices(starts, offsets)]]
    text_indices = find_text_indices(starts, offsets)
    ends = np.minimum(np.append(starts[1:], len(window_minima)), limits[text_indices])
    anchors = hashes[window_minima[starts] & _POSITION_MASK].view(np.int64)
    local_starts = starts - offsets[text_indices]

    boundaries = (
        run_start_mask(anchors)
        | run_start_mask(text_indices)
        | run_start_mask(local_starts // _MAX_RUN_LENGTH)
    )
    boundaries = np.flatnonzero(boundaries)
    window_counts = np.add.reduceat(ends - starts, boundaries)
    anchor_counts = np.diff(boundaries, append=len(starts))
    return Segments(
        text_indices[boundaries],
        local_starts[boundaries],
        window_counts,
        anchors[boundaries],
        anchor_counts,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
