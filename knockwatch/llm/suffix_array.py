"""Suffix arrays and longest common prefix (LCP) arrays, built for one shard within a task.

Construction uses SA-IS induced sorting (Nong, Zhang and Chan, 2009). A suffix is S-type if it is
smaller than the next suffix and L-type otherwise; a leftmost S-type (LMS) suffix directly follows
an L-type one. The paper's scans are sequential; here each step processes all slots up to the next
unfilled one, so the work is linear and vectorised.
"""

import numpy as np

from knockwatch.llm.arrays import run_start_mask

_WORD_BYTES = 8

# Below this many symbols, each vectorised step is so small that a plain loop is faster.
_VECTORISED_FROM = 100_000


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=symbols[:-1], dtype=np.uint16)
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in suffix array `sa`.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous offset.
    Only the remaining, irreducible offsets are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[sa[1:]] = sa[:-1]
    prev_bytes = np.concatenate([[-1], data], dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[:-1] != prev_bytes[predecessors])
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_starts = np.flatnonzero(is_lms)

    # Inducing from the LMS suffixes in any order sorts the LMS substrings.
    initial_sa = _induced_sort(
        symbols, is_s_type, lms_starts[np.argsort(symbols[lms_starts], kind="stable")]
    )
    lms_order = np.cumsum(is_lms)[initial_sa[is_lms[initial_sa]]] - 1
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    ranks = _name_substrings(symbols, lms_starts[lms_order], lengths[lms_order])

    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty(len(ranks), np.min_scalar_type(ranks[-1]))
        reduced[lms_order] = ranks
        lms_order = _sort_suffixes(reduced)
    return _induced_sort(symbols, is_s_type, lms_starts[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last suffix."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense rank of each sorted substring."""
    is_new = run_start_mask(lengths)
    pending, depth = np.flatnonzero(~is_new), 0
    while len(pending):
        is_mismatch = (
            symbols[starts[pending] + depth] != symbols[starts[pending - 1] + depth]
        )
        is_new[pending[is_mismatch]] = True
        depth += 1
        pending = pending[~is_mismatch & (lengths[pending] > depth)]
    return np.cumsum(is_new) - 1


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from `lms_starts`, which must be sorted by first symbol."""
    # Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes.
    sub_buckets = 2 * symbols.astype(np.intp) + is_s_type
    sizes = np.bincount(sub_buckets, minlength=2 * int(symbols.max()) + 2)
    is_s_slot = np.repeat(np.tile([False, True], len(sizes) // 2), sizes)
    ends = np.cumsum(sizes)[1::2]
    starts = np.append(0, ends[:-1])

    sa = np.zeros(len(symbols), np.intp)
    sa[_allocate_slots(starts + sizes[::2], symbols[lms_starts])] = lms_starts
    _induce_pass(sa, ~is_s_slot, starts, np.roll(symbols * ~is_s_type, 1))
    # The first slot already holds the sentinel, which no suffix induces.
    _induce_pass(
        sa[:0:-1], is_s_slot[:0:-1], len(sa) - ends, np.roll(symbols * is_s_type, 1)
    )
    return sa


def _induce_pass(
    sa: np.ndarray, fill_mask: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan `sa` and insert each suffix's predecessor in the text at the head of its bucket.

    `prev_symbols` gives that bucket, or 0 if the predecessor is not of the type this pass induces.
    """
    if len(sa) < _VECTORISED_FROM:
        sa[:] = _induce_pass_scalar(sa.tolist(), heads.tolist(), prev_symbols.tolist())
        return
    flags = bytearray(fill_mask.tobytes() + b"\1")
    is_unfilled, start = np.frombuffer(flags, bool), 0
    while (stop := flags.find(1, start)) < len(sa):
        suffixes = sa[start:stop]
        buckets = prev_symbols[suffixes]
        indices = buckets.nonzero()[0]
        indices = indices[buckets[indices].argsort(kind="stable")]
        slots = _allocate_slots(heads, buckets[indices])
        sa[slots] = suffixes[indices] - 1
        is_unfilled[slots] = False
        start = stop


def _induce_pass_scalar(
    sa: list[int], heads: list[int], prev_symbols: list[int]
) -> list[int]:
    for suffix in sa:
        if bucket := prev_symbols[suffix]:
            sa[heads[bucket]] = suffix - 1
            heads[bucket] += 1
    return sa


def _allocate_slots(heads: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Allocate the next slot for each entry of the sorted `buckets`, advancing `heads` in place."""
    is_boundary = np.empty(len(buckets) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    run_starts = boundaries[:-1]
    run_ends = boundaries[1:]
    unique_buckets = buckets[run_starts].astype(np.intp)
    shifts = heads[unique_buckets] - run_starts
    heads[unique_buckets] = shifts + run_ends
    return shifts.repeat(run_ends - run_starts) + np.arange(len(buckets))


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of the suffixes at `left` and `right`, comparing 8 bytes at a time."""
    padded = np.pad(data, (0, _WORD_BYTES))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = max_lengths.copy()
    pending, depth = np.arange(len(left)), 0
    while len(pending):
        diff_bits = words[left[pending] + depth] ^ words[right[pending] + depth]
        is_mismatch = diff_bits != 0
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[pending[is_mismatch]] = (
            depth + trailing_zeros[is_mismatch].astype(np.int64) // 8
        )
        depth += _WORD_BYTES
        pending = pending[~is_mismatch & (max_lengths[pending] > depth)]
    return np.minimum(lengths, max_lengths)
