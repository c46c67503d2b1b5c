"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and LCP arrays.

These functions run inside a task on one shard of a few megabytes, using vectorized NumPy.
"""

import numpy as np

_EMPTY_SLOT = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=text[:-1], dtype=np.int32)
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Only irreducible values are computed by direct comparison (Kärkkäinen,
    Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    positions = np.arange(size, dtype=np.int32)
    is_reducible = (
        (positions > 0)
        & (predecessors > 0)
        & (np.roll(data, 1) == data[predecessors - 1])
    )
    starts = np.flatnonzero(~is_reducible)
    prev_starts = predecessors[starts].astype(np.intp)
    words = sliding_uint64_view(np.pad(data, (0, 8)))
    match_ends, offset = positions.copy(), 0
    while len(starts):
        diff_bits = words[starts + offset] ^ words[prev_starts + offset]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matched_bytes = np.minimum(
            equal_bytes, size - offset - np.maximum(starts, prev_starts)
        )
        match_ends[starts] = starts + offset + matched_bytes
        still_matching = np.flatnonzero(matched_bytes == 8)
        starts = starts[still_matching]
        prev_starts = prev_starts[still_matching]
        offset = offset + 8
    return np.maximum.accumulate(match_ends) - positions


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_ranks = _rank_lms_substrings(text, lms_positions)
    lms_order = (
        _sort_suffixes(lms_ranks)
        if lms_ranks.max() + 1 < len(lms_ranks)
        else lms_ranks.argsort()
    )
    return _induced_sort(text, is_s_type, lms_positions.take(lms_order))


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols has the type of its last one."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(text: np.ndarray, lms_positions: np.ndarray) -> np.ndarray:
    """Return the dense rank of each LMS substring (one leftmost S-type position through the next).

    Each pass sorts the substrings that are still tied by as many further symbols as fit in one
    integer key, which covers most substrings entirely. A substring sorts after any that it is a
    prefix of, because it ends in an S-type suffix where they have an L-type suffix.
    """
    # Reserve the all-ones value as padding past the end of a substring.
    symbol_bits = int(text.max() + 1).bit_length()
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    ranks = np.zeros(len(lms_positions), np.int64)
    tied = np.arange(len(lms_positions))
    num_compared = 0
    while len(tied):
        keys = ranks[tied]
        starts = lms_positions[tied] + num_compared
        remaining = lengths[tied] - num_compared
        symbols_per_key = (63 - int(keys.max()).bit_length()) // symbol_bits
        for offset in range(symbols_per_key):
            keys <<= symbol_bits
            keys |= text.take(starts + offset, mode="clip")
        keys |= (1 << symbol_bits * np.maximum(symbols_per_key - remaining, 0)) - 1
        key_order = keys.argsort()
        num_compared = num_compared + symbols_per_key
        tied = tied[key_order]
        run_offsets = _get_run_offsets(keys[key_order])
        ranks[tied] += _get_run_offsets(ranks[tied]) - run_offsets
        has_tie = (run_offsets > 0) | np.append(run_offsets[1:] > 0, False)
        tied = tied[has_tie & (lengths[tied] >= num_compared)]
    return (np.bincount(ranks) > 0).cumsum(dtype=np.int32).take(ranks) - 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted LMS suffixes.

    The LMS suffixes are placed at the tails of their buckets. A left-to-right pass then places the
    L-type suffixes, and a right-to-left pass places the S-type suffixes.
    """
    # Each symbol's bucket holds its L-type suffixes first, then its S-type suffixes.
    sub_bucket_sizes = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
    is_s_type_slot = np.repeat(
        np.tile([False, True], len(sub_bucket_sizes) // 2), sub_bucket_sizes
    )
    bucket_tails = sub_bucket_sizes.cumsum()[1::2]
    # Bucket of the suffix at the previous position if it has the given type, otherwise zero.
    prev_s_buckets = np.roll(text * is_s_type, 1)
    prev_l_buckets = np.roll(text, 1) - prev_s_buckets

    suffix_array = np.where(is_s_type_slot, np.int32(0), np.int32(_EMPTY_SLOT))
    symbols = text[sorted_lms][::-1]
    suffix_array[bucket_tails[symbols] - 1 - _get_run_offsets(symbols)] = sorted_lms[
        ::-1
    ]
    _induce_pass(suffix_array, prev_l_buckets, np.append(0, bucket_tails[:-1]))
    reversed_array = np.where(is_s_type_slot, np.int32(_EMPTY_SLOT), suffix_array)[
        ::-1
    ].copy()
    reversed_array[-1] = suffix_array[0]
    _induce_pass(reversed_array, prev_s_buckets, len(suffix_array) - bucket_tails)
    return reversed_array[::-1]


def _induce_pass(
    suffix_array: np.ndarray, prev_buckets: np.ndarray, next_free: np.ndarray
) -> None:
    """Scan ``suffix_array`` once, appending the suffix one position before each entry to its bucket.

    All entries before the first empty slot are final, so they are processed as one batch.
    """
    cursor, lookahead_size = 0, 1024
    while cursor < len(suffix_array):
        lookahead = suffix_array[cursor : cursor + lookahead_size]
        min_index = lookahead.argmin()
        batch = (
            lookahead[:min_index] if lookahead[min_index] == _EMPTY_SLOT else lookahead
        )
        cursor = cursor + len(batch)
        lookahead_size = 2 * len(batch) + 1024
        buckets = prev_buckets.take(batch)
        inducing_indices = (buckets != 0).nonzero()[0]
        if len(inducing_indices):
            buckets, source_indices = _bucket_by_symbol(
                buckets.take(inducing_indices), inducing_indices
            )
            slots = next_free.take(buckets) + _get_run_offsets(buckets)
            suffix_array[slots] = batch.take(source_indices) - 1
            next_free[buckets] = slots + 1


def _bucket_by_symbol(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and their positions, sorted by symbol and then by position."""
    keys = symbols.astype(np.int64)
    keys <<= 32
    keys |= positions
    keys.sort()
    return keys >> 32, keys & 0xFFFFFFFF


def _get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run of consecutive equal values."""
    offsets = np.arange(len(values))
    offsets[1:] -= np.maximum.accumulate(offsets[1:] * (values[1:] != values[:-1]))
    return offsets
