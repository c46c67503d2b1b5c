"""Word-level memoization of text conversions, so that a frequent word is converted only once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from caregap.llm.workers import cut, flatten

# Memory overhead per cache entry, excluding the bytes of the word and its result.
_ENTRY_BYTES = 130


class WordCache:
    """Memoizes a conversion whose result for a text is the concatenation of its per-word results."""

    def __init__(
        self, convert: Callable[[list[bytes]], Iterable[bytes]], megabytes: int
    ):
        self._convert = convert
        self._capacity = megabytes << 20
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def apply(
        self, values: pa.LargeBinaryArray, word_starts: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Convert each value. ``word_starts`` are byte offsets into the concatenated values."""
        data, value_offsets = flatten(values)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_starts] = is_boundary[value_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = cut(data, word_offsets).dictionary_encode()
        results = pa.array(self._look_up(words.dictionary), pa.large_binary())
        converted, converted_offsets = flatten(results.take(words.indices))
        return cut(
            converted, converted_offsets[np.searchsorted(word_offsets, value_offsets)]
        )

    def _look_up(self, distinct_words: pa.LargeBinaryArray) -> list[bytes]:
        if self._bytes > self._capacity:
            self._forget_newest()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, words))
        cache_misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            cache_misses, self._convert([words[i] for i in cache_misses]), strict=True
        ):
            results[i] = self._known[words[i]] = result
            self._bytes += _ENTRY_BYTES + len(words[i]) + len(result)
        return results

    def _forget_newest(self) -> None:
        """Evict the newest entries first, since frequent words tend to be cached early."""
        while self._bytes > 0.7 * self._capacity:
            word, result = self._known.popitem()
            self._bytes -= _ENTRY_BYTES + len(word) + len(result)


def find_word_ends(
    texts: pa.LargeBinaryArray, whitespace: bytes, terminators: bytes = b""
) -> np.ndarray:
    """Return the offsets of ``whitespace`` after non-whitespace and of ``terminators`` after a-z.

    Only printable ASCII and the characters from U+00C0 to U+07FF count as known non-whitespace.
    """
    data, _ = flatten(texts)
    candidates = (
        np.flatnonzero(data[2:] <= max(whitespace + terminators, default=0)) + 2
    )
    current_byte = data[candidates]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    after_non_whitespace = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return candidates.compress(
        (_byte_isin(current_byte, whitespace) & after_non_whitespace)
        | (_byte_isin(current_byte, terminators) & after_letter)
    )


def _byte_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values)).take(data)
