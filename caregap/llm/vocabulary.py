"""A vocabulary of words and stems, with vectorized term counting over batches of texts.

Terms are kept in flat buffers throughout. As Python strings in a dictionary they would take about
ten times the memory, on the driver and again in every worker.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

from caregap.llm.workers import cut

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
STEM_LENGTHS = range(3, 9)


class Vocabulary(Sequence[str]):
    """Terms with IDs assigned in order of first occurrence. A stem ends in ``*``.

    Words are looked up by hash and then compared in full, so collisions cannot cause false matches.
    """

    def __init__(self, terms: pa.Array | pa.ChunkedArray):
        self._terms = terms.cast(pa.large_string()).unique()
        for self._seed in count():
            self._hashes, term_ids = np.unique(
                self._hash(self._terms), return_index=True
            )
            if len(term_ids) == len(self._terms):
                break
        self._numbers = term_ids.astype(np.int32)
        self._stem_numbers = _true_indices(pc.ends_with(self._terms, "*"))
        self._stems = pc.utf8_rtrim(self._terms.take(self._stem_numbers), "*")

    def __len__(self) -> int:
        return len(self._terms)

    def __getitem__(self, index: int | slice) -> str | tuple[str, ...]:
        selected = self._terms[index]
        return (
            tuple(selected.to_pylist())
            if isinstance(index, slice)
            else selected.as_py()
        )

    def __iter__(self) -> Iterator[str]:
        return (term.as_py() for term in self._terms)

    def tally(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the terms of each UTF-8 text, returning offsets, term IDs and counts (CSR layout)."""
        words, text_indices = _extract_lowercase_words(texts)
        word_indices = words.indices.to_numpy()
        distinct_words = words.dictionary.cast(pa.large_string())
        term_ids = self._find(distinct_words)[word_indices]
        packed_keys = [(text_indices << 32 | term_ids)[term_ids >= 0]]
        prefixes = (
            pc.utf8_slice_codeunits(s, 0, STEM_LENGTHS[0])
            for s in (distinct_words, self._stems)
        )
        has_stem_prefix = pc.is_in(*prefixes).to_numpy(zero_copy_only=False)
        candidate_positions = np.flatnonzero(has_stem_prefix[word_indices])
        text_indices = text_indices[candidate_positions]
        word_indices = (has_stem_prefix.cumsum() - 1)[word_indices[candidate_positions]]
        for stem_ids in self._find_stems(distinct_words.filter(has_stem_prefix)):
            term_ids = stem_ids[word_indices]
            packed_keys.append((text_indices << 32 | term_ids)[term_ids >= 0])
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) << 32)
        # Arrow's pool would otherwise retain its hash table memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return offsets, unique_keys & 0xFFFFFFFF, counts

    def _hash(self, words: pa.LargeStringArray) -> np.ndarray:
        chunk_size = 1 << 16
        chunks = (
            words[start : start + chunk_size]
            for start in range(0, len(words) + 1, chunk_size)
        )
        byte_chunks = (
            chunk.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            for chunk in chunks
        )
        return np.concatenate(
            [
                np.fromiter(
                    map(xxh3_64_intdigest, chunk, repeat(self._seed)), np.uint64
                )
                for chunk in byte_chunks
            ]
        )

    def _find(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return each word's term ID, or -1 if it is out of vocabulary."""
        if not self:
            return np.full(len(words), -1)
        hashes = self._hash(words)
        order = np.argsort(hashes)
        term_ids = np.empty(len(words), np.int32)
        term_ids[order] = self._numbers.take(
            self._hashes.searchsorted(hashes[order]), mode="clip"
        )
        term_ids[_true_indices(pc.not_equal(self._terms.take(term_ids), words))] = -1
        return term_ids

    def _find_stems(self, words: pa.LargeStringArray) -> Iterator[np.ndarray]:
        """For each stem length, yield each word's stem ID, or -1 if unknown or not a proper prefix."""
        word_lengths = pc.utf8_length(words).to_numpy()
        stem_ids = np.append(self._stem_numbers, -1)
        for stem_length in STEM_LENGTHS:
            positions = pc.index_in(
                pc.utf8_slice_codeunits(words, 0, stem_length), self._stems
            )
            yield np.where(
                word_lengths > stem_length,
                stem_ids[positions.fill_null(-1).to_numpy()],
                -1,
            )


def _true_indices(mask: pa.BooleanArray) -> np.ndarray:
    return np.flatnonzero(mask.to_numpy(zero_copy_only=False))


@cache
def _build_word_character_mask() -> np.ndarray:
    """Return a boolean mask of the Unicode code points that can be part of a word."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_word_char = np.zeros(len(code_points), bool)
    for match in WORD_PATTERN.finditer(
        code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        is_word_char[match.start() : match.end()] = True
    return is_word_char


def _extract_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all ``WORD_PATTERN`` matches in the lowercased texts, and each match's text index."""
    lowercase_texts = [
        text.decode(errors="replace").lower().encode() for text in texts.to_pylist()
    ]
    joined = bytearray(b" ").join([b"", *lowercase_texts, b""])
    is_word_char = _build_word_character_mask()
    data = np.frombuffer(joined, np.uint8)
    is_word_byte = np.frombuffer(joined.translate(is_word_char[:256].tobytes()), bool)
    # The non-ASCII bytes are valid UTF-8 on their own; each is classified by its code point.
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_word_byte[non_ascii] = is_word_char[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    starts, stops = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
    )
    first_word_indices = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in lowercase_texts)])
    )
    words = cut(data[is_word_byte], np.append(0, np.cumsum(stops - starts)))
    return words.dictionary_encode(), np.repeat(
        np.arange(len(texts)), np.diff(first_word_indices)
    )
