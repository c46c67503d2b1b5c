"""A file format for directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of the values that need one, and so on. Each level's bitmap
flags the values that continue, and a value's rank (the number of set bits before it) is its index
in the next level. A rank directory reduces the rank query to a constant number of small reads, so
accessing a value never requires decoding a block.

File layout, with little-endian byte and bit order::

    "DAC1", number of levels (u32)
    per level: chunk width in bits (u32), number of chunks (u64)
    per level: the chunks; then, except on the last level, the bitmap and, for each
               512-bit block of it, the number of set bits before the block (u32)
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caregap.errors import InputError

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sI")
_LEVEL = struct.Struct("<IQ")
_RANK_DTYPE = np.dtype("<u4")
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_MAX_CHUNK_BITS = 8


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values as a DAC file, using the optimal chunk widths."""
    widths = find_optimal_widths(values)
    header = [_HEADER.pack(_MAGIC, len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(_LEVEL.pack(width, len(values)))
        body.append(_pack_bits((values & ((1 << width) - 1)).astype(np.uint8), width))
        if level < len(widths):
            values = values >> width
            has_next_chunk = values != 0
            bitmap = np.packbits(
                _pad_to_multiple(has_next_chunk, _BLOCK_BITS), bitorder="little"
            )
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            body += [
                bitmap.tobytes(),
                (popcounts.cumsum() - popcounts).astype(_RANK_DTYPE).tobytes(),
            ]
            values = values[has_next_chunk]
    return b"".join(header + body)


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimize file size, by dynamic programming over bit positions."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    flag_bits = 1 + 8 * _RANK_DTYPE.itemsize / _BLOCK_BITS
    best: dict[int, tuple[float, tuple[int, ...]]] = {max_bits: (0.0, ())}
    for bit in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 1 << bit) if bit else len(values)
        best[bit] = min(
            (
                n_chunks * (end - bit + flag_bits * (end < max_bits)) + best[end][0],
                (end - bit, *best[end][1]),
            )
            for end in range(bit + 1, min(bit + _MAX_CHUNK_BITS, max_bits) + 1)
        )
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int

    @property
    def blocks(self) -> int:
        return -(-self.count // _BLOCK_BITS)

    @property
    def bitmap_at(self) -> int:
        return self.chunks_at + -(-self.count // 8) * self.width

    @property
    def ranks_at(self) -> int:
        return self.bitmap_at + self.blocks * _BLOCK_BYTES

    @property
    def end(self) -> int:
        return self.ranks_at + self.blocks * _RANK_DTYPE.itemsize


class CodeFileReader:
    """Random-access reader for an open DAC file that reads only the bytes it needs."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        magic, n_levels = _HEADER.unpack(
            source.read_at(_HEADER.size, 0).ljust(_HEADER.size)
        )
        if magic != _MAGIC:
            raise InputError("This is not a file of directly addressable codes")
        self._levels: list[_Level] = []
        offset = _HEADER.size + n_levels * _LEVEL.size
        for width, count in _LEVEL.iter_unpack(
            source.read_at(n_levels * _LEVEL.size, _HEADER.size)
        ):
            self._levels.append(_Level(width, count, offset))
            offset = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the values from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is outside the file's {len(self)} values")
        return (
            self._read_level(0, start, stop) if start < stop else np.empty(0, np.uint32)
        )

    def _read_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        # Groups of eight chunks are byte-aligned: ``width`` bytes of data and one byte of flags.
        first_group = start // 8
        n_groups = -(-stop // 8) - start // 8
        value_slice = slice(start % 8, start % 8 + stop - start)
        chunks = self._bytes(
            level.chunks_at + first_group * level.width, n_groups * level.width
        )
        values = _unpack_bits(chunks, level.width)[value_slice].astype(np.uint32)
        if depth + 1 < len(self._levels):
            flags = np.unpackbits(
                self._bytes(level.bitmap_at + first_group, n_groups), bitorder="little"
            )
            continued_indices = np.flatnonzero(flags[value_slice].view(bool))
            if len(continued_indices):
                rank = self._rank(level, start)
                high_bits = self._read_level(
                    depth + 1, rank, rank + len(continued_indices)
                )
                values[continued_indices] |= high_bits << level.width
        return values

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, _BLOCK_BITS)
        block_rank = self._bytes(
            level.ranks_at + block * _RANK_DTYPE.itemsize, _RANK_DTYPE.itemsize
        ).view(_RANK_DTYPE)
        bits = self._source.read_at(
            _BLOCK_BYTES, level.bitmap_at + block * _BLOCK_BYTES
        )
        return (
            int(block_rank[0])
            + (int.from_bytes(bits, "little") & ((1 << bit_offset) - 1)).bit_count()
        )

    def _bytes(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(count, offset), np.uint8)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    groups = _pad_to_multiple(chunks, 8).reshape(-1, 8)
    words = np.zeros(len(groups), "<u8")
    for i in range(8):
        words |= groups[:, i].astype("<u8") << (i * width)
    return words.view(np.uint8).reshape(-1, 8)[:, :width].copy().tobytes()


def _unpack_bits(data: np.ndarray, width: int) -> np.ndarray:
    groups = np.zeros((len(data) // width, 8), np.uint8)
    groups[:, :width] = data.reshape(-1, width)
    shifted = groups.view("<u8") >> np.arange(0, 8 * width, width, dtype=np.uint64)
    return shifted.astype(np.uint8).ravel() & ((1 << width) - 1)
