"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of token ids.

Each id is split into chunks, least significant first. Level 0 holds every id's first chunk, and each further
level holds the next chunk of the ids that need one. A continuation bitmap marks those ids and a rank directory
counts its set bits, so locating an id's next chunk takes two small reads and no decoding of earlier ids.

File layout (little-endian): MAGIC, the number of levels (u64), each level's width and length (u64 each),
then per level its packed chunks and, except for the last level, its bitmap and rank directory (u32 per 512 bits).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAGIC = b"TOKDAC01"
RANK_BITS = 512

# Four chunks of an even width up to 16 are byte-aligned and fit in one 64-bit word.
_CHUNK_WIDTHS = range(2, 17, 2)
_CONTINUATION_BITS = 1 + 32 / RANK_BITS


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the per-level chunk widths that minimise file size, by dynamic programming over the ids' bit lengths."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best_by_bit: dict[int, tuple[float, list[int]]] = {}
    for bit in reversed(range(0, max_bits, 2)):
        num_chunks = np.count_nonzero(ids >= 1 << bit) if bit else len(ids)
        candidates = []
        for width in _CHUNK_WIDTHS:
            remaining_cost, widths = best_by_bit.get(bit + width, (0.0, []))
            candidates.append(
                (
                    num_chunks * (width + _CONTINUATION_BITS * bool(widths))
                    + remaining_cost,
                    [width, *widths],
                )
            )
        best_by_bit[bit] = min(candidates)
    return best_by_bit[0][1]


def _pack(chunks: np.ndarray, width: int) -> bytes:
    words = np.zeros(-(-len(chunks) // 4), "<u8")
    for lane in range(4):
        lane_chunks = chunks[lane::4]
        words[: len(lane_chunks)] |= lane_chunks.astype(np.uint64) << np.uint64(
            lane * width
        )
    return words.view(np.uint8).reshape(-1, 8)[:, : width // 2].tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    words = np.ndarray(
        2 * len(packed) // width, "<u8", packed + bytes(8), strides=width // 2
    ).copy()
    chunks = np.empty((len(words), 4), np.uint32)
    for lane in range(4):
        chunks[:, lane] = (words >> np.uint64(lane * width)) & np.uint64(2**width - 1)
    return chunks.ravel()


def encode(ids: np.ndarray) -> bytes:
    """Encode a sequence of unsigned 32-bit ids and return the file contents."""
    remaining = ids.astype(np.uint32, copy=False)
    widths = find_optimal_widths(remaining)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        sections.append(_pack(remaining & np.uint32(2**width - 1), width))
        if level < len(widths):
            has_next = remaining >= 2**width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(has_next) % RANK_BITS)), bitorder="little"
            )
            block_counts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, RANK_BITS // 64)
                .sum(axis=1)
            )
            sections += [
                bitmap.tobytes(),
                (np.cumsum(block_counts) - block_counts).astype("<u4").tobytes(),
            ]
            remaining = remaining.compress(has_next) >> np.uint32(width)
    return b"".join([MAGIC, np.array(header, "<u8").tobytes(), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodeReader:
    """Random-access reader for an encoded sequence, backed by an Arrow-style `read_at(length, offset)`."""

    def __init__(self, read_at: Callable[[int, int], bytes]):
        self._read_at = read_at
        if read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a file of directly addressable codes.")
        num_levels = int.from_bytes(read_at(8, len(MAGIC)), "little")
        header = (
            np.frombuffer(read_at(16 * num_levels, len(MAGIC) + 8), "<u8")
            .reshape(-1, 2)
            .tolist()
        )
        self._length, self._levels = header[0][1], []
        offset = len(MAGIC) + 8 + 16 * num_levels
        for width, length in header:
            bitmap_offset = offset + -(-length // 4) * width // 2
            num_blocks = -(-length // RANK_BITS)
            self._levels.append(
                _Level(
                    width,
                    offset,
                    bitmap_offset,
                    bitmap_offset + num_blocks * RANK_BITS // 8,
                )
            )
            offset = self._levels[-1].directory_at + 4 * num_blocks

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Decode `count` ids from position `start`, reading only their chunks and one rank block per level."""
        if not 0 <= start <= start + count <= self._length:
            raise IndexError(f"No {count} ids at position {start} of {self._length}.")
        return self._from_level(0, start, count)

    def _from_level(self, depth: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        level, stop = self._levels[depth], start + count
        start_byte = start // 4 * level.width // 2
        stop_byte = -(-stop // 4) * level.width // 2
        ids = _unpack(
            self._read_at(stop_byte - start_byte, level.chunks_at + start_byte),
            level.width,
        )
        ids = ids[start % 4 :][:count]
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, RANK_BITS)
            bitmap = self._read_at(
                -(-(bit_offset + count) // 8), level.bitmap_at + block * RANK_BITS // 8
            )
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), bitorder="little"
            ).view(bool)
            block_rank = int.from_bytes(
                self._read_at(4, level.directory_at + 4 * block), "little"
            )
            rank = block_rank + int(bits[:bit_offset].sum())
            continued_indices = np.flatnonzero(bits[bit_offset : bit_offset + count])
            ids[continued_indices] |= self._from_level(
                depth + 1, rank, len(continued_indices)
            ) << np.uint32(level.width)
        return ids
