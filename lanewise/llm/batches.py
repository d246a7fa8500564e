"""Helpers for Arrow batches of texts inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 4 * 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut evenly into pieces with at most `limit` bytes of `text` plus one row, which bounds memory."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        total = starts[-1] + 1
        slab_no = starts[:-1] * -(-total // limit) // total
        for first, stop in pairwise(
            [*np.flatnonzero(np.diff(slab_no, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(first, stop - first)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, not copied, and each value's offset in them."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of an array between `offsets` as binary values, not copied."""
    in_bytes = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(in_bytes), pa.py_buffer(data)],
    )


def split_into_chunks(
    texts: pa.Array, borders: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before every byte that `borders(bytes, offsets)` marks; the chunks and each text's first one."""
    data, offsets = get_bytes_and_offsets(texts)
    cuts = np.append(borders(data, offsets), True)
    cuts[offsets] = True
    starts = np.flatnonzero(cuts)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words between ASCII white space, every word as an index into them, and each text's first word."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[filled],
        lengths_to_offsets(filled)[split.offsets.to_numpy()],
    )
